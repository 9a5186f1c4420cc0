"""Compare a Spark result with a DuckDB query of the expected result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("posts", "feed_messages", "text_lines", "lexicon_lines", "lexicon_patch_lines")


def data_dir(name: str) -> str:
    """The folder of the table set ``name``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _round_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) if not isinstance(v, tuple) else (1, v)
        for v in row
    )


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_round_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: repr(_round_key(r)))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    rows = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    try:
        ref = con.execute(sql).fetchall()
    finally:
        con.close()
    return same_rows(rows, ref)
