"""Plain-Python versions of the rules, for checking jobs that have no SQL.

Row by row and without Spark: JSON with the standard library, tokens with
``re``, windows with integer arithmetic.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

TOKEN = re.compile(r"[A-Za-z0-9_]+('[A-Za-z0-9_]+)?")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

REGIONS = {
    "Australia": (-42.565406, 112.894454, -12.141625, 155.521404),
    "London": (51.248325, -0.637189, 51.734844, 0.311755),
    "USA": (23.357475, -126.549851, 49.178176, -66.960012),
    "Lombardia": (44.973063, 8.488667, 46.5868, 10.75668),
    "UK": (49.788002, -7.739949, 60.999482, 1.488566),
    "world": (-90.0, -180.0, 90.0, 180.0),
}


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def pieces(text):
    if text is None:
        return []
    parts = text.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def token(piece: str) -> str:
    m = TOKEN.search(piece.lower())
    return m.group(0) if m else ""


def tokens(text) -> list[str]:
    return [token(p) for p in pieces(text)]


def lexicon(tables_dir: str) -> dict[str, list[float]]:
    import numpy as np

    out: dict[str, list[float]] = {}
    for r in table(tables_dir, "lexicon_lines"):
        if r["file"] != "happiness_words.tsv":
            continue
        f = r["line"].split("\t")
        out.setdefault(f[0], []).append(float(np.float32(f[2].strip())))
    return out


def score(token_lists_by_key: dict, lex: dict) -> dict:
    """Per key: (mean, matched, words, ratio) for keys with a match."""
    out = {}
    for key, toks in token_lists_by_key.items():
        matched = [v for t in toks for v in lex.get(t, [])]
        if matched:
            out[key] = (sum(matched) / len(matched), len(matched), len(toks), len(matched) / len(toks))
    return out


def window(ts: dt.datetime, seconds: int) -> dt.datetime:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    start = micros - micros % (seconds * 1_000_000)
    return (EPOCH + dt.timedelta(microseconds=start)).replace(tzinfo=None)


def decode(value):
    """UTF-8 text, with one U+FFFD for each byte outside a valid sequence."""
    if value is None:
        return None
    text, at = [], 0
    while at < len(value):
        for size in (1, 2, 3, 4):
            try:
                text.append(value[at : at + size].decode("utf-8"))
                break
            except UnicodeDecodeError:
                continue
        else:
            text.append("\ufffd")
            size = 1
        at += size
    return "".join(text)


def _typed(v, kind):
    if v is None:
        return None
    if kind == "long":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    raise ValueError(kind)


def _get(o, key):
    return o.get(key) if isinstance(o, dict) else None


def _doubles(a):
    if not isinstance(a, list):
        return None
    if any(x is not None and not isinstance(x, (int, float)) for x in a):
        return None
    return [None if x is None else float(x) for x in a]


def parse_post(value) -> tuple[bool, dict | None]:
    """(is a JSON object, flat post fields or None)."""
    text = decode(value)
    if text is None:
        return False, None
    try:
        obj = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    user = _get(obj, "user")
    point = _get(_get(obj, "coordinates"), "coordinates")
    point = _doubles(point) if isinstance(_get(obj, "coordinates"), dict) else None
    rings = _get(_get(_get(obj, "place"), "bounding_box"), "coordinates")
    corner = None
    if isinstance(rings, list) and rings and isinstance(rings[0], list) and rings[0]:
        corner = _doubles(rings[0][0])
    return True, {
        "keys": list(obj),
        "deleted_id": _typed(_get(_get(obj.get("delete"), "status"), "id"), "long"),
        "tweet_id": _typed(obj.get("id"), "long"),
        "lang": _typed(obj.get("lang"), "string"),
        "user_id": _typed(_get(user, "id"), "long") if isinstance(user, dict) else None,
        "user_name": _typed(_get(user, "name"), "string") if isinstance(user, dict) else None,
        "bb_latitude": corner[-1] if corner else None,
        "gl_latitude": point[-1] if point else None,
        "bb_longitude": corner[0] if corner else None,
        "gl_longitude": point[0] if point else None,
        "text": _typed(obj.get("text"), "string"),
        "timestamp_ms": obj.get("timestamp_ms"),
    }


def located(p: dict) -> tuple:
    lat = p["gl_latitude"] if p["gl_latitude"] is not None else p["bb_latitude"]
    lon = p["gl_longitude"] if p["gl_longitude"] is not None else p["bb_longitude"]
    return lat, lon


def inside(lat, lon, region: str) -> bool:
    s, w, n, e = REGIONS[region]
    return lat is not None and lon is not None and s <= lat <= n and w <= lon <= e
