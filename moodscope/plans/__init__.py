"""Ready-to-run jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
table per input (``posts``, ``feed_messages``, ``text_lines``,
``lexicon_lines``), and the job returns a DataFrame.  Jobs with options take
them as keyword arguments with the defaults documented on each.
"""

from __future__ import annotations


def table_path(tables_dir: str, name: str) -> str:
    """Path of the table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
