"""Broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.  A
# lexicon has about ten thousand keys; a few million narrow rows still fit
# comfortably in executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, known_rows: int | None = None
) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound on the row count already established
    (for example the number of lexicon lines, which bounds its keys); without
    it the count is one small job over the dimension itself.  A larger side
    is returned unhinted, so the join falls back to a shuffle join that
    adaptive execution can still convert at run time.
    """
    if df.isStreaming:
        return df
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df
