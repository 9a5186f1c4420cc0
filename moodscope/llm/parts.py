"""Groups of bounded size for comparing all rows of a group with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups that are joined by broadcast, at most.
LARGE_GROUPS = 10_000


def pair_parts(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Deal the rows of each ``key`` for comparison in groups (key, i, j) of about twice ``limit`` rows at most.

    A key with more rows is split into parts by a hash of ``id``, the column
    ``part``, and each pair of parts i <= j is a group.  Rows of different parts
    meet in one group only; rows of one part i meet in group (i, i) and again in
    others, where only rows of different parts are to be compared.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > limit)
    large = sizes.select(key, F.ceil(F.col("n") / limit).cast("int").alias("parts"))
    dealt = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")).drop("parts", "other")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join ``rows`` to the one row of their group, whatever the sizes of the groups.

    ``groups`` has the number of its rows in the column ``size``.  A group that holds over
    1/``LARGE_GROUPS`` of all rows is one of at most ``LARGE_GROUPS``, so these are broadcast
    and their rows stay where they are; all others are shuffled on the keys.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total / LARGE_GROUPS
    large = groups.where(is_large)
    others = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(groups.where(~is_large), keys)
    return rows.join(F.broadcast(large), keys).unionByName(others)
