"""Reports over the post archive that need no lexicon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.geo import Box
from moodscope.functions.time import utc_date
from moodscope.operators.counts import token_counts, top_n
from moodscope.operators.geofence import in_box, in_region, region_names, tag_regions
from moodscope.operators.places import BOX, place_box, smallest_places
from moodscope.operators.language import is_english, with_english
from moodscope.operators.posts import ENGLISH, filter_keywords, filter_language, flatten_posts, located_posts
from moodscope.operators.sentiment import word_totals
from moodscope.plans import table_path
from moodscope.sources.posts import read_posts

DEFAULT_KEYWORDS = ("the", "happy", "mood")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post archive table of ``tables_dir``."""
    return read_posts(spark, table_path(tables_dir, "posts"))


def english_flat(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """English archive rows as flat posts (plus the raw columns in ``keep``)."""
    return flatten_posts(filter_language(posts(spark, tables_dir)), *keep)


def flatten_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row, any language, as the nine flat post columns."""
    return flatten_posts(posts(spark, tables_dir))


def batch_located_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English archive rows with one resolved location each: the batch posts output."""
    return located_posts(posts(spark, tables_dir))


def language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw language code, and whether the English filter keeps them."""
    return (
        posts(spark, tables_dir)
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("lang", "rows", F.coalesce(F.col("lang") == F.lit(ENGLISH), F.lit(False)).alias("kept"))
    )


def _fingerprint(value, name: str) -> list:
    """Two independently seeded 64-bit hashes of ``value`` (128 bits in all)."""
    return [F.xxhash64(F.lit(seed), value).alias(f"{name}{seed}") for seed in (1, 2)]


def duplicate_post_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids stored on two or more rows, with how many distinct texts they carry
    and whether all copies are equal in every column.

    Rows are compared by 128-bit fingerprints (two seeded 64-bit hashes): of
    the text, with null as its own value, and of the whole row's JSON form,
    which keeps null positions inside arrays and structs.  Fixed-width keys
    let every step be a hash aggregation that combines map-side, so the
    archive itself is never shuffled; only a few longs per distinct row and
    partition are.  Each of the three levels (distinct rows, distinct texts,
    ids) combines map-side before its shuffle, so even an id stored on a
    large share of all rows never lands whole in one task.
    """
    raw = posts(spark, tables_dir).where(F.col("id").isNotNull())
    others = [c for c in raw.columns if c != "id"]
    keyed = raw.select(
        "id",
        F.col("text").isNull().alias("null_text"),
        *_fingerprint(F.col("text"), "text"),
        *_fingerprint(F.concat_ws("|", F.unix_micros("created_at"), F.to_json(F.struct(*others))), "row"),
    )
    rows = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))
    texts = rows.groupBy("id", "null_text", "text1", "text2").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("row_kinds")
    )
    return (
        texts.groupBy("id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_texts"),
            F.sum("row_kinds").alias("row_kinds"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "id",
            F.col("copies").cast("long"),
            F.col("distinct_texts").cast("long"),
            (F.col("row_kinds") == 1).alias("identical"),
        )
    )


def top_posters(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` authors with most archive rows, their share and number of names."""
    authored = posts(spark, tables_dir).select(
        F.col("user.id").alias("user_id"), F.col("user.name").alias("name")
    ).where(F.col("user_id").isNotNull())
    total = authored.agg(F.count(F.lit(1))).scalar()
    # Per (author, name) first, then per author: both levels combine map-side,
    # so even an account writing a large share of all rows stays cheap.
    per_name = authored.groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_name.groupBy("user_id").agg(F.sum("n").alias("posts"), F.count("name").alias("names"))
    top = top_n(per_user, n, [F.col("posts").desc(), F.col("user_id").asc()])
    return top.select("rank", "user_id", "posts", (F.col("posts") / total).alias("share"), "names")


def location_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English rows by where their location came from: point, place, mixed or none."""
    flat = english_flat(spark, tables_dir)
    lat = F.coalesce("gl_latitude", "bb_latitude")
    lon = F.coalesce("gl_longitude", "bb_longitude")
    gl_lat, gl_lon = F.col("gl_latitude"), F.col("gl_longitude")
    source = (
        F.when(lat.isNull() | lon.isNull(), F.lit("none"))
        .when(gl_lat.isNotNull() & gl_lon.isNotNull(), F.lit("point"))
        .when(gl_lat.isNull() & gl_lon.isNull(), F.lit("place"))
        .otherwise(F.lit("mixed"))
    )
    return flat.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("posts"))


def posts_in_region(spark: SparkSession, tables_dir: str, region: str = "London") -> DataFrame:
    """Located English posts inside a preset region (``REGIONS``)."""
    return in_region(batch_located_posts(spark, tables_dir), region)


def posts_in_box(
    spark: SparkSession,
    tables_dir: str,
    south: float = 35.0,
    west: float = -10.0,
    north: float = 60.0,
    east: float = 30.0,
) -> DataFrame:
    """Located English posts inside a caller-given box, edges inclusive."""
    return in_box(batch_located_posts(spark, tables_dir), Box("box", south, west, north, east))


def region_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located English posts per preset region, zero for empty regions; one pass."""
    counts = (
        tag_regions(batch_located_posts(spark, tables_dir).select("latitude", "longitude"))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return (
        region_names(spark)
        .join(F.broadcast(counts), "region", "left")
        .select("region", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))
    )


def approx_distinct_users_per_region(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors of located English posts per preset region.

    HyperLogLog sketches (2^``lg_k`` buckets; about 0.8% relative standard
    error at the default) are built per partition and merged, so no author
    list is ever shuffled.  Null authors are not counted.
    """
    tagged = tag_regions(batch_located_posts(spark, tables_dir).select("user_id", "latitude", "longitude"))
    est = tagged.groupBy("region").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users"))
    return (
        region_names(spark)
        .join(F.broadcast(est), "region", "left")
        .select("region", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


def keyword_posts(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Located English posts with a token equal to a keyword; no keywords keeps all."""
    located = batch_located_posts(spark, tables_dir)
    return filter_keywords(located, keywords)


def post_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each cleaned token (the empty one included) per tweet id."""
    flat = english_flat(spark, tables_dir).where(F.col("tweet_id").isNotNull())
    return token_counts(flat.select("tweet_id", "text"), ["tweet_id"], drop_empty=False)


def post_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens per English tweet id, matched or not."""
    return word_totals(english_flat(spark, tables_dir).select("tweet_id", "text"))


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each cleaned token per UTC day of posting."""
    rows = (
        filter_language(posts(spark, tables_dir))
        .where(F.col("created_at").isNotNull())
        .select(utc_date(F.col("created_at")).alias("day"), "text")
    )
    return token_counts(rows, ["day"])


def english_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-empty cleaned token over all English rows."""
    return token_counts(filter_language(posts(spark, tables_dir)).select("text"))


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent cleaned tokens of English posts."""
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    return top_n(english_token_counts(spark, tables_dir), n, order).select("rank", "word", "occurrences")


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Heavy hitters: tokens making up at least ``share`` of all token occurrences.

    Counts are combined map-side per word, so even the hottest word costs one
    row per partition in the shuffle; the total is a scalar subquery over the
    same counts.
    """
    counts = english_token_counts(spark, tables_dir)
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(share) * total).select("word", "occurrences")



def reverse_geocode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts with a bare point, each with the smallest tagged place of the archive around it."""
    archive = posts(spark, tables_dir)
    box = place_box(F.col("place.bounding_box.coordinates"))
    # The box comes out of a one-element generator, so that it is made once per post and not once per side.
    known = archive.where("place IS NOT NULL").select(F.inline(F.array(box))).where("south IS NOT NULL")
    bare = filter_language(archive).where(box.isNull())
    points = flatten_posts(bare).select("tweet_id", F.col("gl_latitude").alias("latitude"), F.col("gl_longitude").alias("longitude"))
    located = points.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    return smallest_places(located, known).select("tweet_id", "latitude", "longitude", *BOX)


def recover_unlabelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each post that the feed gave no language is English, judged by its text.

    Learnt from the posts with a language.  A fifth of these (ids divisible by 5) is left out of
    the training and listed as well, so that the estimates can be checked.
    """
    rows = posts(spark, tables_dir).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    known = rows.select(F.col("id").alias("tweet_id"), "lang", "text", is_english(F.col("lang")).alias("is_english"))
    held_out = F.col("tweet_id") % 5 == 0
    labelled = known.where(F.col("is_english").isNotNull() & ~held_out)
    return with_english(known.where(F.col("is_english").isNull() | held_out).drop("is_english"), labelled)
