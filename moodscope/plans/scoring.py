"""Sentiment jobs and reports over the post archive and the lexicon."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions.geo import region as preset_region
from moodscope.functions.text import tokens
from moodscope.functions.time import utc_hour
from moodscope.operators.counts import token_counts, top_n
from moodscope.operators.geofence import in_region, tag_regions
from moodscope.operators.joins import broadcast_if_small
from moodscope.operators.phrases import mention_totals, track_list
from moodscope.operators.posts import filter_language, flatten_posts, located_posts
from moodscope.operators.sentiment import (
    explode_tokens,
    finish_scores,
    lexicon_scores,
    pooled_by_id,
    post_stats,
    score_posts,
    sentiment,
    token_stats,
)
from moodscope.plans import table_path
from moodscope.plans.archive import posts
from moodscope.session import fresh_folder, warehouse_root
from moodscope.sinks.tables import ResultTables, append_run, create_result_tables, new_run_id, remove_posts
from moodscope.sources.lexicon import (
    MAIN_LEXICON_FILE,
    PATCH_LEXICON_FILE,
    check_lexicon,
    merge_patches,
    read_lexicon_lines,
)
from moodscope.sources.text_lines import read_text_lines

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def lexicon(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """The validated main lexicon and its number of lines."""
    return check_lexicon(read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines")))


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main lexicon reduced to one row per key, broadcast when small."""
    return lexicon_scores(*lexicon(spark, tables_dir))


def english_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentiment row per scored English tweet id (no writes)."""
    lex = scores(spark, tables_dir)
    flat = flatten_posts(filter_language(posts(spark, tables_dir)))
    return sentiment(flat.select("tweet_id", "text"), lex)


class BatchRun(NamedTuple):
    """What one batch run appended: located posts and sentiment rows."""

    posts: DataFrame
    sentiment: DataFrame


def run_batch_sentiment(
    spark: SparkSession,
    archive: DataFrame,
    lexicon_lines: DataFrame,
    tables: ResultTables | None = None,
    lexicon_file: str = MAIN_LEXICON_FILE,
) -> BatchRun:
    """The batch sentiment job: score every English post and append both outputs.

    Order of work: validate and load the lexicon, create the result tables if
    absent, append the located posts, then score those and append the sentiment
    rows, so the archive is read once.  No geofence.  Returns the rows this run
    appended to each table.
    """
    tables = tables or ResultTables("batch")
    lex = lexicon_scores(*check_lexicon(lexicon_lines, lexicon_file))
    create_result_tables(spark, tables)
    run_id = new_run_id()
    posts_out = append_run(tables.posts, located_posts(archive), run_id)
    rows = sentiment(posts_out.select("tweet_id", "text"), lex)
    return BatchRun(posts_out, append_run(tables.sentiment, rows, run_id))


def batch_tables(spark: SparkSession) -> ResultTables:
    """The batch result tables, stored in the session's warehouse folder."""
    return ResultTables("batch", root=warehouse_root(spark))


def run_batch_job(spark: SparkSession, tables_dir: str, tables: ResultTables | None = None) -> BatchRun:
    """Run the batch job on the archive in ``tables_dir``."""
    return run_batch_sentiment(
        spark,
        posts(spark, tables_dir),
        read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines")),
        tables or batch_tables(spark),
    )


def batch_sentiment_job(spark: SparkSession, tables_dir: str, tables: ResultTables | None = None) -> DataFrame:
    """Run the batch job; returns the sentiment rows it appended."""
    return run_batch_job(spark, tables_dir, tables).sentiment


def batch_posts_output(spark: SparkSession, tables_dir: str, tables: ResultTables | None = None) -> DataFrame:
    """Run the batch job; returns the located posts it appended (before its sentiment rows)."""
    return run_batch_job(spark, tables_dir, tables).posts


def own_tables(spark: SparkSession, mode: str = "batch") -> ResultTables:
    """New, empty result tables in a database of their own."""
    database = f"{mode}_{uuid.uuid4().hex[:12]}"
    return ResultTables(mode, root=fresh_folder(spark, "tables"), database=database)


def deleted_ids(archive: DataFrame) -> DataFrame:
    """The distinct ids (``tweet_id``) that deletion notices in the archive name."""
    named = archive.select(F.col("delete.status.id").alias("tweet_id"))
    return named.where(F.col("tweet_id").isNotNull()).distinct()


def purge_deleted_posts(spark: SparkSession, tables_dir: str, tables: ResultTables | None = None) -> DataFrame:
    """Fill both batch tables, then remove every post that a deletion notice names from them.

    Where the notice stands in the archive, and how often, makes no difference.
    Returns the sentiment rows that stay.
    """
    tables = tables or own_tables(spark)
    run_batch_job(spark, tables_dir, tables)
    ids = deleted_ids(posts(spark, tables_dir))
    for table in (tables.posts, tables.sentiment):
        remove_posts(spark, table, ids)
    return spark.table(tables.sentiment).drop("run_id")


def merged_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main lexicon as its patch files correct it."""
    lines = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))
    later = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_patch_lines"))
    patches = lines.where(F.col("file") == PATCH_LEXICON_FILE).unionAll(later)
    return merge_patches(check_lexicon(lines)[0], patches)


def patched_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentiment row per scored English tweet id, by the lexicon as its patch files correct it."""
    merged = lexicon_scores(merged_lexicon(spark, tables_dir))
    flat = flatten_posts(filter_language(posts(spark, tables_dir)))
    return sentiment(flat.select("tweet_id", "text"), merged)


def word_shift(
    spark: SparkSession,
    tables_dir: str,
    before: tuple[str, str] = ("2026-03-01", "2026-03-08"),
    after: tuple[str, str] = ("2026-03-08", "2026-03-15"),
) -> DataFrame:
    """How much each lexicon word adds to the change in mean happiness between two periods.

    A period is its first day and the day after its last, in UTC.  The
    contributions add up to the change in mean score per match; there are no rows
    if a period has no match.
    """

    def during(period: tuple[str, str]) -> Column:
        start, end = (F.lit(f"{day} 00:00:00Z").cast("timestamp") for day in period)
        return (F.col("created_at") >= start) & (F.col("created_at") < end)

    english = filter_language(posts(spark, tables_dir)).where(during(before) | during(after))
    words = english.select(during(before).alias("before"), during(after).alias("after"), F.explode(tokens("text")).alias("word"))
    keys = scores(spark, tables_dir)
    per_word = words.join(keys, words["word"] == keys["dictionary"]).groupBy("word", "score_sum", "entries")
    matches = per_word.agg(
        (F.count_if("before") * F.col("entries")).alias("before"), (F.count_if("after") * F.col("entries")).alias("after")
    )
    # One row per lexicon word is left, so the totals may be taken in one task.
    every_word = Window.partitionBy(F.lit(0))
    shares = matches.select(
        "word",
        (F.col("score_sum") / F.col("entries")).alias("value"),
        F.try_divide("before", F.sum("before").over(every_word)).alias("share_before"),
        F.try_divide("after", F.sum("after").over(every_word)).alias("share_after"),
    ).where(F.col("share_before").isNotNull() & F.col("share_after").isNotNull())
    mean_before = F.sum(F.col("value") * F.col("share_before")).over(every_word)
    change = F.col("share_after") - F.col("share_before")
    return shares.select("*", ((F.col("value") - mean_before) * change).alias("contribution"))


def batch_sentiment_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job twice into one new set of tables; returns the stored
    sentiment rows with ``copies``, the number of times each is stored.

    Batch writes are plain appends, so every row is stored twice.  The run
    uses its own database, so tables of other runs are untouched.
    """
    tables = own_tables(spark)
    for _ in range(2):
        batch_sentiment_job(spark, tables_dir, tables)
    stored = spark.table(tables.sentiment).drop("run_id")
    return stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))


def batch_region_sentiment(spark: SparkSession, tables_dir: str, region: str = "London") -> DataFrame:
    """Sentiment of located English posts inside one preset region."""
    preset_region(region)
    located = in_region(located_posts(posts(spark, tables_dir)), region)
    return sentiment(located.select("tweet_id", "text"), scores(spark, tables_dir))


def lexicon_word_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched lexicon word: its occurrences in English posts, lexicon entries,
    matches, number of posts and mean value."""
    lex, lines = lexicon(spark, tables_dir)
    per_key = lex.groupBy("dictionary").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(F.col("sentiment_value").cast("double")).alias("mean_value"),
    )
    flat = flatten_posts(filter_language(posts(spark, tables_dir))).where(F.col("tweet_id").isNotNull())
    words = flat.select("tweet_id", F.explode(tokens("text")).alias("word"))
    keys = broadcast_if_small(per_key, known_rows=lines)
    hits = words.join(keys.select("dictionary"), words["word"] == keys["dictionary"], "left_semi")
    # Per (word, post) first, which combines a post's repeats map-side; each
    # pair is then one row, so counting rows per word counts distinct posts.
    per_post = hits.groupBy("word", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_post.groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
    return per_word.join(keys, per_word["word"] == keys["dictionary"]).select(
        "dictionary",
        "occurrences",
        "entries",
        (F.col("occurrences") * F.col("entries")).alias("matches"),
        "posts",
        "mean_value",
    )


def user_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: scored ids, their mean sentiment and total matches.

    Tokens are summed per id and author first, and those few rows are then pooled
    per id, so no second join on the post id is needed; the per-author aggregation
    combines map-side, which keeps a very active account cheap.
    """
    flat = flatten_posts(filter_language(posts(spark, tables_dir))).select("tweet_id", "text", "user_id")
    scored = finish_scores(pooled_by_id(post_stats(flat, scores(spark, tables_dir), keys=["user_id"])), ["user_id"])
    return scored.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("scored_posts"),
        F.avg("sentiment_value").alias("mean_sentiment"),
        F.sum("matched_words").alias("total_matches"),
    )


def hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored ids per UTC hour of their earliest post time, with plain and
    match-weighted mean sentiment."""
    flat = flatten_posts(filter_language(posts(spark, tables_dir)), "created_at")
    scored = score_posts(
        flat.select("tweet_id", "text", "created_at"),
        scores(spark, tables_dir),
        carry={"posted": F.min("created_at")},
        carry_columns=["created_at"],
    ).where(F.col("posted").isNotNull())
    return scored.groupBy(utc_hour(F.col("posted")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("scored_posts"),
        F.avg("sentiment_value").alias("mean_sentiment"),
        (F.sum(F.col("sentiment_value") * F.col("matched_words")) / F.sum("matched_words")).alias(
            "weighted_sentiment"
        ),
    )


def unmatched_top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent non-empty English tokens that no lexicon key equals."""
    lex, lines = lexicon(spark, tables_dir)
    keys = broadcast_if_small(lex.select("dictionary").distinct(), known_rows=lines)
    counts = token_counts(filter_language(posts(spark, tables_dir)).select("text"))
    unmatched = counts.join(keys, counts["word"] == keys["dictionary"], "left_anti")
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    return top_n(unmatched, n, order).select("rank", "word", "occurrences")


def top_sentiment_posts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` happiest and ``n`` saddest scored posts, ties by tweet id.

    One scoring pass: every scored row is paired with both directions and
    ranked per direction.  Spark's window group limit keeps only ``n`` rows
    per direction in each partition before the shuffle.
    """
    rows = english_sentiment(spark, tables_dir).select("tweet_id", "sentiment_value", "matched_words")
    paired = rows.select(F.explode(F.array(F.lit("top"), F.lit("bottom"))).alias("direction"), "*")
    top = F.col("direction") == F.lit("top")
    sv = F.col("sentiment_value")
    # NaN sorts above every number: first when descending, last when ascending.
    nan_rank = F.when(F.isnan(sv), F.when(top, 0).otherwise(1)).otherwise(F.when(top, 1).otherwise(0))
    w = Window.partitionBy("direction").orderBy(nan_rank, F.when(top, -sv).otherwise(sv), F.col("tweet_id"))
    ranked = paired.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("direction", "rank", "tweet_id", "sentiment_value", "matched_words")


def sentiment_histogram(spark: SparkSession, tables_dir: str, width: float = 0.5) -> DataFrame:
    """Scored posts per sentiment bin of ``width`` points, with mean coverage."""
    rows = english_sentiment(spark, tables_dir)
    bin_start = F.floor(F.col("sentiment_value") / F.lit(width)) * F.lit(width)
    return rows.groupBy(bin_start.cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("confidency_value").alias("mean_confidency")
    )


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: English rows, ids with tokens, scored ids, tokens, matches and
    the share of tokens matched."""
    english = filter_language(posts(spark, tables_dir))
    english_rows = english.select("lang").agg(F.count(F.lit(1))).scalar()
    stats = post_stats(flatten_posts(english).select("tweet_id", "text"), scores(spark, tables_dir))
    return stats.agg(
        F.count_if(F.col("tweet_words") > 0).alias("posts_with_tokens"),
        F.count_if(F.col("matched_words") > 0).alias("scored_posts"),
        F.sum("tweet_words").alias("tokens"),
        F.sum("matched_words").alias("matches"),
    ).select(
        english_rows.alias("english_rows"),
        "posts_with_tokens",
        "scored_posts",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.try_divide(F.col("matches").cast("double"), F.col("tokens")).alias("coverage"),
    )


def region_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset region: scored ids inside it, plain and weighted mean sentiment
    and mean coverage.  Every region is scored in the same pass."""
    tagged = tag_regions(located_posts(posts(spark, tables_dir)).select("tweet_id", "text", "latitude", "longitude"))
    scored = score_posts(tagged.select("region", "tweet_id", "text"), scores(spark, tables_dir), keys=["region"])
    return scored.groupBy("region").agg(
        F.count(F.lit(1)).alias("scored_posts"),
        F.avg("sentiment_value").alias("mean_sentiment"),
        (F.sum(F.col("sentiment_value") * F.col("matched_words")) / F.sum("matched_words")).alias(
            "weighted_sentiment"
        ),
        F.avg("confidency_value").alias("mean_confidency"),
    )


def geo_grid_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored ids per one-degree latitude/longitude cell, with mean sentiment and tokens."""
    located = located_posts(posts(spark, tables_dir)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    cells = located.select(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
        "tweet_id",
        "text",
    )
    scored = score_posts(cells, scores(spark, tables_dir), keys=["cell_lat", "cell_lon"])
    return scored.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("scored_posts"),
        F.avg("sentiment_value").alias("mean_sentiment"),
        F.sum("tweet_words").alias("tokens"),
    )


def approx_sentiment_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of post sentiment; rank error at most 1/``accuracy``."""
    rows = english_sentiment(spark, tables_dir)
    qs = [float(q) for q in quantiles]
    est = rows.agg(F.percentile_approx("sentiment_value", qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    )


def sample_posts_sentiment(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Mean sentiment estimated from a seeded Bernoulli sample of scored ids.

    Whether an id is kept depends only on a hash of the id and the seed, so
    the same seed and input give the same sample however the data is
    partitioned, and unsampled ids are dropped before the scoring shuffle.
    """
    flat = flatten_posts(filter_language(posts(spark, tables_dir))).select("tweet_id", "text")
    draw = F.xxhash64(F.lit(int(seed)), F.col("tweet_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    kept = flat.where(F.col("tweet_id").isNotNull() & (draw < F.lit(float(fraction))))
    rows = sentiment(kept, scores(spark, tables_dir))
    return rows.agg(F.count(F.lit(1)).alias("sampled"), F.avg("sentiment_value").alias("mean_sentiment"))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: scored English ids using it, their mean sentiment and matches.

    A post's hashtags are the cleaned tokens of its words starting with ``#``,
    pooled over the rows of its id.  Tokens are summed per id and hashtag (null
    for other words) first, and those few rows are then pooled per id, so no
    second pass over the posts is needed.
    """
    flat = flatten_posts(filter_language(posts(spark, tables_dir))).where(F.col("tweet_id").isNotNull())
    words = explode_tokens(flat.select("tweet_id", "text"))
    tagged = words.withColumn("hashtag", F.when(F.col("tagged") & (F.col("word") != ""), F.col("word")))
    stats = token_stats(tagged, scores(spark, tables_dir), ["hashtag", "tweet_id"])
    scored = finish_scores(pooled_by_id(stats), ["hashtag"])
    return scored.where(F.col("hashtag").isNotNull()).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("scored_posts"),
        F.avg("sentiment_value").alias("mean_sentiment"),
        F.sum("matched_words").alias("total_matches"),
    )


def phrase_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phrase of the track list: English post ids that mention it, how many are scored, and their mean sentiment.

    The track list is every text line of one to four tokens.  Phrases that no post mentions have no row.
    """
    phrases = track_list(read_text_lines(spark, table_path(tables_dir, "text_lines")))
    flat = flatten_posts(filter_language(posts(spark, tables_dir))).where(F.col("tweet_id").isNotNull())
    scored = english_sentiment(spark, tables_dir).select("tweet_id", F.col("sentiment_value").alias("value"))
    return mention_totals(flat, phrases, scored).withColumnsRenamed({"valued": "scored_posts", "mean": "mean_sentiment"})


def lexicon_score_proposals(spark: SparkSession, tables_dir: str, min_authors: int = 20) -> DataFrame:
    """Per word that the lexicon lacks and at least ``min_authors`` authors use: its authors and scored posts,
    and the mean sentiment of these posts as the word's proposed value.

    Only scored English posts count, and each counts once, however often it has the word.
    """
    lex, lines = lexicon(spark, tables_dir)
    keys = broadcast_if_small(lex.select("dictionary").distinct(), known_rows=lines)
    scored = sentiment(
        flatten_posts(filter_language(posts(spark, tables_dir))).select("tweet_id", "text"), lexicon_scores(lex, lines)
    ).select("tweet_id", "sentiment_value")
    texts = flatten_posts(filter_language(posts(spark, tables_dir))).select("tweet_id", "user_id", "text")
    words = texts.join(scored, "tweet_id").select(
        "tweet_id", "user_id", "sentiment_value", F.explode(F.array_distinct(tokens("text"))).alias("word")
    )
    unknown = words.where(F.col("word") != "").join(keys, F.col("word") == keys["dictionary"], "left_anti")
    # Distinct pairs first, then counts per word, so that common words and busy authors combine before each shuffle.
    authors = unknown.where(F.col("user_id").isNotNull()).groupBy("word", "user_id").agg(F.lit(1).alias("one"))
    common = authors.groupBy("word").agg(F.count("one").alias("authors")).where(F.col("authors") >= min_authors)
    per_post = unknown.groupBy("word", "tweet_id").agg(F.max("sentiment_value").alias("sentiment_value"))
    means = per_post.groupBy("word").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment_value").alias("proposed_value")
    )
    return common.join(means, "word").select("word", "authors", "posts", "proposed_value")


def region_hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset region and UTC hour: scored ids and their mean sentiment.

    Each region is scored as :func:`batch_region_sentiment` does, all regions
    in one pass; an id's hour is that of its earliest post time among its
    rows inside the region, and ids without a post time are left out.
    """
    located = flatten_posts(filter_language(posts(spark, tables_dir)), "created_at")
    tagged = tag_regions(
        located.select(
            "tweet_id",
            "text",
            "created_at",
            F.coalesce("gl_latitude", "bb_latitude").alias("latitude"),
            F.coalesce("gl_longitude", "bb_longitude").alias("longitude"),
        )
    )
    scored = score_posts(
        tagged.select("region", "tweet_id", "text", "created_at"),
        scores(spark, tables_dir),
        keys=["region"],
        carry={"posted": F.min("created_at")},
        carry_columns=["created_at"],
    ).where(F.col("posted").isNotNull())
    return scored.groupBy("region", utc_hour(F.col("posted")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("scored_posts"), F.avg("sentiment_value").alias("mean_sentiment")
    )


def preview_sentiment(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """A few sentiment rows for inspection, in no particular order."""
    from moodscope.sinks.preview import preview_rows

    return preview_rows(english_sentiment(spark, tables_dir), rows)

