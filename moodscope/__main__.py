"""Command-line runner, for ``spark-submit`` or ``python -m moodscope``.

    python -m moodscope batch  TABLES_DIR
    python -m moodscope batch  --posts-json PATH --lexicon PATH
    python -m moodscope stream TABLES_DIR --region UK --checkpoint DIR [--resend-seconds 3600] [--once]
    python -m moodscope job    NAME TABLES_DIR [--show N]

``batch`` scores the post archive and appends both batch tables; ``stream``
replays or follows the post topic of the log into the streaming tables;
``job`` runs any ready-made job by name and prints its first rows.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from moodscope.functions.geo import REGIONS


# The ready-made jobs by module; each takes (spark, tables_dir).
JOBS = {
    "archive": (
        "flatten_archive batch_located_posts language_counts duplicate_post_ids top_posters "
        "location_source_counts posts_in_region posts_in_box region_post_counts "
        "approx_distinct_users_per_region keyword_posts post_token_counts post_word_totals "
        "daily_word_counts top_words approx_top_words reverse_geocode_posts"
    ),
    "scoring": (
        "english_sentiment batch_sentiment_job batch_posts_output batch_sentiment_rerun batch_region_sentiment "
        "lexicon_word_matches user_sentiment_summary hourly_sentiment unmatched_top_words "
        "top_sentiment_posts sentiment_histogram lexicon_coverage region_sentiment_summary "
        "geo_grid_sentiment approx_sentiment_quantiles sample_posts_sentiment hashtag_sentiment "
        "region_hourly_sentiment preview_sentiment phrase_mood"
    ),
    "lexicon": (
        "load_main_lexicon invalid_lexicon_lines lexicon_duplicate_keys unreachable_lexicon_keys "
        "lexicon_line_counts"
    ),
    "text": "text_lines word_count_lines needle_line_counts lines_with",
    "feed": "decode_log_lines parse_post_messages quarantine_post_messages tumbling_batch_assignment",
    "streams": (
        "stream_sentiment_job stream_sentiment_once stream_located_posts stream_keyword_sentiment stream_batch_post_counts "
        "stream_batch_summary stream_region_batch_counts stream_event_time_sentiment "
        "stream_kafka_word_count stream_file_word_count stream_batch_preview stream_line_echo "
        "stream_lines_containing stream_text_lines stream_author_sessions stream_trending_hashtags"
    ),
    "json_posts": "archive_sentiment_job stream_archive_sentiment",
    "upkeep": "compact_stream_tables stream_period_rescore stream_sentiment_restart stream_text_lines_restart",
}


def _jobs():
    import importlib

    return {
        name: getattr(importlib.import_module(f"moodscope.plans.{module}"), name)
        for module, names in JOBS.items()
        for name in names.split()
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen command and return the exit status."""
    parser = argparse.ArgumentParser(prog="moodscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="score the archive and append the batch tables")
    b.add_argument("tables_dir", nargs="?", help="folder with posts and lexicon_lines tables")
    b.add_argument("--posts-json", help="line-delimited JSON posts instead of the posts table")
    b.add_argument("--lexicon", help="a tab-separated lexicon file instead of the lexicon_lines table")
    b.add_argument("--show", type=int, default=20, help="rows of each appended output to print (0: none)")
    s = sub.add_parser("stream", help="score the post topic per 25-second batch")
    s.add_argument("tables_dir")
    s.add_argument("--region", default="UK", choices=sorted(REGIONS))
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--resend-seconds", type=int, help="time within which a message delivered again isn't scored again")
    s.add_argument("--once", action="store_true", help="process what is there and stop")
    j = sub.add_parser("job", help="run one ready-made job and show its rows")
    j.add_argument("name")
    j.add_argument("tables_dir")
    j.add_argument("--show", type=int, default=20)
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"moodscope-{args.command}")
        .config("spark.ui.enabled", str(bool(args.ui)).lower())
        .getOrCreate()
    )
    if args.command == "batch":
        from moodscope.plans import table_path
        from moodscope.plans.scoring import batch_tables, run_batch_sentiment
        from moodscope.sources.lexicon import MAIN_LEXICON_FILE, read_lexicon_file, read_lexicon_lines
        from moodscope.sources.posts import read_posts, read_posts_json

        if not args.tables_dir and not (args.posts_json and args.lexicon):
            parser.error("batch needs TABLES_DIR, or both --posts-json and --lexicon")
        posts = (
            read_posts_json(spark, args.posts_json)
            if args.posts_json
            else read_posts(spark, table_path(args.tables_dir, "posts"))
        )
        lexicon = (
            read_lexicon_file(spark, args.lexicon)
            if args.lexicon
            else read_lexicon_lines(spark, table_path(args.tables_dir, "lexicon_lines"))
        )
        file = os.path.basename(args.lexicon.rstrip("/")) if args.lexicon else MAIN_LEXICON_FILE
        run = run_batch_sentiment(spark, posts, lexicon, batch_tables(spark), lexicon_file=file)
        if args.show:
            run.posts.show(args.show, truncate=60)
            run.sentiment.show(args.show)
        print(f"{run.posts.count()} posts and {run.sentiment.count()} sentiment rows appended")
    elif args.command == "stream":
        from moodscope.plans import table_path
        from moodscope.plans.streams import log_stream, streaming_tables
        from moodscope.sources.lexicon import read_lexicon_lines
        from moodscope.streaming.batches import run_until_done
        from moodscope.streaming.sentiment import SentimentStream, start_sentiment_stream

        query, run_id = start_sentiment_stream(
            spark,
            log_stream(spark, args.tables_dir),
            read_lexicon_lines(spark, table_path(args.tables_dir, "lexicon_lines")),
            args.checkpoint,
            streaming_tables(spark),
            SentimentStream(region=args.region, resend_seconds=args.resend_seconds),
            available_now=args.once,
        )
        print(f"stream run {run_id} started", flush=True)
        run_until_done(query)
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; one of: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.tables_dir).show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
