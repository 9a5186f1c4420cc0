"""The batch jobs that have expected-result SQL, by the name of their result."""

from moodscope.plans import archive, feed, hourly_upkeep, lexicon, scoring, streams, text

JOBS = {
    "flatten_posts": archive.flatten_archive,
    "batch_located_posts": archive.batch_located_posts,
    "language_counts": archive.language_counts,
    "duplicate_post_ids": archive.duplicate_post_ids,
    "top_posters": archive.top_posters,
    "location_source_counts": archive.location_source_counts,
    "posts_in_region": archive.posts_in_region,
    "posts_in_box": archive.posts_in_box,
    "region_post_counts": archive.region_post_counts,
    "keyword_posts": archive.keyword_posts,
    "post_token_counts": archive.post_token_counts,
    "post_word_totals": archive.post_word_totals,
    "daily_word_counts": archive.daily_word_counts,
    "top_words": archive.top_words,
    "batch_sentiment_job": scoring.english_sentiment,
    "batch_region_sentiment": scoring.batch_region_sentiment,
    "lexicon_word_matches": scoring.lexicon_word_matches,
    "user_sentiment_summary": scoring.user_sentiment_summary,
    "hourly_sentiment": scoring.hourly_sentiment,
    "unmatched_top_words": scoring.unmatched_top_words,
    "top_sentiment_posts": scoring.top_sentiment_posts,
    "sentiment_histogram": scoring.sentiment_histogram,
    "lexicon_coverage": scoring.lexicon_coverage,
    "region_sentiment_summary": scoring.region_sentiment_summary,
    "geo_grid_sentiment": scoring.geo_grid_sentiment,
    "load_lexicon": lexicon.load_main_lexicon,
    "validate_lexicon_lines": lexicon.invalid_lexicon_lines,
    "lexicon_duplicate_keys": lexicon.lexicon_duplicate_keys,
    "unreachable_lexicon_keys": lexicon.unreachable_lexicon_keys,
    "lexicon_line_counts": lexicon.lexicon_line_counts,
    "scan_text_lines": text.text_lines,
    "word_count_lines": text.word_count_lines,
    "needle_line_counts": text.needle_line_counts,
    "lines_containing": text.lines_with,
    "tumbling_batch_assignment": feed.tumbling_batch_assignment,
    "stream_file_word_count": streams.stream_file_word_count,
    "stream_lines_containing": streams.stream_lines_containing,
    "hashtag_sentiment": scoring.hashtag_sentiment,
    "region_hourly_sentiment": scoring.region_hourly_sentiment,
    "purge_deleted_posts": scoring.purge_deleted_posts,
    "lexicon_patch_merge": scoring.patched_sentiment,
    "word_shift": scoring.word_shift,
    "hourly_sentiment_upkeep": hourly_upkeep.hourly_sentiment_upkeep,
    "lexicon_score_proposals": scoring.lexicon_score_proposals,
}
