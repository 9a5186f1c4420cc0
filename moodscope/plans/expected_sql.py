"""Expected-result SQL for DuckDB, stating what the batch jobs return.

Each constant computes one job's result over the input tables registered as
views under their own names (``posts``, ``lexicon_lines``, ``text_lines``,
``feed_messages``).  The SQL is written independently of the Spark plans
(for example, sentiment uses the straightforward two-join form, not the fused
single aggregation), so comparing the two checks the plans.  Timestamps are
built from epoch microseconds, so results do not depend on a time zone.
"""

from __future__ import annotations

# Words of a text: split on U+0020 only, trailing empty words dropped.
_PIECES = (
    "CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({t}, ' '), ' ') END"
)

# Cleaned token of a word.  DuckDB's lower() uses the simple case mapping; the
# full Unicode mapping lower-cases U+0130 to "i" followed by U+0307, as Spark does.
_TOKEN = "regexp_extract(lower(replace({p}, chr(304), 'i' || chr(775))), '[A-Za-z0-9_]+(''[A-Za-z0-9_]+)?', 0)"

_FLOAT_RE = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_TRIMMED = r"regexp_replace({f}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _float(f: str) -> str:
    t = _TRIMMED.format(f=f)
    return f"CASE WHEN regexp_full_match({t}, '{_FLOAT_RE}') THEN TRY_CAST({t} AS FLOAT) END"


# Typed lexicon lines of every file, with the reason a line fails to load.
LEXICON_LINES_TYPED_CTE = f"""
lex_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
  FROM lexicon_lines),
lex_typed AS (
  SELECT file, line_no, f[1] AS dictionary,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS rank,
         {_float("f[3]")} AS sentiment_value,
         {_float("f[4]")} AS other1,
         f[5] AS other2, f[6] AS other3, f[7] AS other4, len(f) AS n_fields
  FROM lex_fields),
lex_checked AS (
  SELECT *, CASE WHEN n_fields < 7 THEN 'too_few_fields'
                 WHEN rank IS NULL OR sentiment_value IS NULL OR other1 IS NULL THEN 'bad_number'
            END AS reason
  FROM lex_typed),
lexicon AS (
  SELECT dictionary, rank, sentiment_value, other1, other2, other3, other4
  FROM lex_checked WHERE file = 'happiness_words.tsv')"""

# English rows as flat posts with resolved location.
ENGLISH_LOCATED_CTE = """
flat AS (
  SELECT id AS tweet_id, lang, "user".id AS user_id, "user".name AS user_name,
         place.bounding_box.coordinates[1][1][-1] AS bb_latitude,
         coordinates.coordinates[-1] AS gl_latitude,
         place.bounding_box.coordinates[1][1][1] AS bb_longitude,
         coordinates.coordinates[1] AS gl_longitude,
         text, created_at
  FROM posts),
located AS (
  SELECT tweet_id, lang, user_id, user_name,
         coalesce(gl_latitude, bb_latitude) AS latitude,
         coalesce(gl_longitude, bb_longitude) AS longitude, text, created_at
  FROM flat WHERE lang = 'en')"""

# Token occurrences of English rows with non-null ids.
ENGLISH_TOKENS_CTE = f"""
pieces AS (
  SELECT tweet_id, unnest({_PIECES.format(t="text")}) AS piece
  FROM located WHERE tweet_id IS NOT NULL),
tokens AS (SELECT tweet_id, {_TOKEN.format(p="piece")} AS word FROM pieces)"""

# Sentiment rows, two-join form.
SENTIMENT_CTE = """
totals AS (SELECT tweet_id, count(*) AS tweet_words FROM tokens GROUP BY tweet_id),
scores AS (
  SELECT tweet_id, avg(sentiment_value::DOUBLE) AS sentiment_value, count(*) AS matched_words
  FROM tokens JOIN lexicon ON word = dictionary GROUP BY tweet_id),
sentiment AS (
  SELECT tweet_id, sentiment_value, matched_words, tweet_words,
         matched_words::DOUBLE / tweet_words AS confidency_value
  FROM scores JOIN totals USING (tweet_id))"""

REGIONS_CTE = """
regions(region, south, west, north, east) AS (VALUES
  ('Australia', -42.565406, 112.894454, -12.141625, 155.521404),
  ('London', 51.248325, -0.637189, 51.734844, 0.311755),
  ('USA', 23.357475, -126.549851, 49.178176, -66.960012),
  ('Lombardia', 44.973063, 8.488667, 46.5868, 10.75668),
  ('UK', 49.788002, -7.739949, 60.999482, 1.488566),
  ('world', -90.0, -180.0, 90.0, 180.0))"""

_IN_REGION = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN south AND north "
    "AND longitude BETWEEN west AND east"
)

_POSTS_OUT = "tweet_id, lang, user_id, user_name, latitude, longitude, text"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ENGLISH_SENTIMENT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)}
SELECT * FROM sentiment"""

FLAT_POSTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE)}
SELECT tweet_id, lang, user_id, user_name, bb_latitude, gl_latitude, bb_longitude, gl_longitude, text FROM flat"""

LOCATED_POSTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE)}
SELECT {_POSTS_OUT} FROM located"""

LANGUAGE_COUNTS_SQL = """
SELECT lang, count(*) AS rows, coalesce(lang = 'en', false) AS kept FROM posts GROUP BY lang"""

LOCATION_SOURCE_COUNTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE)}
SELECT CASE WHEN coalesce(gl_latitude, bb_latitude) IS NULL OR coalesce(gl_longitude, bb_longitude) IS NULL THEN 'none'
            WHEN gl_latitude IS NOT NULL AND gl_longitude IS NOT NULL THEN 'point'
            WHEN gl_latitude IS NULL AND gl_longitude IS NULL THEN 'place'
            ELSE 'mixed' END AS source,
       count(*) AS posts
FROM flat WHERE lang = 'en' GROUP BY ALL"""

LONDON_POSTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE, REGIONS_CTE)}
SELECT {_POSTS_OUT} FROM located, regions WHERE region = 'London' AND {_IN_REGION}"""

BOX_POSTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE)}
SELECT {_POSTS_OUT} FROM located
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN 35.0 AND 60.0 AND longitude BETWEEN -10.0 AND 30.0"""

REGION_POST_COUNTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE, REGIONS_CTE)}
SELECT r.region, count(l.latitude) AS posts
FROM regions r LEFT JOIN located l
  ON l.latitude IS NOT NULL AND l.longitude IS NOT NULL
 AND l.latitude BETWEEN r.south AND r.north AND l.longitude BETWEEN r.west AND r.east
GROUP BY r.region"""

KEYWORD_POSTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE)}
SELECT {_POSTS_OUT} FROM located
WHERE len(list_filter(list_transform({_PIECES.format(t="text")}, lambda p: {_TOKEN.format(p="p")}),
                      lambda w: w IN ('the', 'happy', 'mood'))) > 0"""

POST_TOKEN_COUNTS_SQL = f"""{_with(ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE)}
SELECT tweet_id, word, count(*) AS occurrences FROM tokens GROUP BY tweet_id, word"""

POST_WORD_TOTALS_SQL = f"""{_with(ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE)}
SELECT tweet_id, count(*) AS tweet_words FROM tokens GROUP BY tweet_id"""

_ALL_ENGLISH_TOKENS_CTE = f"""
all_pieces AS (
  SELECT created_at, unnest({_PIECES.format(t="text")}) AS piece FROM posts WHERE lang = 'en'),
all_tokens AS (SELECT created_at, {_TOKEN.format(p="piece")} AS word FROM all_pieces)"""

TOP_WORDS_SQL = f"""{_with(_ALL_ENGLISH_TOKENS_CTE)},
counts AS (SELECT word, count(*) AS occurrences FROM all_tokens WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM counts ORDER BY occurrences DESC, word LIMIT 100"""

DAILY_WORD_COUNTS_SQL = f"""{_with(_ALL_ENGLISH_TOKENS_CTE)}
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER)) AS day,
       word, count(*) AS occurrences
FROM all_tokens WHERE word <> '' AND created_at IS NOT NULL GROUP BY ALL"""

UNMATCHED_TOP_WORDS_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, _ALL_ENGLISH_TOKENS_CTE)},
counts AS (
  SELECT word, count(*) AS occurrences FROM all_tokens
  WHERE word <> '' AND word NOT IN (SELECT dictionary FROM lexicon WHERE dictionary IS NOT NULL)
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM counts ORDER BY occurrences DESC, word LIMIT 100"""

TOP_POSTERS_SQL = """
WITH authored AS (SELECT "user".id AS user_id, "user".name AS name FROM posts WHERE "user".id IS NOT NULL),
per_user AS (SELECT user_id, count(*) AS posts, count(DISTINCT name) AS names FROM authored GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts,
       posts::DOUBLE / (SELECT count(*) FROM authored) AS share, names
FROM per_user ORDER BY posts DESC, user_id LIMIT 20"""

DUPLICATE_POST_IDS_SQL = """
WITH rows AS (SELECT * FROM posts WHERE id IS NOT NULL),
distinct_rows AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM rows) GROUP BY id),
texts AS (SELECT id, count(*) AS distinct_texts FROM (SELECT DISTINCT id, text FROM rows) GROUP BY id)
SELECT id, count(*) AS copies, any_value(distinct_texts) AS distinct_texts, any_value(d.n) = 1 AS identical
FROM rows JOIN texts USING (id) JOIN distinct_rows d USING (id)
GROUP BY id HAVING count(*) >= 2"""

BATCH_REGION_SENTIMENT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, REGIONS_CTE)},
in_region AS (SELECT l.* FROM located l, regions WHERE region = 'London' AND {_IN_REGION}),
pieces AS (SELECT tweet_id, unnest({_PIECES.format(t="text")}) AS piece FROM in_region WHERE tweet_id IS NOT NULL),
tokens AS (SELECT tweet_id, {_TOKEN.format(p="piece")} AS word FROM pieces),{SENTIMENT_CTE}
SELECT * FROM sentiment"""

LEXICON_WORD_MATCHES_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE)},
per_key AS (SELECT dictionary, count(*) AS entries, avg(sentiment_value::DOUBLE) AS mean_value
            FROM lexicon GROUP BY dictionary),
per_word AS (SELECT word, count(*) AS occurrences, count(DISTINCT tweet_id) AS posts FROM tokens GROUP BY word)
SELECT dictionary, occurrences, entries, occurrences * entries AS matches, posts, mean_value
FROM per_word JOIN per_key ON word = dictionary"""

USER_SENTIMENT_SUMMARY_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)},
authors AS (SELECT DISTINCT tweet_id, user_id FROM located WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, count(*) AS scored_posts, avg(sentiment_value) AS mean_sentiment,
       sum(matched_words) AS total_matches
FROM sentiment JOIN authors USING (tweet_id) GROUP BY user_id"""

HOURLY_SENTIMENT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)},
posted AS (SELECT tweet_id, min(created_at) AS t FROM located WHERE tweet_id IS NOT NULL GROUP BY tweet_id)
SELECT make_timestamp(epoch_us(t) - epoch_us(t) % 3600000000) AS hour_start,
       count(*) AS scored_posts, avg(sentiment_value) AS mean_sentiment,
       sum(sentiment_value * matched_words) / sum(matched_words) AS weighted_sentiment
FROM sentiment JOIN posted USING (tweet_id) WHERE t IS NOT NULL GROUP BY ALL"""

TOP_SENTIMENT_POSTS_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)},
ranked AS (
  SELECT 'top' AS direction,
         CAST(row_number() OVER (ORDER BY sentiment_value DESC, tweet_id) AS INTEGER) AS rank,
         tweet_id, sentiment_value, matched_words FROM sentiment
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY sentiment_value, tweet_id) AS INTEGER),
         tweet_id, sentiment_value, matched_words FROM sentiment)
SELECT * FROM ranked WHERE rank <= 100"""

SENTIMENT_HISTOGRAM_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)}
SELECT floor(sentiment_value / 0.5) * 0.5 AS bin_start, count(*) AS posts,
       avg(confidency_value) AS mean_confidency
FROM sentiment GROUP BY ALL"""

LEXICON_COVERAGE_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)}
SELECT (SELECT count(*) FROM located) AS english_rows,
       (SELECT count(*) FROM totals) AS posts_with_tokens,
       (SELECT count(*) FROM sentiment) AS scored_posts,
       (SELECT sum(tweet_words) FROM totals)::BIGINT AS tokens,
       (SELECT sum(matched_words) FROM sentiment)::BIGINT AS matches,
       (SELECT sum(matched_words) FROM sentiment)::DOUBLE / (SELECT sum(tweet_words) FROM totals) AS coverage"""

REGION_SENTIMENT_SUMMARY_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, REGIONS_CTE)},
tagged AS (SELECT region, l.* FROM located l, regions WHERE {_IN_REGION}),
pieces AS (SELECT region, tweet_id, unnest({_PIECES.format(t="text")}) AS piece FROM tagged WHERE tweet_id IS NOT NULL),
tokens AS (SELECT region, tweet_id, {_TOKEN.format(p="piece")} AS word FROM pieces),
totals AS (SELECT region, tweet_id, count(*) AS tweet_words FROM tokens GROUP BY ALL),
scores AS (SELECT region, tweet_id, avg(sentiment_value::DOUBLE) AS sentiment_value, count(*) AS matched_words
           FROM tokens JOIN lexicon ON word = dictionary GROUP BY ALL),
sentiment AS (SELECT region, tweet_id, sentiment_value, matched_words,
                     matched_words::DOUBLE / tweet_words AS confidency_value
              FROM scores JOIN totals USING (region, tweet_id))
SELECT region, count(*) AS scored_posts, avg(sentiment_value) AS mean_sentiment,
       sum(sentiment_value * matched_words) / sum(matched_words) AS weighted_sentiment,
       avg(confidency_value) AS mean_confidency
FROM sentiment GROUP BY region"""

GEO_GRID_SENTIMENT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE)},
cells AS (SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
                 tweet_id, text FROM located
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND tweet_id IS NOT NULL),
pieces AS (SELECT cell_lat, cell_lon, tweet_id, unnest({_PIECES.format(t="text")}) AS piece FROM cells),
tokens AS (SELECT cell_lat, cell_lon, tweet_id, {_TOKEN.format(p="piece")} AS word FROM pieces),
totals AS (SELECT cell_lat, cell_lon, tweet_id, count(*) AS tweet_words FROM tokens GROUP BY ALL),
scores AS (SELECT cell_lat, cell_lon, tweet_id, avg(sentiment_value::DOUBLE) AS sentiment_value
           FROM tokens JOIN lexicon ON word = dictionary GROUP BY ALL)
SELECT cell_lat, cell_lon, count(*) AS scored_posts, avg(sentiment_value) AS mean_sentiment,
       sum(tweet_words) AS tokens
FROM scores JOIN totals USING (cell_lat, cell_lon, tweet_id) GROUP BY cell_lat, cell_lon"""

LOAD_LEXICON_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE)}
SELECT * FROM lexicon"""

INVALID_LEXICON_LINES_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE)}
SELECT file, line_no, reason FROM lex_checked WHERE reason IS NOT NULL"""

LEXICON_DUPLICATE_KEYS_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE)}
SELECT dictionary, count(*) AS entries, min(sentiment_value) AS min_value, max(sentiment_value) AS max_value
FROM lexicon GROUP BY dictionary HAVING count(*) >= 2"""

UNREACHABLE_LEXICON_KEYS_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE)}
SELECT dictionary, count(*) AS entries FROM lexicon
WHERE NOT regexp_full_match(dictionary, '([a-z0-9_]+(''[a-z0-9_]+)?)?')
GROUP BY dictionary"""

LEXICON_LINE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM lexicon_lines WHERE file = 'happiness_words.tsv'"""

TEXT_LINES_SQL = "SELECT path, line_no, value FROM text_lines"

LINES_WITH_THE_SQL = "SELECT path, line_no, value FROM text_lines WHERE contains(value, 'the')"

NEEDLE_LINE_COUNTS_SQL = """
SELECT needle, (SELECT count(*) FROM text_lines WHERE contains(value, needle)) AS lines
FROM (VALUES ('a'), ('b'), ('the'), ('The'), ('é'), (' '), ('')) AS n(needle)"""

WORD_COUNT_LINES_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_PIECES.format(t="value")}) AS word FROM text_lines) GROUP BY word"""

TUMBLING_BATCHES_SQL = """
SELECT topic, partition, "offset",
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 25000000) AS batch_start
FROM feed_messages"""

FILE_WORD_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(modified_at) - epoch_us(modified_at) % 1000000) AS batch_start,
       word, count(*) AS count
FROM (SELECT modified_at, unnest({_PIECES.format(t="value")}) AS word FROM text_lines) GROUP BY ALL"""

STREAM_LINES_WITH_THE_SQL = """
SELECT make_timestamp(epoch_us(modified_at) - epoch_us(modified_at) % 1000000) AS batch_start,
       path, line_no, value
FROM text_lines WHERE contains(value, 'the')"""


HASHTAG_SENTIMENT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)},
tags AS (
  SELECT DISTINCT tweet_id, {_TOKEN.format(p="piece")} AS hashtag
  FROM pieces WHERE starts_with(piece, '#')),
used AS (SELECT * FROM tags WHERE hashtag <> '')
SELECT hashtag, count(*) AS scored_posts, avg(sentiment_value) AS mean_sentiment,
       sum(matched_words) AS total_matches
FROM sentiment JOIN used USING (tweet_id) GROUP BY hashtag"""

REGION_HOURLY_SENTIMENT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, REGIONS_CTE)},
tagged AS (SELECT region, l.* FROM located l, regions WHERE {_IN_REGION}),
pieces AS (SELECT region, tweet_id, unnest({_PIECES.format(t="text")}) AS piece FROM tagged WHERE tweet_id IS NOT NULL),
tokens AS (SELECT region, tweet_id, {_TOKEN.format(p="piece")} AS word FROM pieces),
scores AS (SELECT region, tweet_id, avg(sentiment_value::DOUBLE) AS sentiment_value
           FROM tokens JOIN lexicon ON word = dictionary GROUP BY ALL),
posted AS (SELECT region, tweet_id, min(created_at) AS t FROM tagged WHERE tweet_id IS NOT NULL GROUP BY ALL)
SELECT region, make_timestamp(epoch_us(t) - epoch_us(t) % 3600000000) AS hour_start,
       count(*) AS scored_posts, avg(sentiment_value) AS mean_sentiment
FROM scores JOIN posted USING (region, tweet_id) WHERE t IS NOT NULL GROUP BY ALL"""

# The lexicon with the words of both patches replaced by their loadable lines.
PATCHED_LEXICON_CTE = f"""
{LEXICON_LINES_TYPED_CTE.replace("FROM lexicon_lines)", "FROM (FROM lexicon_lines UNION ALL FROM lexicon_patch_lines))")},
patch AS (
  SELECT dictionary, rank, sentiment_value, other1, other2, other3, other4
  FROM lex_checked WHERE file <> 'happiness_words.tsv' AND reason IS NULL),
patched AS (
  SELECT * FROM patch UNION ALL
  SELECT * FROM lexicon WHERE dictionary NOT IN (SELECT dictionary FROM patch))"""

PATCHED_SENTIMENT_SQL = f"""{_with(PATCHED_LEXICON_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE)},
{SENTIMENT_CTE.replace("JOIN lexicon ", "JOIN patched ")}
SELECT * FROM sentiment"""

_NOT_DELETED = """tweet_id IS NULL OR tweet_id NOT IN (
  SELECT "delete".status.id FROM posts WHERE "delete".status.id IS NOT NULL)"""

UNDELETED_SENTIMENT_SQL = f"{ENGLISH_SENTIMENT_SQL} WHERE {_NOT_DELETED}"
UNDELETED_POSTS_SQL = f"SELECT * FROM ({LOCATED_POSTS_SQL}) WHERE {_NOT_DELETED}"

# The archive without the posts that a notice names.
UNDELETED_HOURLY_SENTIMENT_SQL = HOURLY_SENTIMENT_SQL.replace(
    "FROM sentiment JOIN posted", f"FROM (SELECT * FROM sentiment WHERE {_NOT_DELETED}) JOIN posted"
)

SCORE_PROPOSALS_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE, ENGLISH_TOKENS_CTE, SENTIMENT_CTE)},
uses AS (
  SELECT tweet_id, user_id, unnest({_PIECES.format(t="text")}) AS piece FROM located JOIN sentiment USING (tweet_id)),
unknown AS (
  SELECT * FROM (SELECT tweet_id, user_id, {_TOKEN.format(p="piece")} AS word FROM uses)
  WHERE word <> '' AND word NOT IN (SELECT dictionary FROM lexicon)),
means AS (
  SELECT word, count(*) AS posts, avg(sentiment_value) AS proposed_value
  FROM (SELECT DISTINCT word, tweet_id FROM unknown) JOIN sentiment USING (tweet_id) GROUP BY word)
SELECT word, count(DISTINCT user_id) AS authors, any_value(posts) AS posts, any_value(proposed_value) AS proposed_value
FROM unknown JOIN means USING (word) GROUP BY word HAVING count(DISTINCT user_id) >= 20"""

WORD_SHIFT_SQL = f"""{_with(LEXICON_LINES_TYPED_CTE, ENGLISH_LOCATED_CTE)},
pieces AS (
  SELECT epoch_us(created_at) < epoch_us(TIMESTAMP '2026-03-08') AS early, unnest({_PIECES.format(t="text")}) AS piece
  FROM located WHERE epoch_us(created_at) >= epoch_us(TIMESTAMP '2026-03-01')
                 AND epoch_us(created_at) < epoch_us(TIMESTAMP '2026-03-15')),
matches AS (
  SELECT dictionary AS word, early, sentiment_value::DOUBLE AS score
  FROM (SELECT early, {_TOKEN.format(p="piece")} AS token FROM pieces) JOIN lexicon ON token = dictionary),
shares AS (
  SELECT word, avg(score) AS value,
         count(*) FILTER (early) / (SELECT count(*) FROM matches WHERE early) AS share_before,
         count(*) FILTER (NOT early) / (SELECT count(*) FROM matches WHERE NOT early) AS share_after
  FROM matches GROUP BY word)
SELECT *, (value - (SELECT sum(value * share_before) FROM shares)) * (share_after - share_before) AS contribution
FROM shares WHERE share_before IS NOT NULL AND share_after IS NOT NULL"""


def expected_sql() -> dict[str, str]:
    """Expected-result SQL keyed by the job it states."""
    return {
        "flatten_posts": FLAT_POSTS_SQL,
        "batch_located_posts": LOCATED_POSTS_SQL,
        "language_counts": LANGUAGE_COUNTS_SQL,
        "duplicate_post_ids": DUPLICATE_POST_IDS_SQL,
        "top_posters": TOP_POSTERS_SQL,
        "location_source_counts": LOCATION_SOURCE_COUNTS_SQL,
        "posts_in_region": LONDON_POSTS_SQL,
        "posts_in_box": BOX_POSTS_SQL,
        "region_post_counts": REGION_POST_COUNTS_SQL,
        "keyword_posts": KEYWORD_POSTS_SQL,
        "post_token_counts": POST_TOKEN_COUNTS_SQL,
        "post_word_totals": POST_WORD_TOTALS_SQL,
        "daily_word_counts": DAILY_WORD_COUNTS_SQL,
        "top_words": TOP_WORDS_SQL,
        "batch_sentiment_job": ENGLISH_SENTIMENT_SQL,
        "batch_region_sentiment": BATCH_REGION_SENTIMENT_SQL,
        "lexicon_word_matches": LEXICON_WORD_MATCHES_SQL,
        "user_sentiment_summary": USER_SENTIMENT_SUMMARY_SQL,
        "hourly_sentiment": HOURLY_SENTIMENT_SQL,
        "unmatched_top_words": UNMATCHED_TOP_WORDS_SQL,
        "top_sentiment_posts": TOP_SENTIMENT_POSTS_SQL,
        "sentiment_histogram": SENTIMENT_HISTOGRAM_SQL,
        "lexicon_coverage": LEXICON_COVERAGE_SQL,
        "region_sentiment_summary": REGION_SENTIMENT_SUMMARY_SQL,
        "geo_grid_sentiment": GEO_GRID_SENTIMENT_SQL,
        "load_lexicon": LOAD_LEXICON_SQL,
        "validate_lexicon_lines": INVALID_LEXICON_LINES_SQL,
        "lexicon_duplicate_keys": LEXICON_DUPLICATE_KEYS_SQL,
        "unreachable_lexicon_keys": UNREACHABLE_LEXICON_KEYS_SQL,
        "lexicon_line_counts": LEXICON_LINE_COUNTS_SQL,
        "scan_text_lines": TEXT_LINES_SQL,
        "word_count_lines": WORD_COUNT_LINES_SQL,
        "needle_line_counts": NEEDLE_LINE_COUNTS_SQL,
        "lines_containing": LINES_WITH_THE_SQL,
        "tumbling_batch_assignment": TUMBLING_BATCHES_SQL,
        "stream_file_word_count": FILE_WORD_COUNTS_SQL,
        "stream_lines_containing": STREAM_LINES_WITH_THE_SQL,
        "hashtag_sentiment": HASHTAG_SENTIMENT_SQL,
        "region_hourly_sentiment": REGION_HOURLY_SENTIMENT_SQL,
        "purge_deleted_posts": UNDELETED_SENTIMENT_SQL,
        "lexicon_patch_merge": PATCHED_SENTIMENT_SQL,
        "word_shift": WORD_SHIFT_SQL,
        "hourly_sentiment_upkeep": UNDELETED_HOURLY_SENTIMENT_SQL,
        "lexicon_score_proposals": SCORE_PROPOSALS_SQL,
    }
