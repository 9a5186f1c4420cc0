"""Schemas of the inputs and result tables.

Nested post records are always read with an explicit schema: inference types a
field that is null throughout a file as a string, after which nested access
fails, and it costs an extra pass over the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One post as the feed delivers it, restricted to the fields scoring uses.
POST_JSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "user",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField(
            "coordinates",
            T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
        ),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField(
                        "bounding_box",
                        T.StructType(
                            [
                                T.StructField(
                                    "coordinates",
                                    T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# The archived post table: the feed record plus post time and deletion notices.
POSTS_ARCHIVE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        POST_JSON["user"],
        POST_JSON["coordinates"],
        POST_JSON["place"],
        T.StructField(
            "delete",
            T.StructType(
                [
                    T.StructField(
                        "status",
                        T.StructType(
                            [T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType())]
                        ),
                    )
                ]
            ),
        ),
    ]
)

# Records of a message log topic, as a log consumer (or its archive) yields them.
LOG_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Lines of text files, with their file and position.
TEXT_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Raw lines of lexicon files.
LEXICON_LINE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FLAT_POST_COLUMNS = [
    "tweet_id",
    "lang",
    "user_id",
    "user_name",
    "bb_latitude",
    "gl_latitude",
    "bb_longitude",
    "gl_longitude",
    "text",
]

LEXICON_DDL = (
    "dictionary STRING, rank INT, sentiment_value FLOAT, other1 FLOAT, "
    "other2 STRING, other3 STRING, other4 STRING"
)

# Result tables: the fixed schemas of the two outputs.
POSTS_OUTPUT_DDL = (
    "tweet_id BIGINT, lang STRING, user_id BIGINT, user_name STRING, "
    "latitude DOUBLE, longitude DOUBLE, text STRING"
)
SENTIMENT_OUTPUT_DDL = (
    "tweet_id BIGINT, sentiment_value DOUBLE, matched_words BIGINT, "
    "tweet_words BIGINT, confidency_value DOUBLE"
)
POSTS_OUTPUT_COLUMNS = ["tweet_id", "lang", "user_id", "user_name", "latitude", "longitude", "text"]
SENTIMENT_OUTPUT_COLUMNS = [
    "tweet_id",
    "sentiment_value",
    "matched_words",
    "tweet_words",
    "confidency_value",
]
