"""Posts from JSON text, read strictly.

A text is a post only if it holds exactly one JSON object.  A member of another
JSON type than expected is null, and the other members stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.schemas import POST_JSON

# The text is parsed as the first element of an array whose second one is this
# object.  Any text before, between or after them spoils the array.
_END = "end of post"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _untyped(schema: T.StructType) -> T.StructType:
    """``schema`` with variants for its text members, as the parser would turn any other value into text."""

    def member(field: T.StructField) -> T.StructField:
        kind = field.dataType
        if isinstance(kind, T.StructType):
            return T.StructField(field.name, _untyped(kind))
        return T.StructField(field.name, T.VariantType() if isinstance(kind, T.StringType) else kind)

    return T.StructType([member(f) for f in schema.fields])


_PARSED = T.ArrayType(
    T.StructType(
        [
            *[f if f.name == "timestamp_ms" else _untyped(T.StructType([f]))[0] for f in POST_JSON.fields],
            T.StructField("delete", T.VariantType()),
            T.StructField(_END, T.BooleanType()),
        ]
    )
)


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _whole_number(value: Column, path: str) -> Column:
    member = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "bigint"))


def with_post(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with the struct column ``post``: the post in ``text``, or null if it is not one JSON object.

    ``post`` holds the members that scoring uses, ``delete`` with the deleted
    post's ids, and ``is_notice``, which tells whether the object has a member
    ``delete`` of any kind.  Each text is parsed once: the parsed value comes out
    of a one-element generator, below which no filter on its members can move.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), _PARSED, _STRICT)
    pair = F.col("_parsed")
    post = pair.getItem(0)
    notice, user = post["delete"], post["user"]
    members = F.struct(
        post["id"].alias("id"),
        _text(post["lang"]).alias("lang"),
        _text(post["text"]).alias("text"),
        F.struct(user["id"].alias("id"), _text(user["name"]).alias("name")).alias("user"),
        post["coordinates"].alias("coordinates"),
        post["place"].alias("place"),
        post["timestamp_ms"].alias("timestamp_ms"),
        F.struct(
            F.struct(
                _whole_number(notice, "$.status.id").alias("id"), _whole_number(notice, "$.status.user_id").alias("user_id")
            ).alias("status")
        ).alias("delete"),
        notice.isNotNull().alias("is_notice"),
    )
    whole = (F.size(pair) == 2) & pair.getItem(1)[_END] & post.isNotNull()
    exploded = rows.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    return exploded.select(*rows.columns, F.when(whole, members).alias("post"))
