"""Word splitting and token cleaning.

Words are separated by U+0020 only: tabs, newlines and carriage returns stay
inside a word.  Leading and repeated spaces give empty words, which count;
trailing empty words are dropped, so ``''`` is one empty word and a text of
spaces only has none (the rules of Java's ``String.split(" ")``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned token is the first run of ASCII word characters of the lower-cased
# word, optionally joined to a second run by one straight apostrophe.
TOKEN_PATTERN = r"[A-Za-z0-9_]+('[A-Za-z0-9_]+)?"

# Whole-string form of the same rule, used to tell which lexicon keys a token
# can ever equal.
REACHABLE_KEY_PATTERN = r"^([a-z0-9_]+('[a-z0-9_]+)?)?\z"

# Well-formed UTF-8 sequences of two to four bytes, one character per byte.
_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
# All valid text from the last match on, then one byte that belongs to none.
_INVALID_BYTE = rf"\G((?:[\x00-\x7F]++|{'|'.join(_SEQUENCES)})*+)[\x80-\xFF]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str) -> Column:
    """Array of the space-separated words of ``text``; null stays null."""
    t = _col(text)
    trimmed = F.rtrim(t)
    return F.when((trimmed == F.lit("")) & (t != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def clean_token(word: Column | str) -> Column:
    """Lower-case a word and keep its first word-like run, else ``''``.

    ``#Love`` gives ``love``, ``happy,sad`` gives ``happy``, ``don't`` stays,
    ``don’t`` (curly apostrophe) gives ``don`` and ``café`` gives ``caf``.
    """
    return F.regexp_extract(F.lower(_col(word)), TOKEN_PATTERN, 0)


def tokens(text: Column | str) -> Column:
    """Array of the cleaned tokens of ``text``, one per word."""
    return F.transform(split_words(text), clean_token)


def is_reachable_key(word: Column | str) -> Column:
    """True when some cleaned token can equal ``word`` exactly."""
    return _col(word).rlike(REACHABLE_KEY_PATTERN)


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8; each byte outside a valid sequence becomes one U+FFFD."""
    text = _col(raw).cast("string")
    # As ISO-8859-1, every byte is one character, and so U+FFFD is three.
    mended = F.regexp_replace(F.decode(_col(raw), "ISO-8859-1"), _INVALID_BYTE, "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def hashtags(text: Column | str) -> Column:
    """Cleaned tokens of the words of ``text`` that start with ``#`` (empty ones dropped)."""
    tagged = F.filter(split_words(text), lambda w: w.startswith("#"))
    return F.filter(F.transform(tagged, clean_token), lambda t: t != F.lit(""))
