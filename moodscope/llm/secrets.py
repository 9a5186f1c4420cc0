"""Secrets in whole texts: keyword prefilter, anchored patterns, embedded checksums.

One pass of an Aho-Corasick automaton finds the keywords that every credential
of a kind starts with; the kind's pattern is tried at those places only, from
left to right and past the end of the last match, so the matches are those of
a search over the whole text.  Long runs of hexadecimal digits have no
keyword and are searched for directly.  Tokens that carry a checksum count only
if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In this order spans with the same start are listed.
PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "checked")
PLACEHOLDER = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Access tokens of code hosts and package registries: 30 random characters and
# their CRC-32 as six base-62 digits.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}
_UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

Span = tuple[str, int, int]


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    rest, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        out = _DIGITS[digit] + out
    return out


def _valid(kind: str, match: re.Match[str]) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    return checksum(match[1]) == match[2]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            out.add_word(word, (kind, len(word)))
    out.make_automaton()
    return out


def find_secrets(text: str) -> list[Span]:
    """(kind, start, end) of every secret, in code points with the end exclusive, by start, then kind."""
    lower = text.lower()
    if len(lower) != len(text):  # some letters grow when lower-cased
        lower = text.translate(_UPPER)
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    passed = dict.fromkeys(_PATTERNS, 0)
    for last, (kind, size) in _automaton().iter(lower):
        start = last + 1 - size
        if start >= passed[kind] and (match := _PATTERNS[kind].match(text, start)):
            passed[kind] = match.end()
            if _valid(kind, match):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str) -> str:
    """``text`` with every secret, or run of overlapping ones, replaced by a placeholder."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for texts in columns:
        yield pa.array((find_secrets(text.as_py() or "") for text in texts), pa.list_(span))


def _masked(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        yield pa.array((None if (t := text.as_py()) is None else mask_secrets(t) for text in texts), pa.string())


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) of the secrets in a text column; null has none."""
    return F.arrow_udf(_spans, "array<struct<kind:string,start:int,end:int>>")(text)


def without_secrets(text: Column) -> Column:
    """A text column with its secrets masked; null stays null."""
    return F.arrow_udf(_masked, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text, one row per input row; a null text has none.

    Returns the id column, ``n_assign``, ``n_access`` and ``n_hex`` (counts),
    ``base_sha256`` (digest of the spans of these three kinds) and ``spans``,
    all spans as ``kind:start:end`` joined by commas.  Other columns are ignored.
    """
    found = docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("found", lambda s: s.kind.isin(*PLAIN_KINDS))
    return found.select(
        id_col, *map(count, PLAIN_KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
