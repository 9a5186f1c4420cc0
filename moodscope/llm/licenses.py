"""Licence notices in whole texts, also misspelt ones.

Texts are compared as words: runs of ASCII digits, lower-cased letters and all
characters outside ASCII.  A notice that may hold k wrong characters is cut
into k + 1 pieces, one of which must stand in the text unchanged.  One pass of
an Aho-Corasick automaton finds these pieces; only around them does a pattern
with bounded errors decide, and tell where the notice starts and ends.
Short phrases that name a licence by themselves are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """A notice, its licence, the number of wrong characters allowed, and a word that must be right."""

    text: str
    label: str
    edits: int
    key: str = ""


NOTICES = (
    Notice("under the mit license", "mit", 2, "mit"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 7),
    Notice("apache license version 2", "apache-2", 2, "2"),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 4, "noncommercial"),
    Notice("gnu general public license", "gpl", 2, "gnu"),
    Notice("gnu lesser general public license", "lgpl", 3, "lesser"),
    Notice("gnu affero general public license", "agpl", 3, "affero"),
    Notice("mozilla public license version 2", "mpl-2", 3, "2"),
    Notice("redistribution and use in source and binary forms with or without modification are permitted", "bsd", 9),
    Notice("permission to use copy modify and or distribute this software for any purpose", "isc", 7),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 7),
)

# A-Z to lower case, and every other ASCII character but letters and digits to a space.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Place(NamedTuple):
    """Where a notice stands, in words from 0 with the end exclusive; ``phrase`` if found as an exact phrase."""

    label: str
    start: int
    end: int
    score: float
    phrase: bool


def words_of(text: str) -> list[str]:
    """The words of a text as notices are compared with them."""
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).decode("utf-8", "surrogatepass").split(" ")


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """The notice in ``edits`` + 1 pieces of nearly equal length, each with its offset."""
    size, count = len(notice.text), notice.edits + 1
    cuts = [size * i // count for i in range(count + 1)]
    return [(a, notice.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def _automaton() -> tuple[ahocorasick.Automaton, list[regex.Pattern]]:
    found: dict[str, list[tuple[int, int]]] = {phrase: [(-1, 0)] for phrase in PHRASES}
    for number, notice in enumerate(NOTICES):
        for offset, piece in pieces(notice):
            found.setdefault(piece, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, (piece, uses))
    automaton.make_automaton()
    # The match with the fewest errors, from the start to the end of words.
    patterns = [regex.compile(rf"(?b)(?<![^ ])(?:{n.text}){{e<={n.edits}}}(?![^ ])") for n in NOTICES]
    return automaton, patterns


def _fuzzy(joined: str, number: int, start: int) -> tuple[int, int, int] | None:
    """Start, end and errors of a notice that should begin about at ``start``, or None."""
    notice, pattern = NOTICES[number], _automaton()[1][number]
    low = max(0, start - notice.edits)
    high = joined.find(" ", min(len(joined), start + len(notice.text) + notice.edits))
    match = pattern.search(joined, low, high if high >= 0 else len(joined))
    if match is None or (notice.key and notice.key not in match[0].split(" ")):
        return None
    return match.start(), match.end(), sum(match.fuzzy_counts)


def find_licenses(text: str) -> tuple[int, list[Place]]:
    """The number of words of a text, and its notices in order, each place once per licence and kind."""
    words = [w for w in words_of(text) if w]
    joined = " ".join(words)
    spans: set[tuple[int, int, str, float, bool]] = set()
    tried: set[tuple[int, int]] = set()
    for last, (piece, uses) in _automaton()[0].iter(joined):
        at, end = last + 1 - len(piece), last + 1
        for number, offset in uses:
            if number < 0:
                if (not at or joined[at - 1] == " ") and (end == len(joined) or joined[end] == " "):
                    spans.add((at, end, PHRASES[piece], 1.0, True))
            elif (number, at - offset) not in tried:
                tried.add((number, at - offset))
                if found := _fuzzy(joined, number, at - offset):
                    notice = NOTICES[number]
                    spans.add((found[0], found[1], notice.label, 1 - found[2] / len(notice.text), False))
    places, passed, before = [], 0, 0
    for start, end, label, score, phrase in sorted(spans):
        before += joined.count(" ", passed, start)
        passed = start
        places.append(Place(label, before, before + joined.count(" ", start, end) + 1, score, phrase))
    return len(words), places


_PLACE = pa.struct(
    [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("phrase", pa.bool_())]
)
_FOUND = pa.struct([("n_words", pa.int64()), ("places", pa.list_(_PLACE))])


def _found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        rows = (find_licenses(text.as_py() or "") for text in texts)
        yield pa.array(({"n_words": n, "places": [p._asdict() for p in places]} for n, places in rows), _FOUND)


def license_places(text: Column) -> Column:
    """The number of words of a text column and the licence notices in it; null has none."""
    kind = "struct<n_words:long,places:array<struct<label:string,start:long,end:long,score:double,phrase:boolean>>>"
    return F.arrow_udf(_found, kind)(text)


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every whole text, one row per input row; null and empty texts have none.

    Returns the id column and ``n_words``; of the exact phrases ``n_base`` (places),
    ``first_word`` and ``last_word`` (first and last start, null without any) and
    ``base_labels``; ``labels``, also of misspelt and longer notices; ``score``, 1 for a notice without
    errors and 0 for none; and ``spans``, all notices as ``label:start:end`` in words.
    Labels are distinct, sorted and joined by commas.  Other columns are ignored.
    """
    found = docs.select(F.col(id_col), license_places(F.col(text_col)).alias("found")).select(id_col, "found.*")
    phrases = F.filter("places", lambda p: p.phrase)
    starts = F.transform(phrases, lambda p: p.start)

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")

    return found.select(
        id_col,
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.score)), F.lit(0.0)).alias("score"),
        F.array_join(F.transform("places", lambda p: F.concat_ws(":", p.label, p.start, p.end)), ",").alias("spans"),
    )
