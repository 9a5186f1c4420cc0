"""Licence notices: exact phrases against a plain word search, and misspelt notices."""

from __future__ import annotations

import random
import re

import pytest

from moodscope.llm.licenses import NOTICES, PHRASES, find_licenses, license_report, pieces


def plain_phrases(text: str) -> tuple[int, list[tuple[int, str]]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        found += [(i, label) for i in range(len(words)) if words[i : i + size] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search():
    rng = random.Random(3)
    bits = ["under", "the", "MIT", "License", "apache", "Version", "2", "cc", "by", "nc", "é", "Ünder"]
    ends = [" ", "-", ", ", "\n", "_", "\x7f", "0"]
    for _ in range(300):
        text = "".join(rng.choice([*bits, *(p.upper() for p in PHRASES)]) + rng.choice(ends) for _ in range(40))
        n, places = find_licenses(text)
        assert (n, sorted((p.start, p.label) for p in places if p.phrase)) == plain_phrases(text)


@pytest.mark.parametrize("notice", NOTICES, ids=lambda n: n.text[:30])
def test_misspelt_notices(notice):
    rng = random.Random(notice.text)
    for _ in range(40):
        wrong = list(notice.text)
        places = [i for i in range(1, len(wrong) - 1) if wrong[i] != " "]
        if notice.key:
            at = notice.text.rindex(notice.key)
            places = [i for i in places if not at <= i < at + len(notice.key)]
        for i in rng.sample(places, notice.edits):
            wrong[i] = "#" if notice.edits < 2 else "q"
        _, found = find_licenses("Some words before " + "".join(wrong) + " and after")
        assert notice.label in {p.label for p in found}
        assert all(p.start == 3 for p in found if p.label == notice.label)


def test_other_licences_are_no_misspelling():
    for text in ("under the isc license", "under the mpl license", "apache license version 1", "cc by sa", "the licence of the apache"):
        assert find_licenses(text)[1] == []


def test_pieces_cover_the_notice():
    for notice in NOTICES:
        assert "".join(piece for _, piece in pieces(notice)) == notice.text
        assert len(pieces(notice)) == notice.edits + 1


def test_report(spark):
    text = "Released under the MIT License. CC BY-NC 4.0, and under  the\tMIT license"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (1, text, 0)], "doc_id long, text string, places int")
    rows = license_report(docs).collect()
    assert len(rows) == 4
    got = {r.doc_id: r for r in rows}
    assert tuple(got[1])[1:8] == (15, 3, 1, 11, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert tuple(got[2])[1:] == tuple(got[3])[1:] == (0, 0, None, None, "", "", 0.0, "")
    assert license_report(docs.limit(0)).count() == 0
