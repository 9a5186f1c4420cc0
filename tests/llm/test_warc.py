"""WARC round trips over invented pages, and conditions tested on headers."""

from __future__ import annotations

import gzip
import io
import random
from hashlib import sha1

import pytest
from pyspark.sql.datasource import EqualTo

from moodscope.llm import warc
from moodscope.llm.warc import PUSHDOWN, PushdownReader, archived_pages, page_records, read_warc, write_warc

LONG = "<p>é\r\n\r\nWARC/1.1\r\n" * 80


def pages(spark):
    rows = [
        (1, "http://a.example/x y\r\n", LONG), (2, "http://a.example/2", LONG), (9, None, LONG), (3, "http://b.example/", "short"),
        (4, "http://b.example/", "short"), (5, "u", None), (6, "u", ""), (7, "u", "z" * 3_000_000), (9, None, LONG), (None, "u", "none"),
        (10, "u", "b" * 999), (11, "u", "b" * 999), (12, "u", "c" * 1000), (13, "u", "c" * 1000),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, record_type string")


def test_archived_pages(spark):
    table = pages(spark)
    rows = table.collect()
    want = []
    for r in rows:
        data = (r.html or "").encode()
        same = [o.page_id for o in rows if o.html == r.html and o.page_id is not None]
        stored = max(same) if len(data) >= 1000 and same else r.page_id
        revisit = stored != r.page_id
        want.append((r.page_id, len(data), sha1(data).hexdigest(), "revisit" if revisit else "response", stored if revisit else None))
    assert sorted(map(tuple, archived_pages(table).collect()), key=str) == sorted(want, key=str)
    assert archived_pages(table.limit(0)).count() == 0


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("pushdown", ["false", "true"])
def test_conditions(spark, tmp_path, compressed, pushdown):
    path = str(tmp_path / "archives")
    write_warc(page_records(pages(spark)), path, compressed)
    spark.conf.set(PUSHDOWN, pushdown)
    try:
        records = read_warc(spark, path)
        assert records.count() == 14
        assert {r.record_id for r in records.where("record_type = 'revisit'").collect()} == {f"<urn:page:{i}>" for i in (1, 2, 12)}
        some = records.where("target_uri LIKE 'http://a%' AND record_type IN ('response', 'revisit') AND payload_length > 5")
        assert some.count() == 2
        whole = records.where("record_id = '<urn:page:9>'").first()
        assert bytes(whole.payload).decode() == LONG
        assert read_warc(spark, path, payload=False).where("payload IS NOT NULL").count() == 0
        plan = some._jdf.queryExecution().executedPlan().toString()
        assert (" IN " in plan.split("BatchScan")[0]) == (pushdown == "false")
    finally:
        spark.conf.unset(PUSHDOWN)


class CountedFile(io.FileIO):
    """A file that adds up the bytes read from all files of its kind."""

    total = 0

    def readinto(self, target):
        size = super().readinto(target)
        CountedFile.total += size
        return size


class CountedStore:
    open_input_file = CountedFile


@pytest.mark.parametrize("compressed", [False, True])
def test_skipped_payloads_stay_unread(spark, tmp_path, monkeypatch, compressed):
    # Made-up payloads that don't compress, so that skipped bytes show in either form.
    noise = [random.Random(i % 3).randbytes(300_000).hex() for i in range(6)]
    table = spark.createDataFrame([(i, "u", text) for i, text in enumerate(noise)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    write_warc(page_records(table).coalesce(1), path, compressed)
    size = sum(f.stat().st_size for f in (tmp_path / "archives").glob("*.warc*"))

    def read(payload, *conditions):
        reader = PushdownReader(path, payload)
        assert list(reader.pushFilters(list(conditions))) == []
        parts = reader.partitions()
        with monkeypatch.context() as patch:
            patch.setattr(warc, "_location", lambda _: (CountedStore, ""))
            CountedFile.total = 0
            return [row for part in parts for row in reader.read(part)], CountedFile.total / size

    rows, share = read(False, EqualTo(("record_type",), "revisit"))
    assert len(rows) == 3 and share < 0.1
    rows, share = read(True, EqualTo(("record_id",), "<urn:page:4>"))
    assert [r[-1].decode() for r in rows] == [noise[4]] and 0.3 < share < 0.45
    assert len(read(False)[0]) == 6


def test_compressed_records_of_other_writers(spark, tmp_path):
    write_warc(page_records(pages(spark)).coalesce(1), str(tmp_path / "plain"))
    (plain,) = (tmp_path / "plain").glob("*.warc")
    (tmp_path / "packed").mkdir()
    ours, other = warc._compressed(plain.read_bytes()), gzip.compress(plain.read_bytes())
    assert gzip.decompress(ours) == plain.read_bytes()
    (tmp_path / "packed" / "a.warc.gz").write_bytes(other)
    want, got = (sorted(map(str, read_warc(spark, str(tmp_path / f)).collect())) for f in ("plain", "packed"))
    assert got == want
