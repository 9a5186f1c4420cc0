"""File readers: lexicon TSV files, plain text files, JSON posts as a stream."""

from __future__ import annotations

import os

from moodscope.sources.lexicon import load_lexicon, read_lexicon_file
from moodscope.sources.posts import read_posts_json, stream_posts_json
from moodscope.sources.text_lines import read_text_files, stream_text_files
from moodscope.streaming.batches import run_until_done


def test_lexicon_file_lines_are_numbered(spark, tmp_path):
    path = tmp_path / "happiness words+1.tsv"
    path.write_text("happy\t1\t8.25\t0.5\t--\t--\t--\nsad\t2\t2.5\t0.5\t--\t--\t--\n", encoding="utf-8")
    lines = read_lexicon_file(spark, str(path))
    assert [(r.file, r.line_no, r.line.split("\t")[0]) for r in lines.orderBy("line_no").collect()] == [
        ("happiness words+1.tsv", 1, "happy"),
        ("happiness words+1.tsv", 2, "sad"),
    ]
    assert load_lexicon(lines, "happiness words+1.tsv").count() == 2


def test_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a b\n\nc\r\n", encoding="utf-8")
    rows = read_text_files(spark, str(tmp_path), min_partitions=2)
    assert rows.rdd.getNumPartitions() >= 2
    # The line reader ends lines at \n, \r or \r\n.
    assert sorted(r.value for r in rows.collect()) == ["", "a b", "c"]


def test_json_posts_batch_and_stream(spark, tmp_path):
    src = tmp_path / "in"
    os.makedirs(src)
    # Made-up posts for the test.
    (src / "p.json").write_text(
        '{"id":1,"lang":"en","text":"hi","timestamp_ms":"1772323047393"}\n{"delete":{"status":{"id":9}}}\nnot json\n',
        encoding="utf-8",
    )
    batch = read_posts_json(spark, str(src)).orderBy("id").collect()
    assert [(r.id, r.lang) for r in batch] == [(None, None), (None, None), (1, "en")]
    assert batch[2].created_at is not None and batch[0].delete is not None or batch[1].delete is not None
    out = str(tmp_path / "out")
    q = (
        stream_posts_json(spark, str(src))
        .writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .option("path", out)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(q)
    assert spark.read.parquet(out).where("lang = 'en'").count() == 1


def test_text_file_stream(spark, tmp_path):
    src = tmp_path / "in"
    os.makedirs(src)
    (src / "a.txt").write_text("x y\nz\n", encoding="utf-8")
    out = str(tmp_path / "out")
    q = (
        stream_text_files(spark, str(src))
        .writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .option("path", out)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(q)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["x y", "z"]


def test_orc_archive_reads_like_parquet(spark, sf001, tmp_path):
    from moodscope.operators.posts import located_posts
    from moodscope.sources.posts import read_posts

    parquet = read_posts(spark, f"{sf001}/posts.parquet")
    parquet.write.orc(str(tmp_path / "posts.orc"))
    orc = read_posts(spark, str(tmp_path / "posts.orc"), fmt="orc")
    a = sorted(map(tuple, located_posts(parquet).collect()), key=repr)
    b = sorted(map(tuple, located_posts(orc).collect()), key=repr)
    assert a == b and len(a) > 0
