"""The command-line runner lists every ready-made job."""

from __future__ import annotations

import inspect

from moodscope.__main__ import _jobs


def test_every_listed_job_takes_spark_and_tables_dir():
    jobs = _jobs()
    assert len(jobs) >= 60
    for name, fn in jobs.items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"], name


def test_batch_from_json_posts_and_tsv_lexicon(spark, tmp_path, capsys):
    from moodscope.__main__ import main

    (tmp_path / "lex.tsv").write_text("happy\t1\t8.25\t0.5\t--\t--\t--\nsad\t2\t2.5\t0.5\t--\t--\t--\n", encoding="utf-8")
    # Made-up posts for the test.
    (tmp_path / "posts.json").write_text(
        '{"id":1,"lang":"en","text":"happy happy sad"}\n{"id":2,"lang":"it","text":"ciao"}\n', encoding="utf-8"
    )
    assert main(["batch", "--posts-json", str(tmp_path / "posts.json"), "--lexicon", str(tmp_path / "lex.tsv")]) == 0
    out = capsys.readouterr().out
    assert "1 posts and 1 sentiment rows appended" in out
    assert "confidency_value" in out and "happy happy sad" in out


def test_stream_once(spark, tmp_path, capsys):
    import os

    from moodscope.__main__ import main

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["stream", tables_dir, "--region", "world", "--checkpoint", str(tmp_path / "ck"), "--once"]) == 0
    assert "stream run" in capsys.readouterr().out
    assert os.path.isdir(tmp_path / "ck" / "commits")
