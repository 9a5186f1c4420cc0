"""The corpus pipeline on a small invented corpus; its credential and insults are made up."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run
from moodscope.llm.bpe import vocabulary


def test_every_stage_takes_effect(spark, tmp_path, ranks):
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(n))
    rows, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        rows.append((i, fresh(60) + " grunk blarg snerd" * toxic))
        labels.append((i, 1, int(toxic)))
    item = fresh(40)
    secret = "token=abcdefgh12345678"
    rows += [(1000, rows[1][1]), (1001, fresh(300) + " " + item), (1002, f"{fresh(30)} {secret} end"), (1003, None), (1004, "")]
    docs = [(i, t, "en", "s", len(t or ""), "extra") for i, t in rows]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(docs, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "token_ids"]
    found = {r.doc_id: r for r in result.collect()}
    assert set(found) == {i for i in range(300) if i % 3} | {1002, 1003, 1004}
    assert found[1002].text.endswith(" [secret] end") and found[1002].n_chars == len(found[1002].text)
    assert vocabulary(ranks).decode(found[1]["token_ids"])[0].tobytes().decode() == found[1].text
    empty = spark.read.parquet(str(tmp_path / "documents.parquet")).limit(0)
    for _, stage in STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
