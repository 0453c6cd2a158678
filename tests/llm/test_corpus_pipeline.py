"""The corpus pipeline's stages on repeated and missing ids. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "the river runs past an old mill where children play and farmers rest after long days of work in summer".split()


def test_texts_that_share_an_id_are_judged_one_by_one(spark, scratch):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(WORDS, k=120)) + "."
    bad = lambda: " ".join(w.upper() + "$$$!!" for w in rng.choices(WORDS, k=120))
    rows = [(i, good() if i % 3 else bad()) for i in range(300)]
    odd = [(i, good()) for i in (None, None, None, 1000, 1000)]
    table = spark.createDataFrame(rows + odd + [(None, bad()), (1000, bad())], "doc_id long, text string")
    labels = [(i, int(i % 3 > 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    clean = corpus_pipeline.quality(spark, table, scratch)
    expected = {r for r in rows if r[0] % 3} | set(odd)
    assert {tuple(r) for r in clean.collect()} == expected
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(odd + odd, "doc_id long, text string"), scratch)
    assert sorted(r["text"] for r in left.collect()) == sorted(text for _, text in odd)
