"""Every operator on nulls, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinlake.llm import (
    chat_format, decontamination, line_dedup, lm_scoring, mixing, quality_classifier, quality_rules, simhash,
    substring_dedup, warc,
)

CLASHES = ("size", "mark", "shard", "n_words", "fingerprint", "score", "block", "_kept", "rows", "component", "node", "count")

TEXT_OPERATORS = {
    "substrings": lambda d, t: substring_dedup.deduplicate_substrings(d),
    "rules": lambda d, t: quality_rules.judge_quality(d),
    "simhash": lambda d, t: simhash.near_duplicates(d),
    "classifier": lambda d, t: quality_classifier.classify_quality(d, t["labels"]),
    "benchmark": lambda d, t: decontamination.find_contamination(d, t["benchmark"]),
    "language model": lambda d, t: lm_scoring.score_documents(d, d.limit(50)),
    "mix": lambda d, t: mixing.plan_mix(d),
    "lines": lambda d, t: line_dedup.deduplicate_lines(d),
}


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {n: spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in ("documents", "labels", "benchmark", "pages", "conversations")}


@pytest.mark.parametrize("name", TEXT_OPERATORS)
def test_text_operators_return_a_row_per_row(tables, name):
    documents = tables["documents"]
    extra = documents.withColumns({c: F.lit(-1) for c in CLASHES})
    extra = extra.unionByName(extra.limit(5)).unionByName(extra.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    result = TEXT_OPERATORS[name](extra, tables)
    assert len(set(result.columns)) == len(result.columns)
    assert result.count() == extra.count()
    assert TEXT_OPERATORS[name](documents.where("false"), tables).collect() == []


def test_filters_and_mix_keep_the_columns(tables):
    documents = tables["documents"]
    for kept in (simhash.keep_one_per_group(documents), decontamination.remove_contaminated(documents, tables["benchmark"])):
        assert kept.columns == documents.columns and 0 < kept.count() <= documents.count()
    assert mixing.mix_sources(documents).columns == [*documents.columns, "shard"]
    assert mixing.mix_sources(documents.where("false")).count() == 0
    assert decontamination.remove_contaminated(documents, tables["benchmark"].where("false")).count() == documents.count()


def test_archives_and_chats(spark, tables, scratch):
    pages = tables["pages"].withColumn("refers_to", F.lit(1))
    for name, part in (("some", pages), ("none", pages.where("false"))):
        warc.write_archives(part, f"{scratch}/{name}")
        assert warc.join_originals(warc.read_archives(spark, f"{scratch}/{name}")).count() == part.count()
    turns = tables["conversations"].withColumn("segments", F.lit(1))
    assert chat_format.format_conversations(turns).count() == turns.select("conv_id").distinct().count()
    assert chat_format.format_conversations(turns.where("false")).count() == 0
