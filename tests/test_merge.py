"""Incremental merge of visit batches equals the full rebuild."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.operators.rules import accepted
from clinlake.plans import merge as VM
from clinlake.plans import silver as SV
from fixtures import bronze_frames


def _visits_quarantine(layer):
    q = layer.quarantine()
    return q.where(q["dataset"] == "visits")


def _rows(df, drop=("ingested_at_utc",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _merge_all(spark, folder, order=None):
    bronze = bronze_frames(spark)
    layer = SV.build_silver(bronze)
    subjects = SV.subject_keys(layer.subjects)
    sites = SV.site_keys(bronze["sites"])
    merger = VM.VisitMerge(spark, folder)
    batches = VM.batches_in_order(bronze["visits"])
    for batch in (order(batches) if order else batches):
        merger.merge(VM.batch_rows(bronze["visits"], batch), batch, subjects, sites)
    return layer, merger


def test_merge_equals_rebuild(spark, scratch):
    layer, merger = _merge_all(spark, f"{scratch}/state")
    assert _rows(merger.silver_visits()) == _rows(layer.visits)
    assert _rows(merger.quarantine()) == _rows(_visits_quarantine(layer))


def test_versions_are_counted(spark, scratch):
    layer, merger = _merge_all(spark, f"{scratch}/state")
    versions = {r["visit_id"]: r["versions"] for r in merger.table().collect()}
    expected = Counter(r["visit_id"] for r in accepted(layer.flagged_visits).collect())
    assert versions == dict(expected)


def test_rerunning_a_batch_changes_nothing(spark, scratch):
    bronze = bronze_frames(spark)
    layer, merger = _merge_all(spark, f"{scratch}/state")
    before_table, before_q = _rows(merger.silver_visits()), _rows(merger.quarantine())
    first = VM.batches_in_order(bronze["visits"])[0]
    subjects = SV.subject_keys(layer.subjects)
    assert not merger.merge(VM.batch_rows(bronze["visits"], first), first, subjects, SV.site_keys(bronze["sites"]))
    assert _rows(merger.silver_visits()) == before_table
    assert _rows(merger.quarantine()) == before_q


def test_arrival_order_does_not_matter(spark, scratch):
    layer, merger = _merge_all(spark, f"{scratch}/state", order=lambda b: list(reversed(b)))
    assert _rows(merger.silver_visits()) == _rows(layer.visits)
    assert _rows(merger.quarantine()) == _rows(_visits_quarantine(layer))


def test_compaction_changes_no_result(spark, scratch):
    bronze = bronze_frames(spark)
    layer = SV.build_silver(bronze)
    subjects, sites = SV.subject_keys(layer.subjects), SV.site_keys(bronze["sites"])
    merger = VM.VisitMerge(spark, f"{scratch}/state")
    for batch in VM.batches_in_order(bronze["visits"]):
        assert merger.merge(VM.batch_rows(bronze["visits"], batch), batch, subjects, sites)
        merger.compact()
    assert _rows(merger.silver_visits()) == _rows(layer.visits)
    assert _rows(merger.quarantine()) == _rows(_visits_quarantine(layer))


def test_batches_in_order_puts_undated_last(spark):
    df = spark.createDataFrame([("2026-07-08",), (None,), ("2026-07-01",), ("2026-07-08",)], "ingestion_date string")
    assert VM.batches_in_order(df) == ["2026-07-01", "2026-07-08", None]


def test_merge_job_over_landed_tables(spark, scratch):
    from clinlake import entrypoints as E
    from fixtures import write_raw_tables

    folder = write_raw_tables(spark, f"{scratch}/landed")
    merged = E.silver_visits_merge(spark, folder)
    _, layer = E.lazy_layers(spark, folder)
    assert _rows(merged) == _rows(layer.visits)


def _two_files(spark, dates):
    """Bronze visits of two made-up files: the second corrects the first one's visit."""
    visits = bronze_frames(spark)["visits"]
    row = _valid_visit(spark)
    return [
        visits.where(visits["visit_id"] == row["visit_id"]).limit(1)
        .withColumns({"source_file": F.lit(f"visits/late-{i}.csv"), "ingestion_date": F.lit(date).cast("string"),
                      "visit_id": F.lit("VST-new"), "is_late_arriving": F.lit("true" if i else "false")})
        for i, date in enumerate(dates)
    ]


def _valid_visit(spark):
    return SV.build_silver(bronze_frames(spark)).visits.orderBy("visit_id").first()


@pytest.mark.parametrize("date", ["2026-07-01", None])
def test_a_later_file_of_a_merged_batch_is_merged(spark, scratch, date):
    bronze = bronze_frames(spark)
    layer = SV.build_silver(bronze)
    subjects, sites = SV.subject_keys(layer.subjects), SV.site_keys(bronze["sites"])
    merger = VM.VisitMerge(spark, f"{scratch}/state")
    first, second = _two_files(spark, [date, date])
    assert merger.merge(first, date, subjects, sites)
    assert merger.merge(first.unionByName(second), date, subjects, sites)
    assert not merger.merge(second, date, subjects, sites)
    assert [(r["source_file"], r["versions"]) for r in merger.table().collect()] == [("visits/late-1.csv", 2)]


def test_visits_without_id_are_versions_of_one_visit(spark):
    bronze = bronze_frames(spark)
    row = _valid_visit(spark)
    visit = bronze["visits"].where(F.col("visit_id") == row["visit_id"]).limit(1).withColumn("visit_id", F.lit(None).cast("string"))
    bronze = {**bronze, "visits": visit.unionByName(visit.withColumn("source_line", F.lit(99_999).cast("long")))}
    layer = SV.build_silver(bronze)
    assert layer.visits.count() == 1 and layer.quarantine(["visits"]).count() == 2
