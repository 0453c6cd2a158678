"""Validation, deduplication and quarantine on the hand-written tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from clinlake.plans.silver import build_silver
from fixtures import B1, B2, bronze_frames


@pytest.fixture(scope="module")
def layer(spark):
    return build_silver(bronze_frames(spark))


@pytest.fixture(scope="module")
def quarantine(layer):
    return layer.quarantine().collect()


def _rules(rows, dataset):
    return Counter(r["failure_rule"] for r in rows if r["dataset"] == dataset)


def test_studies_keep_first_line(layer):
    rows = {r["study_id"]: r for r in layer.studies.collect()}
    assert set(rows) == {"ST-1", "ST-2", "ST-3"}
    assert rows["ST-1"]["study_name"] == "Alpha"
    assert rows["ST-1"]["planned_enrolment"] == "10"
    assert rows["ST-2"]["start_date"] is None
    assert rows["ST-3"]["start_date"] is None
    assert rows["ST-2"]["phase"] == "phase iii "


def test_sites_keep_first_line_and_normalise_status(layer):
    rows = {r["site_id"]: r for r in layer.sites.collect()}
    assert set(rows) == {"S1", "S2", "S3"}
    assert rows["S1"]["country"] == "DE"
    assert rows["S1"]["site_status"] == "active"
    assert rows["S2"]["site_status"] == "pending_activation"
    assert rows["S2"]["activation_date"] is None
    assert rows["S1"]["activation_date"] == dt.date(2025, 1, 10)


def test_subjects(layer, quarantine):
    kept = sorted(r["subject_id"] for r in layer.subjects.collect())
    assert kept == ["P-A", "P-G", "P-H", "P-I"]
    assert _rules(quarantine, "subjects") == Counter(
        {"missing_site_id": 1, "unknown_site_id": 3, "duplicate_subject_id": 4}
    )
    unknown = sorted(r["subject_id"] for r in quarantine if r["dataset"] == "subjects" and r["failure_rule"] == "unknown_site_id")
    assert unknown == ["P-C", "P-D", "P-F"]
    statuses = {r["subject_id"]: r["subject_status"] for r in layer.subjects.collect()}
    assert statuses == {"P-A": "active", "P-G": "screen_failed", "P-H": "screen failed", "P-I": "completed"}


def test_visits_versions(layer):
    won = {r["visit_id"]: r for r in layer.visits.collect()}
    assert sorted(won) == sorted(["V1", "V2", "V3", "V6", "V7", "V8", "V9", "V10"])
    # a late correction beats the original
    assert (won["V1"]["source_file"], won["V1"]["completion_status"]) == (B2, "completed")
    # an invalid correction never displaces a valid original
    assert won["V2"]["source_file"] == B1
    # of two late corrections the earlier file wins
    assert (won["V3"]["source_file"], won["V3"]["source_line"]) == (B2, 3)
    # ' true' is not a late flag, so landing order decides
    assert (won["V8"]["source_file"], won["V8"]["is_late_arriving"]) == (B1, False)
    assert won["V6"]["completion_status"] == "completed"
    assert won["V9"]["scheduled_date"] is None


def test_visit_quarantine(quarantine):
    assert _rules(quarantine, "visits") == Counter({
        "unknown_subject_id": 2,
        "unknown_site_id": 1,
        "actual_date_outside_early_visit_window": 1,
        "duplicate_visit_id_superseded": 7,
    })
    superseded = Counter(
        r["visit_id"] for r in quarantine if r["failure_rule"] == "duplicate_visit_id_superseded"
    )
    assert superseded == Counter({"V1": 2, "V3": 3, "V8": 2})


def test_quarantine_values_are_cleaned_text(quarantine):
    row = next(r for r in quarantine if r["visit_id"] == "V1" and r["source_file"] == B2)
    assert row["actual_date"] == "2025-02-04"
    assert row["is_late_arriving"] == "True"
    assert row["source_line"] == "1"
    assert row["result_id"] is None
    other = next(r for r in quarantine if r["visit_id"] == "V1" and r["source_file"] == B1)
    assert other["is_late_arriving"] == "False"


def test_labs(layer, quarantine):
    kept = Counter(r["result_id"] for r in layer.lab_results.collect())
    assert kept == Counter({"L1": 2, "L2": 1, "L7": 1})
    assert _rules(quarantine, "lab_results") == Counter({"unknown_subject_id": 2, "invalid_lab_status": 3})


def test_deviations(layer, quarantine):
    kept = Counter(r["deviation_id"] for r in layer.protocol_deviations.collect())
    assert kept == Counter({"D1": 2, "D4": 1, "D5": 1})
    assert _rules(quarantine, "protocol_deviations") == Counter({"unknown_site_id": 2})


def test_quarantine_schema_is_fixed_when_nothing_fails(spark):
    frames = bronze_frames(spark)
    quiet = {k: (v.limit(0) if k != "sites" else v) for k, v in frames.items()}
    q = build_silver(quiet).quarantine()
    assert q.count() == 0
    assert q.columns == build_silver(frames).quarantine().columns
    assert all(t == "string" for _, t in q.dtypes)


def test_every_row_is_kept_or_quarantined(spark, layer, quarantine):
    """Subjects, labs and deviations: each Bronze row is in Silver or in quarantine, never both."""
    bronze = bronze_frames(spark)
    subjects = {(r["source_file"], r["source_line"]) for r in bronze["subjects"].collect()}
    kept = {(r["source_file"], r["source_line"]) for r in layer.subjects.collect()}
    rejected = {(r["source_file"], int(r["source_line"])) for r in quarantine if r["dataset"] == "subjects"}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == subjects
    # the hand-written labs and deviations repeat no failing line, so the
    # distinct quarantined rows are the rejected lines
    for name, key in (("lab_results", "result_id"), ("protocol_deviations", "deviation_id")):
        rejected = {(r[key], r["source_file"]) for r in quarantine if r["dataset"] == name}
        kept_ids = {r[key] for r in layer.table(name).collect()}
        assert kept_ids.isdisjoint({k for k, _ in rejected})
        assert layer.table(name).count() + len(rejected) == bronze[name].count()


def test_quarantine_reads_visit_versions_once(layer):
    tables_read = lambda df: df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert tables_read(layer.quarantine(["visits"])) == tables_read(layer.visit_versions)


def test_refresh_writes_each_checked_line_once(spark, scratch):
    from clinlake.plans.pipeline import ingest_bronze, validate_silver
    from clinlake.sources.sinks import Lake

    bronze, lake = bronze_frames(spark), Lake(f"{scratch}/lake")
    run, _ = ingest_bronze(spark, bronze, lake)
    validate_silver(run)
    assert not os.path.exists(f"{lake.root}/work")
    layer = build_silver(bronze)
    rows = lambda df: Counter(map(tuple, df.drop("ingested_at_utc", "ingestion_date").collect()))
    for dataset in ("subjects", "visits", "lab_results", "protocol_deviations"):
        assert rows(run.table(f"silver_{dataset}")) == rows(layer.table(dataset)), dataset
        assert run.table(f"silver_{dataset}").columns == layer.table(dataset).columns
    assert rows(run.table("quarantine_records")) == rows(layer.quarantine())


def test_refresh_of_datasets_without_an_accepted_line(spark, scratch):
    from clinlake.plans.pipeline import ingest_bronze, validate_silver
    from clinlake.sources.sinks import Lake

    bronze = {name: df.limit(0) if name == "sites" else df for name, df in bronze_frames(spark).items()}
    run, _ = ingest_bronze(spark, bronze, Lake(f"{scratch}/lake"), allow_empty=True)
    kept = {r["dataset"]: r["silver_records"] for r in validate_silver(run).collect()}
    assert [kept[name] for name in ("subjects", "visits", "lab_results", "protocol_deviations")] == [0] * 4
    assert run.table("silver_visits").count() == 0 and run.table("quarantine_records").count() > 0
