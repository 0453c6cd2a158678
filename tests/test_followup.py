"""Follow-up reports on small hand-written tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clinlake.plans import followup as FU
from clinlake.plans import gold as G
from clinlake.plans import pipeline as P
from clinlake.plans import silver as SV
from clinlake.sources.sinks import Lake
from fixtures import B1, RUN_TS, bronze_frames, raw_frames

PLAN = ["Screening", "Baseline", "Week 4", "Week 8", "Week 12"]


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_frames(spark)


@pytest.fixture(scope="module")
def layer(bronze):
    return SV.build_silver(bronze)


def _rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()}


def test_followup_list(layer):
    assert _rows(FU.visit_followup_list(layer.subjects, layer.visits)) == {
        ("P-G", "S2", "ST-1", "screen_failed", 0, 1, None, None),
        ("P-I", "S3", None, "completed", 1, 0, dt.date(2025, 3, 1), None),
    }


def test_completeness(layer):
    assert _rows(FU.subject_visit_completeness(layer.subjects, layer.visits)) == {
        ("P-A", "S1", "ST-1", "active", 5, 6, 0, 1, ()),
        ("P-G", "S2", "ST-1", "screen_failed", 1, 1, 1, 1, ("Screening",)),
        ("P-H", "S1", "ST-1", "screen failed", 5, 0, 5, 0, tuple(PLAN)),
        ("P-I", "S3", None, "completed", 5, 1, 4, 0, tuple(PLAN[1:])),
    }


def test_rejected_subjects(bronze, layer):
    assert _rows(FU.rejected_subject_impact(layer.flagged_subjects, bronze["visits"], bronze["lab_results"])) == {
        ("P-B", 1, ("missing_site_id",), (), 1, 0),
        ("P-C", 1, ("unknown_site_id",), (), 0, 1),
        ("P-D", 1, ("unknown_site_id",), (), 0, 0),
        ("P-E", 2, ("duplicate_subject_id",), (), 1, 0),
        ("P-F", 1, ("unknown_site_id",), (), 0, 0),
    }


def test_lines_that_disagree_name_the_columns(spark, bronze):
    again = bronze["subjects"].where("subject_id = 'P-A'").selectExpr(
        "subject_id", "site_id", "study_id", "cast(null as string) as consent_date", "'withdrawn' as subject_status",
        "age_band", "sex", "'subjects/fix.csv' as source_file", "source_line", "ingestion_date", "ingested_at_utc",
    )
    layer = SV.build_silver({**bronze, "subjects": bronze["subjects"].unionByName(again)})
    impact = FU.rejected_subject_impact(layer.flagged_subjects, bronze["visits"], bronze["lab_results"])
    row = impact.where("subject_id = 'P-A'").first()
    assert (row["copies"], row["differing_columns"]) == (2, ["consent_date", "subject_status"])


def test_unreported_records(layer):
    found = FU.unreported_records(layer.sites, layer.subjects, layer.visits, layer.protocol_deviations)
    assert _rows(found.where("site_id <> 'S1'")) == {
        ("subjects", "S2", 1, 1, 0, 0), ("visits", "S2", 1, 1, 0, 0), ("protocol_deviations", "S2", 2, 2, 0, 0),
        ("subjects", "S3", 1, 0, 1, 0), ("visits", "S3", 1, 0, 1, 0), ("protocol_deviations", "S3", 1, 0, 1, 0),
    }


def test_lineage_adds_up_to_the_report(layer):
    tables = (layer.sites, layer.subjects, layer.visits, layer.protocol_deviations)
    lineage = FU.report_lineage(*tables).collect()
    assert ("S2", "visits", B1, "2026-07-01", 1) in {tuple(r) for r in lineage}
    for site in G.site_operational_risk(*tables).collect():
        total = lambda name: sum(r["records"] for r in lineage if (r["site_id"], r["dataset"]) == (site["site_id"], name))
        assert [total(n) for n in ("sites", "subjects", "visits", "protocol_deviations")] == [
            1, site["enrolled_subjects"], site["total_visits"], site["protocol_deviations"],
        ]


def test_risk_changes_keep_sites_of_either_report(spark):
    schema = "site_id string, overdue_visits bigint, operational_risk_score double"
    before = spark.createDataFrame([("A", 1, 10.0), ("B", 2, 5.0)], schema)
    after = spark.createDataFrame([("A", 0, 7.7), ("C", 3, 1.0)], schema)
    assert _rows(FU.site_risk_changes(before, after)) == {
        ("A", 1, 0, 10.0, 7.7, -2.3), ("B", 2, None, 5.0, None, None), ("C", None, 3, None, 1.0, None),
    }


def test_gold_runs_alone_in_a_new_session(spark, scratch):
    first = P.full_refresh(spark, raw_frames(spark), Lake(scratch), RUN_TS)
    later = P.open_run(spark.newSession(), Lake(scratch))
    assert later.tables == first.tables
    P.build_gold(later)
    for name in P.GOLD_TABLES:
        assert later.tables[name] != first.tables[name]
        assert _rows(later.table(name)) == _rows(first.table(name))
    assert P.open_run(spark, Lake(scratch)).tables == later.tables


def _greedy(planned: list, records: list, most: int) -> set:
    """Take the closest pair left, again and again."""
    pairs = sorted(
        (abs((date - due).days), position, visit) for subject, position, due in planned if due
        for visit, owner, date in records if date and owner == subject and subject and abs((date - due).days) <= most
    )
    owners = {visit: (owner, date) for visit, owner, date in records}
    made = {}
    for _, position, visit in pairs:
        subject = owners[visit][0]
        if (subject, position) not in made and visit not in made.values():
            made[subject, position] = visit
    return {(subject, position, made.get((subject, position))) for subject, position, _ in planned}


def test_visits_match_the_plan_by_date(spark, small_dir):
    # Made-up subjects and visits: P1 has ties in both directions, P2 more records than planned visits.
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    subjects = [("P1", "S", "T", day(0), "active"), ("P2", "S", "T", day(0), "active"), (None, "S", "T", day(0), "screen_failed"), ("P3", "S", "T", None, "active")]
    visits = [("b", "P1", "Wk 8", day(14), None), ("a", "P1", "x", None, day(14)), ("c", "P1", None, day(84), None), ("d", "P1", "Screening", day(98), day(0)),
              ("e", None, "x", day(0), None), ("f", "P3", "x", day(0), None), ("g", "P1", "x", None, None)]
    visits += [(f"v{i:02}", "P2", "x", day(i * 7 % 40), None) for i in range(30)]
    s = spark.createDataFrame(subjects, "subject_id string, site_id string, study_id string, consent_date date, subject_status string")
    v = spark.createDataFrame(visits, "visit_id string, subject_id string, visit_name string, scheduled_date date, actual_date date").selectExpr("*", "'missed' as completion_status")
    rows = FU.visit_plan_matches(s, v).collect()
    found = {(r["subject_id"], r["visit_position"]): (r["visit_id"], r["days_off"]) for r in rows}
    assert [found["P1", i] for i in range(5)] == [("a", 14), ("b", -14), (None, None), ("c", 0), ("d", -14)]
    records = [(i, owner, due or done) for i, owner, _, due, done in visits]
    planned = [(r["subject_id"], r["visit_position"], r["planned_date"]) for r in rows]
    assert {(r["subject_id"], r["visit_position"], r["visit_id"]) for r in rows} == _greedy(planned, records, 14)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plan_matches_of_landed_tables(spark, data_root, folder):
    from clinlake import entrypoints as E

    path = f"{data_root}/{folder}"
    rows = E.visit_plan_matches(spark, path).collect()
    _, s = E.lazy_layers(spark, path)
    records = [(r["visit_id"], r["subject_id"], r["scheduled_date"] or r["actual_date"]) for r in s.visits.collect()]
    planned = [(r["subject_id"], r["visit_position"], r["planned_date"]) for r in rows]
    assert {(r["subject_id"], r["visit_position"], r["visit_id"]) for r in rows} == _greedy(planned, records, 14)
