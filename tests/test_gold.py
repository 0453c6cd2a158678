"""The four reports and the dashboard queries on the hand-written tables."""

from __future__ import annotations

import pytest

from clinlake.plans import gold as G
from clinlake.plans import serving as S
from clinlake.plans.silver import build_silver
from fixtures import bronze_frames


@pytest.fixture(scope="module")
def reports(spark):
    bronze = bronze_frames(spark)
    layer = build_silver(bronze)
    silver = {n: layer.table(n) for n in bronze}
    return {
        "enrolment": G.trial_enrolment(silver["studies"], silver["subjects"]),
        "compliance": G.visit_compliance(silver["visits"]),
        "risk": G.site_operational_risk(silver["sites"], silver["subjects"], silver["visits"], silver["protocol_deviations"]),
        "audit": G.data_quality_audit(spark, bronze, silver, layer.quarantine()),
    }


def test_trial_enrolment(reports):
    rows = {r["study_id"]: r.asDict() for r in reports["enrolment"].collect()}
    assert rows["ST-1"]["enrolled_subjects"] == 3
    assert rows["ST-1"]["active_subjects"] == 1
    assert rows["ST-1"]["screen_failed_subjects"] == 1
    assert rows["ST-1"]["enrolment_progress_pct"] == 30.0
    assert rows["ST-2"]["planned_enrolment"] is None
    assert rows["ST-2"]["enrolled_subjects"] == 0
    assert rows["ST-2"]["enrolment_progress_pct"] is None
    assert rows["ST-3"]["planned_enrolment"] == 10
    assert rows["ST-3"]["enrolment_progress_pct"] == 0.0


def test_site_risk(reports):
    rows = {r["site_id"]: r.asDict() for r in reports["risk"].collect()}
    s1, s2, s3 = rows["S1"], rows["S2"], rows["S3"]
    assert (s1["enrolled_subjects"], s1["total_visits"], s1["protocol_deviations"]) == (2, 6, 1)
    assert s1["deviation_rate_pct"] == 16.7
    assert s1["operational_risk_score"] == 3.3
    assert s2["target_enrolment"] == 13
    assert s2["enrolment_progress_pct"] == 7.7
    assert s2["screen_failure_rate_pct"] == 100.0
    assert s2["deviation_rate_pct"] == 200.0
    assert s2["operational_risk_score"] == 70.0
    # a site without a study id matches no totals
    assert (s3["enrolled_subjects"], s3["total_visits"], s3["protocol_deviations"]) == (0, 0, 0)
    assert s3["overdue_visit_rate_pct"] is None
    assert s3["operational_risk_score"] == 0.0


def test_visit_compliance(reports):
    rows = {(r["site_id"], r["visit_name"]): r.asDict() for r in reports["compliance"].collect()}
    assert rows[("S1", "Screening")]["on_time_completed_visits"] == 1
    assert rows[("S1", "Week 12")]["completed_visits"] == 1
    assert rows[("S1", "Week 12")]["on_time_completed_visits"] == 0
    assert rows[("S1", "week 4")]["on_time_completed_visits"] == 0
    assert rows[("S1", "Week 8")]["on_time_completed_visits"] == 1
    assert rows[("S2", None)]["noncompliance_rate_pct"] == 100.0
    assert rows[("S3", "Screening")]["overdue_visits"] == 1


def test_audit(reports):
    rows = [tuple(r) for r in G.report_order("gold_data_quality_audit", reports["audit"]).collect()]
    assert rows == [
        ("lab_results", 8, 4, 5),
        ("protocol_deviations", 6, 4, 2),
        ("sites", 4, 3, 0),
        ("studies", 4, 3, 0),
        ("subjects", 12, 4, 8),
        ("visits", 15, 8, 11),
    ]


def test_selection_by_name_can_match_several_studies(reports):
    ids = sorted(r[0] for r in S.selected_study_ids(reports["enrolment"], "Alpha").collect())
    assert ids == ["ST-1", "ST-3"]
    assert S.selected_study_ids(reports["enrolment"], "nope").count() == 0


def test_kpis(reports):
    e = S.enrolment_kpis(reports["enrolment"]).first().asDict()
    assert (e["total_planned"], e["total_enrolled"]) == (20, 3)
    assert e["overall_enrolment_pct"] == pytest.approx(15.0)
    none = S.enrolment_kpis(reports["enrolment"], "nope").first().asDict()
    assert none == {"total_planned": 0, "total_enrolled": 0, "overall_enrolment_pct": 0.0}
    v = S.visit_kpis(reports["compliance"], reports["enrolment"]).first().asDict()
    # the visit of a site without a study id is never selected
    assert (v["total_visits"], v["completed_visits"], v["missed_visits"], v["overdue_visits"]) == (7, 6, 1, 0)
    assert S.top_risk_score(reports["risk"], reports["enrolment"], "nope").first()[0] == 0.0
    assert S.top_risk_score(reports["risk"], reports["enrolment"]).first()[0] == 70.0
    assert S.total_violations(reports["audit"]).first()[0] == 26


def test_compliance_by_visit_type_drops_null_names(reports, scratch):
    rows = S.compliance_by_visit_type(reports["compliance"], reports["enrolment"], f"{scratch}/ranked").collect()
    names = [r["visit_name"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert None not in names
    assert set(names) == {"Screening", "Baseline", "Week 4", "Week 8", "Week 12", "week 4"}


def test_retention_rounds_half_to_even(spark):
    audit = spark.createDataFrame([("x", 16, 1, 0), ("y", 0, 0, 0)], "dataset string, bronze_records long, silver_records long, quarantine_rule_violations long")
    rows = {r["dataset"]: r["silver_retention_pct"] for r in S.retention_report(audit).collect()}
    assert rows == {"x": 6.2, "y": None}


def test_study_kpis_match_single_selections(reports):
    all_rows = {r["selection"]: r.asDict() for r in S.study_kpis(
        reports["enrolment"], reports["compliance"], reports["risk"], reports["audit"]).collect()}
    assert set(all_rows) == {"All studies", "Alpha", "Beta"}
    for name in all_rows:
        e = S.enrolment_kpis(reports["enrolment"], name).first().asDict()
        v = S.visit_kpis(reports["compliance"], reports["enrolment"], name).first().asDict()
        t = S.top_risk_score(reports["risk"], reports["enrolment"], name).first()[0]
        for k, val in {**e, **v}.items():
            assert all_rows[name][k] == pytest.approx(val)
        assert all_rows[name]["top_risk_score"] == t


def test_bronze_ingest_fails_on_an_empty_input(spark, scratch):
    from clinlake.plans.pipeline import EmptyInput, ingest_bronze
    from clinlake.sources.sinks import Lake
    from fixtures import raw_frames

    raw = raw_frames(spark)
    raw["lab_results"] = raw["lab_results"].limit(0)
    with pytest.raises(EmptyInput, match="lab_results"):
        ingest_bronze(spark, raw, Lake(f"{scratch}/lake"), "2026-10-01T00:00:00Z")


def test_bronze_ingest_summary(spark, scratch):
    from clinlake.plans.pipeline import ingest_bronze
    from clinlake.sources.sinks import Lake
    from fixtures import TABLES, raw_frames

    run, summary = ingest_bronze(spark, raw_frames(spark), Lake(f"{scratch}/lake"), "2026-10-01T00:00:00Z")
    rows = {r["dataset"]: (r["bronze_records"], r["column_count"]) for r in summary.collect()}
    assert rows == {name: (len(TABLES[name]), len(run.table(f"bronze_{name}").columns)) for name in TABLES}
    assert rows["visits"][1] == 14 and rows["lab_results"][1] == 9
    assert spark.table("bronze_visits").count() == len(TABLES["visits"])


def test_site_activation_lag(spark):
    import datetime as dt

    from clinlake.plans.monitoring import lab_status_summary, site_activation_lag

    layer = build_silver(bronze_frames(spark))
    rows = {r["site_id"]: r.asDict() for r in site_activation_lag(layer.sites, layer.subjects).collect()}
    assert rows["S1"]["first_consent_date"] == dt.date(2025, 1, 15)
    assert (rows["S1"]["days_to_first_consent"], rows["S1"]["consented_subjects"]) == (5, 1)
    assert rows["S2"]["activation_date"] is None and rows["S2"]["days_to_first_consent"] is None
    assert (rows["S3"]["days_to_first_consent"], rows["S3"]["consented_subjects"]) == (50, 1)
    labs = {(r["test_code"], r["lab_status"]): (r["results"], r["subjects"])
            for r in lab_status_summary(layer.lab_results).collect()}
    assert labs == {("ALT", "complete"): (2, 1), ("alt", "complete"): (1, 1), ("Hemoglobin", "missing"): (1, 1)}


def test_adjusted_risk_draws_small_sites_to_their_study(spark):
    # Made-up counts: study, site, subjects, screen failures, visits, overdue, deviations.
    rows = [("A", "big", 100, 10, 400, 40, 20), ("A", "small", 2, 0, 2, 1, 0), ("A", "none", 0, 0, 0, 0, 0),
            ("B", "one", 10, 5, 40, 0, 8), ("C", "new", 0, 0, 0, 0, 0), (None, "lost", 0, 0, 0, 0, 0)]
    names = ["study_id", "site_id", "enrolled_subjects", "screen_failed_subjects", "total_visits", "overdue_visits", "protocol_deviations"]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c.endswith('id') else 'long'}" for c in names))
    found = {r["site_id"]: r for r in G.adjusted_site_risk(table).collect()}
    # The median site has 40 visits and 10 subjects; study A has 41 overdue of 402 visits.
    assert found["small"]["overdue_rate"] == pytest.approx(100 * (1 + 40 * 41 / 402) / 42)
    assert found["small"]["screen_failure_rate"] == pytest.approx(100 * (10 * 10 / 102) / 12)
    assert found["none"]["deviation_rate"] == pytest.approx(100 * 20 / 402)
    assert found["one"]["screen_failure_rate"] == pytest.approx(50)
    assert [tuple(found[s])[2:] for s in ("new", "lost")] == [(0.0,) * 5] * 2
    one = found["one"]
    assert one["adjusted_score"] == pytest.approx(0.3 * 50 + 0.2 * 20) and one["unadjusted_score"] == 19.0
    assert found["small"]["unadjusted_score"] == 25.0 > found["small"]["adjusted_score"]
