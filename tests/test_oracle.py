"""Each query against its reference SQL, run by DuckDB over the same tables.

The reference SQL restates every rule with window functions and IN
subqueries, so agreement checks the semantics rather than one formulation.
Both the regular small tables and the odd ones (nulls, repeated rows and
repeated keys) are used.
"""

from __future__ import annotations

import pytest

from clinlake import entrypoints as E
from clinlake.plans import gold as G
from clinlake.plans import pipeline as P
from clinlake.plans import reference_sql as R
from clinlake.plans import serving as S
from oracle import compare, duck

LAZY = {
    "batch_date_from_path": (E.batch_date_from_path, R.BATCH_DATE_FROM_PATH),
    "clean_dates": (E.clean_dates, R.CLEAN_DATES),
    "clean_statuses": (E.clean_statuses, R.CLEAN_STATUSES),
    "late_flag": (E.late_flag_query, R.LATE_FLAG),
    "safe_int_cast": (E.safe_int_cast, R.SAFE_INT_CAST),
    "visit_schedule": (E.visit_schedule, R.VISIT_SCHEDULE),
    "duplicate_key_count": (E.duplicate_key_count, R.DUPLICATE_KEY_COUNT),
    "late_arrival_report": (E.late_arrival_report, R.LATE_ARRIVAL_REPORT),
    "deviation_category_summary": (E.deviation_category_summary, R.DEVIATION_CATEGORY_SUMMARY),
    "monthly_enrolment_trend": (E.monthly_enrolment_trend, R.MONTHLY_ENROLMENT_TREND),
    "batch_freshness": (E.batch_freshness, R.BATCH_FRESHNESS),
    "report_lineage": (E.report_lineage, R.REPORT_LINEAGE),
    "unreported_records": (E.unreported_records, R.UNREPORTED_RECORDS),
    "visit_followup_list": (E.visit_followup_list, R.VISIT_FOLLOWUP_LIST),
    "subject_visit_completeness": (E.subject_visit_completeness, R.SUBJECT_VISIT_COMPLETENESS),
    "rejected_subject_impact": (E.rejected_subject_impact, R.REJECTED_SUBJECT_IMPACT),
    "site_risk_changes": (E.site_risk_changes, R.SITE_RISK_CHANGES),
    "gold_from_stored_layers": (E.gold_from_stored_layers, R.GOLD_FROM_STORED_LAYERS),
    "site_risk_custom_weights": (E.site_risk_custom_weights, R.SITE_RISK_CUSTOM_WEIGHTS),
    "site_subject_totals": (E.site_subject_totals, R.SITE_SUBJECT_TOTALS),
    "site_visit_totals": (E.site_visit_totals, R.SITE_VISIT_TOTALS),
    "site_deviation_totals": (E.site_deviation_totals, R.SITE_DEVIATION_TOTALS),
    "top_risk_sites": (E.top_risk_sites, R.TOP_RISK_SITES),
    "quarantine_summary": (E.quarantine_summary, R.QUARANTINE_SUMMARY),
    "correction_batch": (E.correction_batch, R.CORRECTION_BATCH),
    "lab_status_summary": (E.lab_status_summary, R.LAB_STATUS_SUMMARY),
    "site_activation_lag": (E.site_activation_lag, R.SITE_ACTIVATION_LAG),
    "rule_subjects_missing_site_id": (E.rule_subjects_missing_site_id, R.RULE_SUBJECTS_MISSING_SITE_ID),
    "rule_subjects_unknown_site_id": (E.rule_subjects_unknown_site_id, R.RULE_SUBJECTS_UNKNOWN_SITE_ID),
    "rule_subjects_duplicate_subject_id": (E.rule_subjects_duplicate_subject_id, R.RULE_SUBJECTS_DUPLICATE_SUBJECT_ID),
    "rule_visits_unknown_subject_id": (E.rule_visits_unknown_subject_id, R.RULE_VISITS_UNKNOWN_SUBJECT_ID),
    "rule_visits_unknown_site_id": (E.rule_visits_unknown_site_id, R.RULE_VISITS_UNKNOWN_SITE_ID),
    "rule_visits_early_actual_date": (E.rule_visits_early_actual_date, R.RULE_VISITS_EARLY_ACTUAL_DATE),
    "rule_visits_duplicate_visit_id": (E.rule_visits_duplicate_visit_id, R.RULE_VISITS_DUPLICATE_VISIT_ID),
    "rule_labs_unknown_subject_id": (E.rule_labs_unknown_subject_id, R.RULE_LABS_UNKNOWN_SUBJECT_ID),
    "rule_labs_invalid_lab_status": (E.rule_labs_invalid_lab_status, R.RULE_LABS_INVALID_LAB_STATUS),
    "rule_deviations_unknown_site_id": (E.rule_deviations_unknown_site_id, R.RULE_DEVIATIONS_UNKNOWN_SITE_ID),
}

PUBLISHED = {
    "bronze_studies": R.BRONZE_STUDIES,
    "bronze_sites": R.BRONZE_SITES,
    "bronze_subjects": R.BRONZE_SUBJECTS,
    "bronze_visits": R.BRONZE_VISITS,
    "bronze_lab_results": R.BRONZE_LAB_RESULTS,
    "bronze_protocol_deviations": R.BRONZE_PROTOCOL_DEVIATIONS,
    "silver_studies": R.SILVER_STUDIES,
    "silver_sites": R.SILVER_SITES,
    "silver_subjects": R.SILVER_SUBJECTS,
    "silver_visits": R.SILVER_VISITS,
    "silver_lab_results": R.SILVER_LAB_RESULTS,
    "silver_protocol_deviations": R.SILVER_PROTOCOL_DEVIATIONS,
    "quarantine_records": R.QUARANTINE_RECORDS,
    "gold_trial_enrolment": R.GOLD_TRIAL_ENROLMENT,
    "gold_visit_compliance": R.GOLD_VISIT_COMPLIANCE,
    "gold_site_operational_risk": R.GOLD_SITE_OPERATIONAL_RISK,
    "gold_data_quality_audit": R.GOLD_DATA_QUALITY_AUDIT,
}


def _served(run: P.Run, name: str):
    g = {n: run.table(n) for n in P.GOLD_TABLES}
    enrol, comp, risk, audit = (g["gold_trial_enrolment"], g["gold_visit_compliance"],
                                g["gold_site_operational_risk"], g["gold_data_quality_audit"])
    work = run.lake.path("work", f"test_{name}")
    return {
        "study_names": lambda: S.study_names(enrol, work),
        "study_overview": lambda: S.study_overview(enrol),
        "enrolment_kpis": lambda: S.enrolment_kpis(enrol),
        "visit_kpis": lambda: S.visit_kpis(comp, enrol),
        "total_violations": lambda: S.total_violations(audit),
        "top_risk_score": lambda: S.top_risk_score(risk, enrol),
        "site_risk_ranking": lambda: S.site_risk_ranking(risk, enrol, work_path=work),
        "compliance_by_visit_type": lambda: S.compliance_by_visit_type(comp, enrol, work_path=work),
        "retention_report": lambda: S.retention_report(audit),
        "study_kpis": lambda: S.study_kpis(enrol, comp, risk, audit),
        "catalog_tables": lambda: P.catalog(run),
        "gold_csv_round_trip": lambda: P.read_gold_export(run, "gold_site_operational_risk"),
    }[name]()


SERVED = {
    "study_names": R.STUDY_NAMES,
    "study_overview": R.STUDY_OVERVIEW,
    "enrolment_kpis": R.ENROLMENT_KPIS,
    "visit_kpis": R.VISIT_KPIS,
    "total_violations": R.TOTAL_VIOLATIONS,
    "top_risk_score": R.TOP_RISK_SCORE,
    "site_risk_ranking": R.SITE_RISK_RANKING,
    "compliance_by_visit_type": R.COMPLIANCE_BY_VISIT_TYPE,
    "retention_report": R.RETENTION_REPORT,
    "study_kpis": R.STUDY_KPIS,
    "catalog_tables": R.CATALOG_TABLES,
    "gold_csv_round_trip": R.GOLD_CSV_ROUND_TRIP,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.fixture(scope="module")
def run(spark, tables):
    return E.refresh(spark, tables[0])


@pytest.mark.parametrize("name", sorted(LAZY))
def test_lazy_query(spark, tables, name):
    fn, sql = LAZY[name]
    assert compare(fn(spark, tables[0]), tables[1], sql) == []


@pytest.mark.parametrize("name", sorted(PUBLISHED))
def test_published_table(run, tables, name):
    assert compare(run.table(name), tables[1], PUBLISHED[name]) == []


@pytest.mark.parametrize("name", sorted(SERVED))
def test_served_query(run, tables, name):
    assert compare(_served(run, name), tables[1], SERVED[name]) == []


def test_csv_exports_keep_report_order(run):
    for name in P.GOLD_TABLES:
        exported = P.read_gold_export(run, name).collect()
        ordered = G.report_order(name, run.table(name)).collect()
        assert exported == ordered, name
