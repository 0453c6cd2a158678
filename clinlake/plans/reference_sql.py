"""Reference SQL for DuckDB: each report computed independently, for testing.

Each constant is a complete DuckDB query over the six landed raw tables
registered as views under their dataset names (``studies``, ``sites``,
``subjects``, ``visits``, ``lab_results``, ``protocol_deviations``). They
restate the rules with window functions and ``IN`` subqueries, a different
formulation from the Spark plans, so a test that compares the two checks the
semantics rather than the implementation. Columns whose value is open (the
run timestamp) are left out.
"""

from __future__ import annotations

from clinlake.functions.cleaning import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_DATE_RE = (
    "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    "(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?$"
)
_NUM_RE = "^[+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
_BATCH_RE = "^(?:.*/)?ingestion_date=([^/]*)/"


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _status(c: str) -> str:
    return f"lower({_strip(c)})"


def _date(c: str) -> str:
    t = _strip(c)
    return (
        f"(CASE WHEN regexp_matches({t}, '{_DATE_RE}') THEN TRY_CAST("
        f"regexp_extract({t}, '{_DATE_RE}', 1) || '-' || lpad(regexp_extract({t}, '{_DATE_RE}', 2), 2, '0')"
        f" || '-' || lpad(regexp_extract({t}, '{_DATE_RE}', 3), 2, '0') AS DATE) END)"
    )


def _int(c: str) -> str:
    t = _strip(c)
    r = f"round(TRY_CAST({t} AS DOUBLE))"
    return (
        f"(CASE WHEN regexp_matches({t}, '{_NUM_RE}') AND {r} BETWEEN -2147483648 AND 2147483647"
        f" THEN CAST({r} AS INTEGER) END)"
    )


def _late(c: str) -> str:
    return f"coalesce(lower({c}) = 'true', false)"


def _pct(n: str, d: str) -> str:
    return f"round(100.0::DOUBLE * ({n})::DOUBLE / nullif(({d})::DOUBLE, 0), 1)"


def _ratio(n: str, d: str) -> str:
    return f"(100.0::DOUBLE * ({n})::DOUBLE / nullif(({d})::DOUBLE, 0))"


_BATCH = f"(CASE WHEN regexp_matches(source_file, '{_BATCH_RE}') THEN regexp_extract(source_file, '{_BATCH_RE}', 1) END)"

_COLUMNS = {
    "studies": ["study_id", "study_name", "therapeutic_area", "phase", "planned_enrolment", "start_date"],
    "sites": ["site_id", "study_id", "country", "region", "target_enrolment", "activation_date", "site_status"],
    "subjects": ["subject_id", "site_id", "study_id", "consent_date", "subject_status", "age_band", "sex"],
    "visits": [
        "visit_id", "subject_id", "site_id", "study_id", "visit_name", "scheduled_date", "actual_date",
        "completion_status", "source_system", "is_late_arriving",
    ],
    "lab_results": ["result_id", "subject_id", "study_id", "test_code", "collection_date", "lab_status"],
    "protocol_deviations": ["deviation_id", "site_id", "study_id", "category", "reported_date", "deviation_status"],
}
_LINES = {"studies": True, "sites": True, "subjects": True, "visits": True, "lab_results": False, "protocol_deviations": False}
_DATES = {
    "studies": ["start_date"], "sites": ["activation_date"], "subjects": ["consent_date"],
    "visits": ["scheduled_date", "actual_date"], "lab_results": ["collection_date"],
    "protocol_deviations": ["reported_date"],
}
_STATUSES = {
    "studies": [], "sites": ["site_status"], "subjects": ["subject_status"], "visits": ["completion_status"],
    "lab_results": ["lab_status"], "protocol_deviations": ["deviation_status"],
}


def _bronze_cte(name: str) -> str:
    cols = [f"{_nt(c)} AS {c}" for c in _COLUMNS[name]]
    lineage = ["source_file"] + (["source_line"] if _LINES[name] else []) + [f"{_BATCH} AS ingestion_date"]
    return f"b_{name} AS (SELECT {', '.join(cols + lineage)} FROM {name})"


def _clean_cte(name: str) -> str:
    out = []
    for c in _COLUMNS[name]:
        if c in _DATES[name]:
            out.append(f"{_date(c)} AS {c}")
        elif c in _STATUSES[name]:
            out.append(f"{_status(c)} AS {c}")
        elif c == "is_late_arriving":
            out.append(f"{_late(c)} AS {c}")
        else:
            out.append(c)
    lineage = ["source_file"] + (["source_line"] if _LINES[name] else []) + ["ingestion_date"]
    return f"c_{name} AS (SELECT {', '.join(out + lineage)} FROM b_{name})"


def _cols(name: str) -> str:
    lineage = ["source_file"] + (["source_line"] if _LINES[name] else []) + ["ingestion_date"]
    return ", ".join(_COLUMNS[name] + lineage)


_BASE = ",\n".join(
    [_bronze_cte(n) for n in _COLUMNS] + [_clean_cte(n) for n in _COLUMNS] + [
        "site_keys AS (SELECT DISTINCT site_id FROM b_sites WHERE site_id IS NOT NULL)",
        "f_subjects AS (SELECT *, count(*) OVER (PARTITION BY subject_id) AS copies,"
        " (site_id IN (SELECT site_id FROM site_keys)) AS site_known FROM c_subjects)",
        f"s_subjects AS (SELECT {_cols('subjects')} FROM f_subjects"
        " WHERE site_id IS NOT NULL AND coalesce(site_known, false) AND copies = 1)",
        "subject_keys AS (SELECT subject_id FROM s_subjects WHERE subject_id IS NOT NULL)",
        "f_visits AS (SELECT *,"
        " coalesce(subject_id IN (SELECT subject_id FROM subject_keys), false) AS subject_known,"
        " coalesce(site_id IN (SELECT site_id FROM site_keys), false) AS site_known,"
        " coalesce(actual_date < scheduled_date - {early}, false) AS too_early FROM c_visits)",
        "valid_visits AS (SELECT * FROM f_visits WHERE subject_known AND site_known AND NOT too_early)",
        "ranked_visits AS (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY is_late_arriving DESC,"
        " source_file, source_line) AS rn, count(*) OVER (PARTITION BY visit_id) AS versions FROM valid_visits)",
        f"s_visits AS (SELECT {_cols('visits')} FROM ranked_visits WHERE rn = 1)",
        "f_labs AS (SELECT *, coalesce(subject_id IN (SELECT subject_id FROM subject_keys), false) AS subject_known,"
        " coalesce(lab_status IN ('complete', 'pending', 'missing'), false) AS status_ok FROM c_lab_results)",
        f"s_lab_results AS (SELECT {_cols('lab_results')} FROM f_labs WHERE subject_known AND status_ok)",
        "f_devs AS (SELECT *, coalesce(site_id IN (SELECT site_id FROM site_keys), false) AS site_known"
        " FROM c_protocol_deviations)",
        f"s_protocol_deviations AS (SELECT {_cols('protocol_deviations')} FROM f_devs WHERE site_known)",
        "s_studies AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY study_id"
        " ORDER BY source_file, source_line) AS rn FROM c_studies) WHERE rn = 1)",
        "s_sites AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY site_id"
        " ORDER BY source_file, source_line) AS rn FROM c_sites) WHERE rn = 1)",
    ]
)


def _with(early: int = 3) -> str:
    return "WITH " + _BASE.replace("{early}", str(early)) + ",\n"


_Q_COLS = [
    "study_id", "site_id", "subject_id", "visit_id", "result_id", "deviation_id", "consent_date",
    "subject_status", "age_band", "sex", "visit_name", "scheduled_date", "actual_date", "completion_status",
    "source_system", "is_late_arriving", "test_code", "collection_date", "lab_status", "category",
    "reported_date", "deviation_status", "source_file", "source_line", "ingestion_date",
]


def _q_select(name: str, rule: str, src: str, where: str) -> str:
    have = set(_COLUMNS[name]) | {"source_file", "ingestion_date"} | ({"source_line"} if _LINES[name] else set())
    out = [f"'{name}' AS dataset", f"'{rule}' AS failure_rule"]
    for c in _Q_COLS:
        if c not in have:
            out.append(f"NULL::VARCHAR AS {c}")
        elif c in _DATES[name]:
            out.append(f"strftime({c}, '%Y-%m-%d') AS {c}")
        elif c == "is_late_arriving":
            out.append(f"CASE WHEN {c} THEN 'True' ELSE 'False' END AS {c}")
        else:
            out.append(f"CAST({c} AS VARCHAR) AS {c}")
    return f"SELECT {', '.join(out)} FROM {src} WHERE {where}"


_QUARANTINE = " UNION ALL ".join([
    _q_select("subjects", "missing_site_id", "f_subjects", "site_id IS NULL"),
    _q_select("subjects", "unknown_site_id", "f_subjects", "site_id IS NOT NULL AND NOT coalesce(site_known, false)"),
    _q_select("subjects", "duplicate_subject_id", "f_subjects", "copies > 1"),
    _q_select("visits", "unknown_subject_id", "f_visits", "NOT subject_known"),
    _q_select("visits", "unknown_site_id", "f_visits", "NOT site_known"),
    _q_select("visits", "actual_date_outside_early_visit_window", "f_visits", "too_early"),
    _q_select("visits", "duplicate_visit_id_superseded", "ranked_visits", "versions > 1"),
    _q_select("lab_results", "unknown_subject_id", "f_labs", "NOT subject_known"),
    _q_select("lab_results", "invalid_lab_status", "f_labs", "NOT status_ok"),
    _q_select("protocol_deviations", "unknown_site_id", "f_devs", "NOT site_known"),
])

_COMPLETED = "count(*) FILTER (WHERE completion_status = 'completed')"
_MISSED_OR_OVERDUE = "count(*) FILTER (WHERE completion_status IN ('missed', 'overdue'))"
_LAYER_ROWS = " UNION ALL ".join(
    [f"SELECT '{n}' AS dataset, 'bronze' AS layer FROM b_{n} UNION ALL SELECT '{n}', 'silver' FROM s_{n}" for n in _COLUMNS]
    + ["SELECT dataset, 'quarantine' FROM q"]
)
_GOLD = (
    f"q AS ({_QUARANTINE}),\n"
    "subj_counts AS (SELECT study_id, count(subject_id) AS enrolled_subjects,"
    " count(*) FILTER (WHERE subject_status = 'active') AS active_subjects,"
    " count(*) FILTER (WHERE subject_status = 'completed') AS completed_subjects,"
    " count(*) FILTER (WHERE subject_status = 'withdrawn') AS withdrawn_subjects,"
    " count(*) FILTER (WHERE subject_status = 'screen_failed') AS screen_failed_subjects"
    " FROM s_subjects WHERE study_id IS NOT NULL GROUP BY study_id),\n"
    "g_enrolment AS (SELECT s.study_id, s.study_name, s.therapeutic_area, s.phase,"
    f" {_int('s.planned_enrolment')} AS planned_enrolment,"
    " coalesce(c.enrolled_subjects, 0)::BIGINT AS enrolled_subjects,"
    " coalesce(c.active_subjects, 0)::BIGINT AS active_subjects,"
    " coalesce(c.completed_subjects, 0)::BIGINT AS completed_subjects,"
    " coalesce(c.withdrawn_subjects, 0)::BIGINT AS withdrawn_subjects,"
    " coalesce(c.screen_failed_subjects, 0)::BIGINT AS screen_failed_subjects,"
    f" {_pct('coalesce(c.enrolled_subjects, 0)', _int('s.planned_enrolment'))} AS enrolment_progress_pct"
    " FROM s_studies s LEFT JOIN subj_counts c ON s.study_id = c.study_id),\n"
    "g_compliance AS (SELECT study_id, site_id, visit_name, count(*)::BIGINT AS total_visits,"
    " count(*) FILTER (WHERE completion_status = 'completed')::BIGINT AS completed_visits,"
    " count(*) FILTER (WHERE completion_status = 'missed')::BIGINT AS missed_visits,"
    " count(*) FILTER (WHERE completion_status = 'overdue')::BIGINT AS overdue_visits,"
    " count(*) FILTER (WHERE completion_status = 'completed' AND actual_date <= scheduled_date + 3)::BIGINT"
    " AS on_time_completed_visits,"
    f" {_pct(_COMPLETED, 'count(*)')}"
    " AS completion_rate_pct,"
    f" {_pct(_MISSED_OR_OVERDUE, 'count(*)')}"
    " AS noncompliance_rate_pct FROM s_visits GROUP BY ALL),\n"
    "t_subjects AS (SELECT study_id, site_id, count(*)::BIGINT AS enrolled_subjects,"
    " count(*) FILTER (WHERE subject_status = 'screen_failed')::BIGINT AS screen_failed_subjects,"
    " count(*) FILTER (WHERE subject_status = 'withdrawn')::BIGINT AS withdrawn_subjects"
    " FROM s_subjects GROUP BY ALL),\n"
    "t_visits AS (SELECT study_id, site_id, count(*)::BIGINT AS total_visits,"
    " count(*) FILTER (WHERE completion_status = 'overdue')::BIGINT AS overdue_visits,"
    " count(*) FILTER (WHERE completion_status = 'missed')::BIGINT AS missed_visits FROM s_visits GROUP BY ALL),\n"
    "t_devs AS (SELECT study_id, site_id, count(*)::BIGINT AS protocol_deviations"
    " FROM s_protocol_deviations GROUP BY ALL),\n"
    "risk_base AS (SELECT s.study_id, s.site_id, s.country, s.region,"
    f" {_int('s.target_enrolment')} AS target_enrolment,"
    " coalesce(a.enrolled_subjects, 0)::BIGINT AS enrolled_subjects,"
    " coalesce(a.screen_failed_subjects, 0)::BIGINT AS screen_failed_subjects,"
    " coalesce(v.total_visits, 0)::BIGINT AS total_visits,"
    " coalesce(v.overdue_visits, 0)::BIGINT AS overdue_visits,"
    " coalesce(v.missed_visits, 0)::BIGINT AS missed_visits,"
    " coalesce(d.protocol_deviations, 0)::BIGINT AS protocol_deviations FROM s_sites s"
    " LEFT JOIN t_subjects a ON s.study_id = a.study_id AND s.site_id = a.site_id"
    " LEFT JOIN t_visits v ON s.study_id = v.study_id AND s.site_id = v.site_id"
    " LEFT JOIN t_devs d ON s.study_id = d.study_id AND s.site_id = d.site_id),\n"
    "g_risk AS (SELECT study_id, site_id, country, region, target_enrolment, enrolled_subjects,"
    f" {_pct('enrolled_subjects', 'target_enrolment')} AS enrolment_progress_pct,"
    " total_visits, overdue_visits, missed_visits, protocol_deviations,"
    f" {_pct('overdue_visits', 'total_visits')} AS overdue_visit_rate_pct,"
    f" {_pct('screen_failed_subjects', 'enrolled_subjects')} AS screen_failure_rate_pct,"
    f" {_pct('protocol_deviations', 'total_visits')} AS deviation_rate_pct,"
    f" round({{wa}} * coalesce({_ratio('overdue_visits', 'total_visits')}, 0)"
    f" + {{wb}} * coalesce({_ratio('screen_failed_subjects', 'enrolled_subjects')}, 0)"
    f" + {{wc}} * coalesce({_ratio('protocol_deviations', 'total_visits')}, 0), 1) AS operational_risk_score"
    " FROM risk_base),\n"
    f"layer_rows AS ({_LAYER_ROWS}),\n"
    "g_audit AS (SELECT dataset, count(*) FILTER (WHERE layer = 'bronze') AS bronze_records,"
    " count(*) FILTER (WHERE layer = 'silver') AS silver_records,"
    " count(*) FILTER (WHERE layer = 'quarantine') AS quarantine_rule_violations FROM layer_rows GROUP BY dataset)"
)


def _gold_with(weights=(0.5, 0.3, 0.2), early: int = 3) -> str:
    wa, wb, wc = weights
    return _with(early) + _GOLD.replace("{wa}", repr(float(wa))).replace("{wb}", repr(float(wb))).replace(
        "{wc}", repr(float(wc))
    ) + "\n"


def _selected(name: str | None) -> str:
    if name is None:
        return "(SELECT study_id FROM g_enrolment WHERE study_id IS NOT NULL)"
    return "(SELECT study_id FROM g_enrolment WHERE study_name = '" + name.replace("'", "''") + "')"


# Cleaning ---------------------------------------------------------------

CLEAN_DATES = _with() + "x AS (SELECT 1) SELECT source_file, source_line, scheduled_date, actual_date FROM c_visits"
CLEAN_STATUSES = _with() + "x AS (SELECT 1) SELECT source_file, source_line, completion_status FROM c_visits"
LATE_FLAG = _with() + "x AS (SELECT 1) SELECT source_file, source_line, is_late_arriving FROM c_visits"
SAFE_INT_CAST = (
    _with() + f"x AS (SELECT 1) SELECT source_file, source_line, site_id, {_int('target_enrolment')}"
    " AS target_enrolment FROM b_sites"
)
BATCH_DATE_FROM_PATH = (
    "SELECT DISTINCT source_file, " + _BATCH + " AS ingestion_date FROM ("
    + " UNION ALL ".join(f"SELECT source_file FROM {n}" for n in _COLUMNS) + ")"
)
DUPLICATE_KEY_COUNT = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, count(*)::BIGINT AS rows,"
    f" (count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_keys,"
    f" (count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END))::BIGINT AS surplus_rows"
    f" FROM (SELECT {k} FROM {n})"
    for n, k in [
        ("studies", "study_id"), ("sites", "site_id"), ("subjects", "subject_id"), ("visits", "visit_id"),
        ("lab_results", "result_id"), ("protocol_deviations", "deviation_id"),
    ]
)

# Silver, rules and quarantine -------------------------------------------

SILVER_STUDIES = _with() + "x AS (SELECT 1) SELECT * FROM s_studies"
SILVER_SITES = _with() + "x AS (SELECT 1) SELECT * FROM s_sites"
SILVER_SUBJECTS = _with() + "x AS (SELECT 1) SELECT * FROM s_subjects"
SILVER_VISITS = _with() + "x AS (SELECT 1) SELECT * FROM s_visits"
SILVER_LAB_RESULTS = _with() + "x AS (SELECT 1) SELECT * FROM s_lab_results"
SILVER_PROTOCOL_DEVIATIONS = _with() + "x AS (SELECT 1) SELECT * FROM s_protocol_deviations"
QUARANTINE_RECORDS = _with() + f"x AS (SELECT 1) {_QUARANTINE}"
QUARANTINE_SUMMARY = (
    _with() + f"q AS ({_QUARANTINE}) SELECT dataset, failure_rule, count(*)::BIGINT AS records FROM q GROUP BY ALL"
)

RULE_SUBJECTS_MISSING_SITE_ID = (
    _with() + "x AS (SELECT 1) SELECT subject_id, source_file, source_line FROM f_subjects WHERE site_id IS NULL"
)
RULE_SUBJECTS_UNKNOWN_SITE_ID = (
    _with() + "x AS (SELECT 1) SELECT subject_id, site_id, source_file, source_line FROM f_subjects"
    " WHERE site_id IS NOT NULL AND NOT coalesce(site_known, false)"
)
RULE_SUBJECTS_DUPLICATE_SUBJECT_ID = (
    _with() + "x AS (SELECT 1) SELECT subject_id, copies::BIGINT AS copies, source_file, source_line"
    " FROM f_subjects WHERE copies > 1"
)
RULE_VISITS_UNKNOWN_SUBJECT_ID = (
    _with() + "x AS (SELECT 1) SELECT visit_id, subject_id, source_file, source_line FROM f_visits"
    " WHERE NOT subject_known"
)
RULE_VISITS_UNKNOWN_SITE_ID = (
    _with() + "x AS (SELECT 1) SELECT visit_id, site_id, source_file, source_line FROM f_visits WHERE NOT site_known"
)
RULE_VISITS_EARLY_ACTUAL_DATE = (
    _with() + "x AS (SELECT 1) SELECT visit_id, scheduled_date, actual_date,"
    " (scheduled_date - actual_date)::INTEGER AS days_early, source_file, source_line FROM f_visits WHERE too_early"
)
RULE_VISITS_DUPLICATE_VISIT_ID = (
    _with() + "x AS (SELECT 1) SELECT visit_id, is_late_arriving, rn = 1 AS is_winner, versions::BIGINT AS versions,"
    " source_file, source_line FROM ranked_visits WHERE versions > 1"
)
RULE_LABS_UNKNOWN_SUBJECT_ID = (
    _with() + "x AS (SELECT 1) SELECT result_id, subject_id, source_file FROM f_labs WHERE NOT subject_known"
)
RULE_LABS_INVALID_LAB_STATUS = (
    _with() + "x AS (SELECT 1) SELECT result_id, lab_status, source_file FROM f_labs WHERE NOT status_ok"
)
RULE_DEVIATIONS_UNKNOWN_SITE_ID = (
    _with() + "x AS (SELECT 1) SELECT deviation_id, site_id, source_file FROM f_devs WHERE NOT site_known"
)

SILVER_VALIDATE = (
    _with() + f"q AS ({_QUARANTINE}), n AS ("
    "SELECT 'studies' AS dataset, (SELECT count(*) FROM s_studies) AS s UNION ALL "
    "SELECT 'sites', (SELECT count(*) FROM s_sites) UNION ALL "
    "SELECT 'subjects', (SELECT count(*) FROM s_subjects) UNION ALL "
    "SELECT 'visits', (SELECT count(*) FROM s_visits) UNION ALL "
    "SELECT 'lab_results', (SELECT count(*) FROM s_lab_results) UNION ALL "
    "SELECT 'protocol_deviations', (SELECT count(*) FROM s_protocol_deviations)) "
    "SELECT n.dataset, n.s::BIGINT AS silver_records,"
    " (SELECT count(*) FROM q WHERE q.dataset = n.dataset)::BIGINT AS quarantine_rows FROM n"
)

_BRONZE_COLUMN_COUNTS = {n: len(c) + (2 if _LINES[n] else 1) + 2 for n, c in _COLUMNS.items()}
BRONZE_INGEST = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, count(*)::BIGINT AS bronze_records, {k}::INTEGER AS column_count FROM {n}"
    for n, k in _BRONZE_COLUMN_COUNTS.items()
)

# Gold ---------------------------------------------------------------------

GOLD_TRIAL_ENROLMENT = _gold_with() + "SELECT * FROM g_enrolment"
GOLD_VISIT_COMPLIANCE = _gold_with() + "SELECT * FROM g_compliance"
GOLD_SITE_OPERATIONAL_RISK = _gold_with() + "SELECT * FROM g_risk"
GOLD_DATA_QUALITY_AUDIT = _gold_with() + "SELECT * FROM g_audit"
FULL_REFRESH = GOLD_DATA_QUALITY_AUDIT
GOLD_CSV_ROUND_TRIP = GOLD_SITE_OPERATIONAL_RISK
GOLD_REPORTS = _gold_with() + (
    "SELECT 'gold_trial_enrolment' AS table_name, (SELECT count(*) FROM g_enrolment)::BIGINT AS records UNION ALL "
    "SELECT 'gold_visit_compliance', (SELECT count(*) FROM g_compliance)::BIGINT UNION ALL "
    "SELECT 'gold_site_operational_risk', (SELECT count(*) FROM g_risk)::BIGINT UNION ALL "
    "SELECT 'gold_data_quality_audit', (SELECT count(*) FROM g_audit)::BIGINT"
)
SITE_SUBJECT_TOTALS = _gold_with() + "SELECT study_id, site_id, enrolled_subjects, screen_failed_subjects, withdrawn_subjects FROM t_subjects"
SITE_VISIT_TOTALS = _gold_with() + "SELECT * FROM t_visits"
SITE_DEVIATION_TOTALS = _gold_with() + "SELECT * FROM t_devs"
TOP_RISK_SITES = _gold_with() + (
    "SELECT (row_number() OVER (ORDER BY operational_risk_score DESC NULLS LAST, site_id))::INTEGER AS rank,"
    " site_id, country, operational_risk_score, overdue_visit_rate_pct, protocol_deviations FROM g_risk"
    " ORDER BY operational_risk_score DESC NULLS LAST, site_id LIMIT 10"
)
SITE_RISK_CUSTOM_WEIGHTS = GOLD_SITE_OPERATIONAL_RISK

_CATALOG_ROWS = []
for _n in _COLUMNS:
    _CATALOG_ROWS.append(f"SELECT 'bronze_{_n}' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM b_{_n})::BIGINT AS records")
    _CATALOG_ROWS.append(f"SELECT 'silver_{_n}', 'silver', (SELECT count(*) FROM s_{_n})::BIGINT")
_CATALOG_ROWS.append("SELECT 'quarantine_records', 'quarantine', (SELECT count(*) FROM q)::BIGINT")
for _t, _g in [("gold_trial_enrolment", "g_enrolment"), ("gold_visit_compliance", "g_compliance"),
               ("gold_site_operational_risk", "g_risk"), ("gold_data_quality_audit", "g_audit")]:
    _CATALOG_ROWS.append(f"SELECT '{_t}', 'gold', (SELECT count(*) FROM {_g})::BIGINT")
CATALOG_TABLES = _gold_with() + " UNION ALL ".join(_CATALOG_ROWS)

# Serving ------------------------------------------------------------------


def study_overview_sql(name: str | None = None) -> str:
    return _gold_with() + (
        "SELECT study_id, study_name, phase, therapeutic_area, planned_enrolment, enrolled_subjects,"
        " active_subjects, completed_subjects, withdrawn_subjects, screen_failed_subjects, enrolment_progress_pct"
        f" FROM g_enrolment WHERE study_id IN {_selected(name)}"
    )


def enrolment_kpis_sql(name: str | None = None) -> str:
    return _gold_with() + (
        "SELECT coalesce(sum(planned_enrolment), 0)::BIGINT AS total_planned,"
        " coalesce(sum(enrolled_subjects), 0)::BIGINT AS total_enrolled,"
        f" coalesce({_ratio('coalesce(sum(enrolled_subjects), 0)', 'coalesce(sum(planned_enrolment), 0)')}, 0.0)"
        f" AS overall_enrolment_pct FROM g_enrolment WHERE study_id IN {_selected(name)}"
    )


def visit_kpis_sql(name: str | None = None) -> str:
    return _gold_with() + (
        "SELECT coalesce(sum(total_visits), 0)::BIGINT AS total_visits,"
        " coalesce(sum(completed_visits), 0)::BIGINT AS completed_visits,"
        " coalesce(sum(overdue_visits), 0)::BIGINT AS overdue_visits,"
        " coalesce(sum(missed_visits), 0)::BIGINT AS missed_visits,"
        f" coalesce({_ratio('coalesce(sum(completed_visits), 0)', 'coalesce(sum(total_visits), 0)')}, 0.0)"
        f" AS overall_completion_pct FROM g_compliance WHERE study_id IN {_selected(name)}"
    )


def top_risk_score_sql(name: str | None = None) -> str:
    return _gold_with() + (
        "SELECT coalesce(max(operational_risk_score), 0.0)::DOUBLE AS top_risk_score"
        f" FROM g_risk WHERE study_id IN {_selected(name)}"
    )


def site_risk_ranking_sql(name: str | None = None) -> str:
    return _gold_with() + (
        "SELECT (row_number() OVER (ORDER BY operational_risk_score DESC NULLS LAST, site_id))::INTEGER AS rank,"
        " site_id, country, region, enrolled_subjects, enrolment_progress_pct, overdue_visits, missed_visits,"
        f" protocol_deviations, operational_risk_score FROM g_risk WHERE study_id IN {_selected(name)}"
    )


def compliance_by_visit_type_sql(name: str | None = None) -> str:
    return _gold_with() + (
        ", agg AS (SELECT visit_name, sum(total_visits)::BIGINT AS total_visits,"
        " sum(completed_visits)::BIGINT AS completed_visits, sum(missed_visits)::BIGINT AS missed_visits,"
        " sum(overdue_visits)::BIGINT AS overdue_visits FROM g_compliance"
        f" WHERE visit_name IS NOT NULL AND study_id IN {_selected(name)} GROUP BY visit_name),"
        f" rated AS (SELECT *, {_ratio('completed_visits', 'total_visits')} AS completion_rate_pct,"
        f" {_ratio('missed_visits + overdue_visits', 'total_visits')} AS noncompliance_rate_pct FROM agg)"
        " SELECT *, (row_number() OVER (ORDER BY noncompliance_rate_pct DESC NULLS LAST, visit_name))::INTEGER"
        " AS rank FROM rated"
    )


STUDY_OVERVIEW = study_overview_sql()
ENROLMENT_KPIS = enrolment_kpis_sql()
VISIT_KPIS = visit_kpis_sql()
TOP_RISK_SCORE = top_risk_score_sql()
SITE_RISK_RANKING = site_risk_ranking_sql()
STUDY_NAMES = _gold_with() + (
    "SELECT study_name, (row_number() OVER (ORDER BY study_name))::INTEGER AS position"
    " FROM (SELECT DISTINCT study_name FROM g_enrolment WHERE study_name IS NOT NULL)"
)
TOTAL_VIOLATIONS = _gold_with() + "SELECT coalesce(sum(quarantine_rule_violations), 0)::BIGINT AS total_violations FROM g_audit"
RETENTION_REPORT = _gold_with() + (
    "SELECT dataset, bronze_records, silver_records, (bronze_records - silver_records)::BIGINT AS records_removed,"
    " quarantine_rule_violations,"
    " round_even(100.0::DOUBLE * silver_records::DOUBLE / nullif(bronze_records::DOUBLE, 0), 1)"
    " AS silver_retention_pct FROM g_audit"
)
STUDY_KPIS = _gold_with() + (
    ", sel AS (SELECT 'All studies' AS selection UNION SELECT DISTINCT study_name FROM g_enrolment"
    " WHERE study_name IS NOT NULL),"
    " tag AS (SELECT study_id, 'All studies' AS selection FROM g_enrolment WHERE study_id IS NOT NULL"
    " UNION SELECT study_id, study_name FROM g_enrolment WHERE study_id IS NOT NULL AND study_name IS NOT NULL),"
    " e AS (SELECT t.selection, sum(g.planned_enrolment) AS p, sum(g.enrolled_subjects) AS n"
    " FROM g_enrolment g JOIN tag t USING (study_id) GROUP BY t.selection),"
    " v AS (SELECT t.selection, sum(total_visits) AS tv, sum(completed_visits) AS cv, sum(overdue_visits) AS ov,"
    " sum(missed_visits) AS mv FROM g_compliance g JOIN tag t USING (study_id) GROUP BY t.selection),"
    " r AS (SELECT t.selection, max(operational_risk_score) AS top FROM g_risk g JOIN tag t USING (study_id)"
    " GROUP BY t.selection)"
    " SELECT sel.selection, coalesce(e.p, 0)::BIGINT AS total_planned, coalesce(e.n, 0)::BIGINT AS total_enrolled,"
    f" coalesce({_ratio('coalesce(e.n, 0)', 'coalesce(e.p, 0)')}, 0.0) AS overall_enrolment_pct,"
    " coalesce(v.tv, 0)::BIGINT AS total_visits, coalesce(v.cv, 0)::BIGINT AS completed_visits,"
    " coalesce(v.ov, 0)::BIGINT AS overdue_visits, coalesce(v.mv, 0)::BIGINT AS missed_visits,"
    f" coalesce({_ratio('coalesce(v.cv, 0)', 'coalesce(v.tv, 0)')}, 0.0) AS overall_completion_pct,"
    " (SELECT coalesce(sum(quarantine_rule_violations), 0) FROM g_audit)::BIGINT AS total_violations,"
    " coalesce(r.top, 0.0)::DOUBLE AS top_risk_score"
    " FROM sel LEFT JOIN e USING (selection) LEFT JOIN v USING (selection) LEFT JOIN r USING (selection)"
)
COMPLIANCE_BY_VISIT_TYPE = compliance_by_visit_type_sql()

# Monitoring and batch operators -----------------------------------------

LATE_ARRIVAL_REPORT = _with() + (
    "cls AS (SELECT f.ingestion_date, f.is_late_arriving,"
    " NOT (f.subject_known AND f.site_known AND NOT f.too_early) AS invalid,"
    " (r.rn = 1) IS TRUE AS winning FROM f_visits f LEFT JOIN ranked_visits r"
    " ON f.source_file = r.source_file AND f.source_line = r.source_line)"
    " SELECT ingestion_date, count(*)::BIGINT AS rows,"
    " count(*) FILTER (WHERE is_late_arriving)::BIGINT AS late_flagged,"
    " count(*) FILTER (WHERE invalid)::BIGINT AS invalid_rows,"
    " count(*) FILTER (WHERE NOT invalid AND NOT winning)::BIGINT AS superseded_rows,"
    " count(*) FILTER (WHERE winning)::BIGINT AS winning_rows FROM cls GROUP BY ingestion_date"
)
DEVIATION_CATEGORY_SUMMARY = _with() + (
    "x AS (SELECT 1) SELECT study_id, category, deviation_status, count(*)::BIGINT AS deviations,"
    " count(DISTINCT site_id)::BIGINT AS sites FROM s_protocol_deviations GROUP BY ALL"
)
MONTHLY_ENROLMENT_TREND = _with() + (
    "m AS (SELECT study_id, strftime(consent_date, '%Y-%m') AS month, count(*)::BIGINT AS new_subjects"
    " FROM s_subjects WHERE consent_date IS NOT NULL GROUP BY ALL)"
    " SELECT study_id, month, new_subjects, (sum(new_subjects) OVER (PARTITION BY study_id ORDER BY month"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_subjects FROM m"
)
BATCH_FRESHNESS = _with() + "x AS (SELECT 1) " + " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, count(DISTINCT ingestion_date)::BIGINT AS batches,"
    " max(ingestion_date) AS latest_batch,"
    f" (SELECT count(*) FROM b_{n} z WHERE z.ingestion_date = (SELECT max(ingestion_date) FROM b_{n}))::BIGINT"
    " AS latest_batch_rows,"
    " count(*) FILTER (WHERE ingestion_date IS NULL)::BIGINT AS undated_rows,"
    " (CASE WHEN regexp_matches(max(ingestion_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')"
    " THEN (DATE '2026-10-01' - TRY_CAST(max(ingestion_date) AS DATE)) END)::INTEGER AS days_since_latest"
    f" FROM b_{n}"
    for n in _COLUMNS
)
LAB_STATUS_SUMMARY = _with() + (
    "x AS (SELECT 1) SELECT study_id, test_code, lab_status, count(*)::BIGINT AS results,"
    " count(DISTINCT subject_id)::BIGINT AS subjects FROM s_lab_results GROUP BY ALL"
)
SITE_ACTIVATION_LAG = _with() + (
    "c AS (SELECT site_id, min(consent_date) AS first_consent_date, count(*) AS n FROM s_subjects"
    " WHERE consent_date IS NOT NULL AND site_id IS NOT NULL GROUP BY site_id)"
    " SELECT s.study_id, s.site_id, s.site_status, s.activation_date, c.first_consent_date,"
    " (c.first_consent_date - s.activation_date)::INTEGER AS days_to_first_consent,"
    " coalesce(c.n, 0)::BIGINT AS consented_subjects FROM s_sites s LEFT JOIN c ON s.site_id = c.site_id"
)
VISIT_SCHEDULE = _with() + (
    "k AS (SELECT subject_id, site_id, study_id, consent_date, CASE WHEN subject_status = 'screen_failed' THEN 1"
    " WHEN subject_status = 'withdrawn' THEN 2 ELSE 5 END AS n FROM s_subjects),"
    " plan AS (SELECT * FROM (VALUES (0, 'Screening'), (1, 'Baseline'), (2, 'Week 4'), (3, 'Week 8'),"
    " (4, 'Week 12')) p(pos, name))"
    " SELECT subject_id, pos::INTEGER AS visit_position, site_id, study_id, name AS visit_name,"
    " (consent_date + 28 * pos)::DATE AS scheduled_date FROM k JOIN plan ON plan.pos < k.n"
)
CORRECTION_BATCH = _with() + (
    "base AS (SELECT * FROM b_visits WHERE ingestion_date = (SELECT min(ingestion_date) FROM b_visits)"
    " AND completion_status = 'completed' ORDER BY source_file, source_line LIMIT 15),"
    " pos AS (SELECT *, (row_number() OVER (ORDER BY source_file, source_line))::INTEGER AS position FROM base),"
    " allrows AS (SELECT * FROM pos UNION ALL SELECT * REPLACE ((SELECT count(*) FROM base)::INTEGER + 1"
    " AS position) FROM pos WHERE position = 1)"
    " SELECT position, visit_id, subject_id, site_id, study_id, visit_name, scheduled_date,"
    f" strftime({_date('scheduled_date')} + 3, '%Y-%m-%d') AS actual_date, completion_status,"
    " 'EDC_v2' AS source_system, 'True' AS is_late_arriving FROM allrows"
)

# Following up records -------------------------------------------------------

_SITE_RECORDS = (
    "site_records AS (SELECT 'subjects' AS dataset, site_id, study_id, source_file, ingestion_date FROM s_subjects"
    " UNION ALL SELECT 'visits', site_id, study_id, source_file, ingestion_date FROM s_visits"
    " UNION ALL SELECT 'protocol_deviations', site_id, study_id, source_file, ingestion_date FROM s_protocol_deviations)"
)
REPORT_LINEAGE = _with() + _SITE_RECORDS + (
    " SELECT site_id, 'sites' AS dataset, source_file, ingestion_date, 1::BIGINT AS records FROM s_sites"
    " UNION ALL SELECT r.site_id, r.dataset, r.source_file, r.ingestion_date, count(*) FROM site_records r"
    " JOIN s_sites s ON r.site_id = s.site_id AND r.study_id = s.study_id GROUP BY ALL"
)
UNREPORTED_RECORDS = _with() + _SITE_RECORDS + (
    " SELECT r.dataset, r.site_id, count(*) AS silver_records,"
    " count(*) FILTER (WHERE r.study_id = s.study_id) AS reported_records,"
    " count(*) FILTER (WHERE r.study_id IS NULL) AS null_study_records,"
    " count(*) FILTER (WHERE r.study_id <> s.study_id OR (r.study_id IS NOT NULL AND s.study_id IS NULL))"
    " AS other_study_records"
    " FROM site_records r LEFT JOIN s_sites s ON r.site_id = s.site_id GROUP BY r.dataset, r.site_id"
)
VISIT_FOLLOWUP_LIST = _with() + (
    "late AS (SELECT DISTINCT subject_id FROM s_visits WHERE completion_status IN ('overdue', 'missed'))"
    " SELECT s.subject_id, any_value(s.site_id) AS site_id, any_value(s.study_id) AS study_id,"
    " any_value(s.subject_status) AS subject_status,"
    " count(*) FILTER (WHERE v.completion_status = 'overdue') AS overdue_visits,"
    " count(*) FILTER (WHERE v.completion_status = 'missed') AS missed_visits,"
    " min(v.scheduled_date) FILTER (WHERE v.completion_status = 'overdue') AS first_overdue_date,"
    " max(v.actual_date) FILTER (WHERE v.completion_status = 'completed') AS last_completed_date"
    " FROM s_subjects s JOIN late USING (subject_id) JOIN s_visits v ON v.subject_id = s.subject_id GROUP BY s.subject_id"
)
SUBJECT_VISIT_COMPLETENESS = _with() + (
    "plan AS (SELECT ['Screening', 'Baseline', 'Week 4', 'Week 8', 'Week 12'] AS names),"
    " planned AS (SELECT s.*, CASE WHEN subject_status = 'screen_failed' THEN names[1:1]"
    " WHEN subject_status = 'withdrawn' THEN names[1:2] ELSE names END AS planned FROM s_subjects s, plan),"
    " had AS (SELECT subject_id, list(visit_name) AS had FROM s_visits GROUP BY subject_id),"
    " joined AS (SELECT p.*, coalesce(had, []) AS had FROM planned p LEFT JOIN had ON p.subject_id = had.subject_id),"
    " compared AS (SELECT *, list_filter(planned, lambda n: NOT list_contains(had, n)) AS missing FROM joined)"
    " SELECT subject_id, site_id, study_id, subject_status, len(planned) AS planned_visits, len(had) AS recorded_visits,"
    " len(missing) AS missing_visits,"
    " len(list_filter(had, lambda n: n IS NULL OR NOT list_contains(planned, n))) AS unplanned_visits,"
    " missing AS missing_visit_names FROM compared"
)
REJECTED_SUBJECT_IMPACT = _with() + f"q AS ({_QUARANTINE})," + (
    " details AS (UNPIVOT (SELECT subject_id, coalesce(age_band, '~') AS age_band,"
    " coalesce(consent_date::VARCHAR, '~') AS consent_date, coalesce(sex, '~') AS sex, coalesce(site_id, '~') AS site_id,"
    " coalesce(study_id, '~') AS study_id, coalesce(subject_status, '~') AS subject_status FROM c_subjects)"
    " ON age_band, consent_date, sex, site_id, study_id, subject_status INTO NAME detail VALUE value),"
    " differing AS (SELECT subject_id, detail FROM details GROUP BY ALL HAVING count(DISTINCT value) > 1),"
    " rejected AS (SELECT subject_id, count(*) AS copies FROM c_subjects WHERE subject_id IS NOT NULL"
    " AND subject_id NOT IN (SELECT subject_id FROM subject_keys) GROUP BY subject_id)"
    " SELECT subject_id, copies,"
    " (SELECT list(DISTINCT failure_rule ORDER BY failure_rule) FROM q"
    " WHERE q.dataset = 'subjects' AND q.subject_id = r.subject_id) AS failure_rules,"
    " coalesce((SELECT list(detail ORDER BY detail) FROM differing d WHERE d.subject_id = r.subject_id), [])"
    " AS differing_columns,"
    " (SELECT count(*) FROM b_visits v WHERE v.subject_id = r.subject_id) AS visit_lines,"
    " (SELECT count(*) FROM b_lab_results l WHERE l.subject_id = r.subject_id) AS lab_lines FROM rejected r"
)


def _until(sql: str, batch: str) -> str:
    """The query ``sql`` over the dated batches up to ``batch`` only."""
    for name in _COLUMNS:
        sql = sql.replace(f" FROM {name})", f" FROM {name} WHERE {_BATCH} <= '{batch}')")
    return sql


SITE_RISK_CHANGES = (
    "SELECT site_id, b.overdue_visits AS overdue_before, a.overdue_visits AS overdue_after,"
    " b.operational_risk_score AS score_before, a.operational_risk_score AS score_after,"
    " round(a.operational_risk_score - b.operational_risk_score, 1) AS score_change"
    f" FROM ({_until(GOLD_SITE_OPERATIONAL_RISK, '2026-07-01')}) b"
    f" FULL JOIN ({GOLD_SITE_OPERATIONAL_RISK}) a USING (site_id)"
)
GOLD_FROM_STORED_LAYERS = (
    "SELECT dataset, a.bronze_records, coalesce(b.silver_records, 0) AS silver_records,"
    " coalesce(b.quarantine_rule_violations, 0) AS quarantine_rule_violations"
    f" FROM ({GOLD_DATA_QUALITY_AUDIT}) a LEFT JOIN ({_until(GOLD_DATA_QUALITY_AUDIT, '2026-07-31')}) b USING (dataset)"
)

FILE_OUTCOMES = _with() + f"q AS ({_QUARANTINE}), file_rows AS (" + " UNION ALL ".join(
    [f"SELECT '{n}' AS dataset, source_file, ingestion_date, '{layer}' AS layer FROM {prefix}_{n}"
     for n in _COLUMNS for layer, prefix in (("bronze", "b"), ("silver", "s"))]
    + ["SELECT dataset, source_file, ingestion_date, 'quarantine' FROM q"]
) + (
    ") SELECT dataset, source_file, ingestion_date, count(*) FILTER (WHERE layer = 'bronze') AS bronze_records,"
    " count(*) FILTER (WHERE layer = 'silver') AS silver_records,"
    " count(*) FILTER (WHERE layer = 'quarantine') AS quarantine_rows FROM file_rows GROUP BY ALL"
)

# Bronze -------------------------------------------------------------------

BRONZE_STUDIES = _with() + "x AS (SELECT 1) SELECT * FROM b_studies"
BRONZE_SITES = _with() + "x AS (SELECT 1) SELECT * FROM b_sites"
BRONZE_SUBJECTS = _with() + "x AS (SELECT 1) SELECT * FROM b_subjects"
BRONZE_VISITS = _with() + "x AS (SELECT 1) SELECT * FROM b_visits"
BRONZE_LAB_RESULTS = _with() + "x AS (SELECT 1) SELECT * FROM b_lab_results"
BRONZE_PROTOCOL_DEVIATIONS = _with() + "x AS (SELECT 1) SELECT * FROM b_protocol_deviations"
