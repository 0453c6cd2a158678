"""The six clinical-trial datasets: their columns, keys and typed columns.

A ``Dataset`` describes one raw feed. Bronze keeps every column as text;
Silver parses the ``date_columns``, normalises the ``status_columns`` and
keeps everything else as landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Dataset:
    name: str
    key: str
    columns: tuple[str, ...]
    date_columns: tuple[str, ...] = ()
    status_columns: tuple[str, ...] = ()
    boolean_columns: tuple[str, ...] = ()
    has_line_numbers: bool = True


STUDIES = Dataset(
    "studies",
    "study_id",
    ("study_id", "study_name", "therapeutic_area", "phase", "planned_enrolment", "start_date"),
    date_columns=("start_date",),
)
SITES = Dataset(
    "sites",
    "site_id",
    ("site_id", "study_id", "country", "region", "target_enrolment", "activation_date", "site_status"),
    date_columns=("activation_date",),
    status_columns=("site_status",),
)
SUBJECTS = Dataset(
    "subjects",
    "subject_id",
    ("subject_id", "site_id", "study_id", "consent_date", "subject_status", "age_band", "sex"),
    date_columns=("consent_date",),
    status_columns=("subject_status",),
)
VISITS = Dataset(
    "visits",
    "visit_id",
    (
        "visit_id", "subject_id", "site_id", "study_id", "visit_name", "scheduled_date",
        "actual_date", "completion_status", "source_system", "is_late_arriving",
    ),
    date_columns=("scheduled_date", "actual_date"),
    status_columns=("completion_status",),
    boolean_columns=("is_late_arriving",),
)
LAB_RESULTS = Dataset(
    "lab_results",
    "result_id",
    ("result_id", "subject_id", "study_id", "test_code", "collection_date", "lab_status"),
    date_columns=("collection_date",),
    status_columns=("lab_status",),
    has_line_numbers=False,
)
PROTOCOL_DEVIATIONS = Dataset(
    "protocol_deviations",
    "deviation_id",
    ("deviation_id", "site_id", "study_id", "category", "reported_date", "deviation_status"),
    date_columns=("reported_date",),
    status_columns=("deviation_status",),
    has_line_numbers=False,
)

DATASETS: tuple[Dataset, ...] = (STUDIES, SITES, SUBJECTS, VISITS, LAB_RESULTS, PROTOCOL_DEVIATIONS)
BY_NAME = {d.name: d for d in DATASETS}

# Datasets whose rows are checked by quality rules and can be quarantined.
VALIDATED = ("subjects", "visits", "lab_results", "protocol_deviations")

LINEAGE_COLUMNS = ("source_file", "source_line", "ingestion_date", "ingested_at_utc")


def bronze_columns(ds: Dataset) -> list[str]:
    """Bronze column order: data columns, then lineage."""
    lineage = ["source_file"] + (["source_line"] if ds.has_line_numbers else [])
    return list(ds.columns) + lineage + ["ingestion_date", "ingested_at_utc"]


def raw_schema(ds: Dataset) -> T.StructType:
    """Schema of a landed raw table: text columns plus the file lineage."""
    fields = [T.StructField(c, T.StringType(), True) for c in ds.columns]
    fields.append(T.StructField("source_file", T.StringType(), True))
    if ds.has_line_numbers:
        fields.append(T.StructField("source_line", T.LongType(), True))
    return T.StructType(fields)


def bronze_schema(ds: Dataset) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in ds.columns]
    fields.append(T.StructField("source_file", T.StringType(), True))
    if ds.has_line_numbers:
        fields.append(T.StructField("source_line", T.LongType(), True))
    fields.append(T.StructField("ingestion_date", T.StringType(), True))
    fields.append(T.StructField("ingested_at_utc", T.StringType(), True))
    return T.StructType(fields)


# Column list of the quarantine table: every column of the four validated
# datasets, all as text, after the dataset and rule names.
QUARANTINE_COLUMNS = (
    "dataset", "failure_rule", "study_id", "site_id", "subject_id", "visit_id", "result_id",
    "deviation_id", "consent_date", "subject_status", "age_band", "sex", "visit_name",
    "scheduled_date", "actual_date", "completion_status", "source_system", "is_late_arriving",
    "test_code", "collection_date", "lab_status", "category", "reported_date",
    "deviation_status", "source_file", "source_line", "ingestion_date", "ingested_at_utc",
)
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in QUARANTINE_COLUMNS])

# Declared types of the four Gold reports, used to read their CSV exports.
GOLD_SCHEMAS: dict[str, T.StructType] = {
    "gold_trial_enrolment": T.StructType([
        T.StructField("study_id", T.StringType()),
        T.StructField("study_name", T.StringType()),
        T.StructField("therapeutic_area", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("planned_enrolment", T.IntegerType()),
        T.StructField("enrolled_subjects", T.LongType()),
        T.StructField("active_subjects", T.LongType()),
        T.StructField("completed_subjects", T.LongType()),
        T.StructField("withdrawn_subjects", T.LongType()),
        T.StructField("screen_failed_subjects", T.LongType()),
        T.StructField("enrolment_progress_pct", T.DoubleType()),
    ]),
    "gold_visit_compliance": T.StructType([
        T.StructField("study_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("visit_name", T.StringType()),
        T.StructField("total_visits", T.LongType()),
        T.StructField("completed_visits", T.LongType()),
        T.StructField("missed_visits", T.LongType()),
        T.StructField("overdue_visits", T.LongType()),
        T.StructField("on_time_completed_visits", T.LongType()),
        T.StructField("completion_rate_pct", T.DoubleType()),
        T.StructField("noncompliance_rate_pct", T.DoubleType()),
    ]),
    "gold_site_operational_risk": T.StructType([
        T.StructField("study_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("target_enrolment", T.IntegerType()),
        T.StructField("enrolled_subjects", T.LongType()),
        T.StructField("enrolment_progress_pct", T.DoubleType()),
        T.StructField("total_visits", T.LongType()),
        T.StructField("overdue_visits", T.LongType()),
        T.StructField("missed_visits", T.LongType()),
        T.StructField("protocol_deviations", T.LongType()),
        T.StructField("overdue_visit_rate_pct", T.DoubleType()),
        T.StructField("screen_failure_rate_pct", T.DoubleType()),
        T.StructField("deviation_rate_pct", T.DoubleType()),
        T.StructField("operational_risk_score", T.DoubleType()),
    ]),
    "gold_data_quality_audit": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("bronze_records", T.LongType()),
        T.StructField("silver_records", T.LongType()),
        T.StructField("quarantine_rule_violations", T.LongType()),
    ]),
}
