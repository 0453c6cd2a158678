"""Small hand-written raw tables for the validation and report tests.

Every id, name and date below is made up for the tests. Each table lists
its rows in the landed shape: data columns as text, then source_file and,
where the dataset has them, source_line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans.bronze import bronze
from clinlake.schemas import BY_NAME, raw_schema

RUN_TS = "2026-10-01T00:00:00.000000Z"

B1 = "visits/ingestion_date=2026-07-01/visits_000.csv"
B2 = "visits/ingestion_date=2026-07-08/visits_incremental_000.csv"
B3 = "visits/ingestion_date=2026-07-15/visits_incremental_000.csv"

STUDIES = [
    ("ST-1", "Alpha", "Oncology", "Phase II", "10", "2025-01-01", "studies/ingestion_date=2026-07-01/s.csv", 1),
    ("ST-2", "Beta", "Cardio", "phase iii ", "tbd", "03/15/2025", "studies/ingestion_date=2026-07-01/s.csv", 2),
    ("ST-1", "Alpha renamed", "Oncology", "Phase II", "20", "2025-01-01", "studies/ingestion_date=2026-08-01/s.csv", 1),
    ("ST-3", "Alpha", "Oncology", "Phase I", "1e1", "2025-02-30", "studies/legacy.csv", 1),
]

SITES = [
    ("S1", "ST-1", "DE", "EU", "4", "2025-01-10", " Active ", "sites/ingestion_date=2026-07-01/s.csv", 1),
    ("S2", "ST-1", "FR", None, "12.5", "bad", "PENDING_ACTIVATION", "sites/ingestion_date=2026-07-01/s.csv", 2),
    ("S1", "ST-1", "AT", "EU", "4", "2025-01-10", "active", "sites/ingestion_date=2026-08-01/s.csv", 1),
    ("S3", None, "US", "NA", "0", "2025-01-10", "active", "sites/ingestion_date=2026-07-01/s.csv", 3),
]

_SUBJ = "subjects/ingestion_date=2026-07-01/subjects_000.csv"
SUBJECTS = [
    ("P-A", "S1", "ST-1", "2025-01-15", " Active ", "18-30", "F", _SUBJ, 1),
    ("P-B", None, "ST-1", "2025-01-16", "active", "18-30", "M", _SUBJ, 2),
    ("P-C", "TBD", "ST-1", "2025-01-17", "active", "18-30", "M", _SUBJ, 3),
    ("P-D", " S1", "ST-1", "2025-01-18", "active", "18-30", "M", _SUBJ, 4),
    ("P-E", "S1", "ST-1", "2025-01-19", "completed", "31-50", "F", _SUBJ, 5),
    ("P-E", "S1", "ST-1", "2025-01-19", "completed", "31-50", "F", "subjects/manual_fix.csv", 1),
    (None, "S1", "ST-1", "2025-01-20", "withdrawn", "31-50", "F", _SUBJ, 6),
    (None, "S2", "ST-1", "2025-01-21", "screen_failed", "31-50", "F", _SUBJ, 7),
    ("P-F", "s1", "ST-1", "2025-01-22", "active", "31-50", "F", _SUBJ, 8),
    ("P-G", "S2", "ST-1", "2025-02-01", "SCREEN_FAILED", "51+", "M", _SUBJ, 9),
    ("P-H", "S1", "ST-1", None, "screen failed", "51+", "M", _SUBJ, 10),
    ("P-I", "S3", None, "2025-03-01", "completed", "51+", "M", _SUBJ, 11),
]


def _v(vid, subj, site, name, sched, actual, status, src=None, late=None, file=B1, line=1, study="ST-1"):
    return (vid, subj, site, study, name, sched, actual, status, src, late, file, line)


VISITS = [
    _v("V1", "P-A", "S1", "Screening", "2025-02-01", "2025-02-02", "missed", line=1),
    _v("V1", "P-A", "S1", "Screening", "2025-02-01", "2025-02-04", "completed", "EDC_v2", "True", B2, 1),
    _v("V2", "P-A", "S1", "Baseline", "2025-03-01", "2025-03-01", "completed", line=2),
    _v("V2", "P-A", "S1", "Baseline", "2025-03-01", "2025-02-24", "completed", "EDC_v2", "TRUE", B2, 2),
    _v("V3", "P-A", "S1", "Week 4", "2025-04-01", None, "overdue", line=3),
    _v("V3", "P-A", "S1", "Week 4", "2025-04-01", "2025-04-03", "completed", "EDC_v2", "true", B3, 1),
    _v("V3", "P-A", "S1", "Week 4", "2025-04-01", "2025-04-04", "completed", "EDC_v2", "true", B2, 3),
    _v("V4", "P-E", "S1", "Screening", "2025-02-01", "2025-02-01", "completed", line=4),
    _v("V5", "P-B", None, "Screening", "2025-02-01", "2025-02-01", "completed", line=5),
    _v("V6", "P-A", "S1", "Week 8", "2025-05-04", "2025-05-01", " Completed ", line=6),
    _v("V7", "P-A", "S1", "Week 12", "2025-06-01", None, "COMPLETED", line=7),
    _v("V8", "P-A", "S1", "week 4", "2025-06-01", "2025-06-04", "completed", "EDC_v2", " true", B2, 4),
    _v("V8", "P-A", "S1", "week 4", "2025-06-01", "2025-06-05", "completed", line=8),
    _v("V9", "P-G", "S2", None, "not a date", "2025-06-05", "missed", line=9),
    _v("V10", "P-I", "S3", "Screening", "2025-03-01", "2025-03-01", "overdue", line=10, study=None),
]

_LAB = "lab_results/ingestion_date=2026-07-01/lab_results_000.csv"
LAB_RESULTS = [
    ("L1", "P-A", "ST-1", "ALT", "2025-02-01", "complete", _LAB),
    ("L1", "P-A", "ST-1", "ALT", "2025-02-01", "complete", _LAB),
    ("L2", "P-A", "ST-1", "alt", "2025-02-01", " Complete", _LAB),
    ("L3", None, "ST-1", "ALT", "2025-02-01", "pending", _LAB),
    ("L4", "P-A", "ST-1", "ALT", "2025-02-01", "compete", _LAB),
    ("L5", "P-A", "ST-1", "ALT", "2025-02-01", None, _LAB),
    ("L6", "P-C", "ST-1", "GLUCOSE", "2025-02-01", "unknown", _LAB),
    ("L7", "P-G", "ST-1", "Hemoglobin", "bad", "MISSING", _LAB),
]

_DEV = "protocol_deviations/ingestion_date=2026-07-01/protocol_deviations_000.csv"
PROTOCOL_DEVIATIONS = [
    ("D1", "S2", "ST-1", "missed_visit", "2025-02-01", " Open", _DEV),
    ("D1", "S2", "ST-1", "missed_visit", "2025-02-01", " Open", _DEV),
    ("D2", None, "ST-1", "other", "2025-02-01", "closed", _DEV),
    ("D3", "S9", "ST-1", "Out of window", "2025-02-01", "closed", _DEV),
    ("D4", "S1", "ST-1", "out_of_window", "2025-02-01", "UNDER_REVIEW", _DEV),
    ("D5", "S3", None, "procedure_error", "2025-02-01", "open", _DEV),
]

TABLES = {
    "studies": STUDIES,
    "sites": SITES,
    "subjects": SUBJECTS,
    "visits": VISITS,
    "lab_results": LAB_RESULTS,
    "protocol_deviations": PROTOCOL_DEVIATIONS,
}


def raw_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, raw_schema(BY_NAME[name])) for name, rows in TABLES.items()}


def bronze_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: bronze(df, name, RUN_TS) for name, df in raw_frames(spark).items()}


def write_raw_tables(spark: SparkSession, folder: str) -> str:
    """Write the hand-written tables as ``<folder>/<dataset>.parquet``."""
    for name, df in raw_frames(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
