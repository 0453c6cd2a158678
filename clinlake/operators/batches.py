"""Batch operators: building a correction batch and expanding visit schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.cleaning import format_date, parse_date
from clinlake.sources.sinks import CSV_OPTIONS

# Planned visits of a subject, in schedule order.
VISIT_PLAN = ("Screening", "Baseline", "Week 4", "Week 8", "Week 12")
VISIT_SPACING_DAYS = 28

CORRECTION_COLUMNS = (
    "visit_id", "subject_id", "site_id", "study_id", "visit_name", "scheduled_date",
    "actual_date", "completion_status", "source_system", "is_late_arriving",
)


def correction_batch(
    bronze_visits: DataFrame,
    n: int = 15,
    offset_days: int = 3,
    source: str = "EDC_v2",
) -> DataFrame:
    """A late correction batch built from completed visits of the first load.

    Takes the first ``n`` lines (in landing order) of the earliest batch whose
    status text is exactly ``completed``, sets ``actual_date`` to the
    scheduled date plus ``offset_days``, tags them with ``source`` and the
    late flag, and repeats the first line at the end. Only the first ``n``
    lines are ever gathered (a top-``n`` sort), not the whole table.
    """
    first_batch = bronze_visits.where(F.col("ingestion_date").isNotNull()).agg(
        F.min("ingestion_date").alias("_first_batch")
    )
    base = (
        bronze_visits.join(first_batch, bronze_visits["ingestion_date"] == first_batch["_first_batch"], "left_semi")
        .where(F.col("completion_status") == F.lit("completed"))
        .orderBy("source_file", "source_line")
        .limit(n)
    )
    positioned = base.withColumn(
        "position", F.row_number().over(Window.orderBy("source_file", "source_line")).cast("int")
    ).withColumn("_base_rows", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    repeat = positioned.where(F.col("position") == 1).withColumn("position", (F.col("_base_rows") + 1).cast("int"))
    rows = positioned.unionByName(repeat)
    shifted = format_date(F.date_add(parse_date("scheduled_date"), offset_days))
    return rows.select(
        "position",
        *[
            (shifted if c == "actual_date"
             else F.lit(source) if c == "source_system"
             else F.lit("True") if c == "is_late_arriving"
             else F.col(c)).alias(c)
            for c in CORRECTION_COLUMNS
        ],
    )


def write_correction_batch(batch: DataFrame, landing_root: str, batch_date: str) -> str:
    """Write the batch as one headed CSV file under ``visits/ingestion_date=<batch_date>/``.

    The batch holds at most ``n + 1`` rows, so a single output file is cheap.
    Returns the folder written.
    """
    folder = f"{landing_root.rstrip('/')}/visits/ingestion_date={batch_date}"
    (
        batch.orderBy("position").drop("position").coalesce(1)
        .write.mode("errorifexists").options(**CSV_OPTIONS)
        .csv(folder)
    )
    return folder


def planned_visit_count(withdrawn_visits: int = 2, plan_length: int = len(VISIT_PLAN)) -> Column:
    """How many visits of the plan a subject gets, from its status."""
    if not 1 <= withdrawn_visits <= plan_length:
        raise ValueError("withdrawn_visits must be between 1 and the plan length")
    return (
        F.when(F.col("subject_status") == "screen_failed", F.lit(1))
        .when(F.col("subject_status") == "withdrawn", F.lit(withdrawn_visits))
        .otherwise(F.lit(plan_length))
    )


def visit_schedule(subjects: DataFrame, withdrawn_visits: int = 2, plan: tuple[str, ...] = VISIT_PLAN) -> DataFrame:
    """One row per planned visit of each subject, ``28 × position`` days from consent.

    Screen-failed subjects get the first visit only, withdrawn subjects the
    first ``withdrawn_visits``, everyone else the whole plan.
    """
    k = planned_visit_count(withdrawn_visits, len(plan))
    plan_col = F.array(*[F.lit(v) for v in plan])
    expanded = subjects.select(
        "subject_id", "site_id", "study_id", "consent_date",
        F.posexplode(F.slice(plan_col, 1, k)).alias("visit_position", "visit_name"),
    )
    return expanded.select(
        "subject_id",
        F.col("visit_position").cast("int").alias("visit_position"),
        "site_id", "study_id", "visit_name",
        F.date_add(F.col("consent_date"), F.col("visit_position") * VISIT_SPACING_DAYS).alias("scheduled_date"),
    )
