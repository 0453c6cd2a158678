"""Operational monitoring of the feeds and of data quality over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.schemas import DATASETS

DEFAULT_AS_OF = _dt.date(2026, 10, 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_freshness(bronze: dict[str, DataFrame], as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per dataset: batches landed, the latest batch, its rows and its age in days.

    Each table is first reduced to one row per batch date, so the final
    figures come from a handful of rows per dataset.
    """
    parts = []
    for ds in DATASETS:
        per_batch = bronze[ds.name].groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
        dated = F.col("ingestion_date").isNotNull()
        summary = per_batch.agg(
            F.count_if(dated).cast("bigint").alias("batches"),
            F.max("ingestion_date").alias("latest_batch"),
            F.max_by(F.when(dated, F.col("rows")), F.col("ingestion_date")).alias("latest_batch_rows"),
            F.coalesce(F.sum(F.when(~dated, F.col("rows"))), F.lit(0)).cast("bigint").alias("undated_rows"),
        )
        latest = F.when(
            F.col("latest_batch").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("latest_batch").try_cast("date")
        )
        parts.append(
            summary.select(
                F.lit(ds.name).alias("dataset"),
                "batches",
                "latest_batch",
                F.coalesce(F.col("latest_batch_rows"), F.lit(0)).cast("bigint").alias("latest_batch_rows"),
                "undated_rows",
                F.datediff(F.lit(as_of), latest).cast("int").alias("days_since_latest"),
            )
        )
    return _union(parts)


def duplicate_key_count(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw dataset: rows, distinct values of its key and the surplus rows."""
    parts = []
    for ds in DATASETS:
        per_key = raw[ds.name].groupBy(ds.key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
            ).select(
                F.lit(ds.name).alias("dataset"), "rows", "distinct_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"),
            )
        )
    return _union(parts)


def late_arrival_report(visit_versions: DataFrame) -> DataFrame:
    """Per visit batch: lines, late-flagged, invalid, superseded and winning lines.

    A valid line that does not win its visit id is a superseded version.
    """
    return visit_versions.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_late_arriving")).alias("late_flagged"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if(F.col("is_valid") & ~F.col("is_winner")).alias("superseded_rows"),
        F.count_if(F.col("is_winner")).alias("winning_rows"),
    )


def deviation_category_summary(deviations: DataFrame) -> DataFrame:
    return deviations.groupBy("study_id", "category", "deviation_status").agg(
        F.count(F.lit(1)).alias("deviations"),
        F.count_distinct("site_id").cast("bigint").alias("sites"),
    )


def monthly_enrolment_trend(subjects: DataFrame) -> DataFrame:
    """Valid subjects consented per study and month, with the running total.

    The running total is a window over the monthly counts (one row per study
    and month), never over the subject rows.
    """
    monthly = (
        subjects.where(F.col("consent_date").isNotNull())
        .groupBy("study_id", F.date_format("consent_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_subjects"))
    )
    running = Window.partitionBy("study_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_subjects", F.sum("new_subjects").over(running).cast("bigint"))


def visit_delay_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of visit delay per visit name.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its rows before the shuffle; its rank error is about
    ``1 / accuracy`` of the group size, and every returned value is a delay
    that occurs in the group.
    """
    done = visits.where(
        (F.col("completion_status") == "completed")
        & F.col("actual_date").isNotNull()
        & F.col("scheduled_date").isNotNull()
    ).withColumn("delay", F.datediff("actual_date", "scheduled_date"))
    agg = done.groupBy("visit_name").agg(
        F.count(F.lit(1)).alias("completed_visits"),
        F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "visit_name", "completed_visits",
        F.col("q")[0].cast("int").alias("delay_p50"),
        F.col("q")[1].cast("int").alias("delay_p90"),
    )


def audit_history_rows(audit: DataFrame, run_id: str, run_ts: str) -> DataFrame:
    """The audit of one run, tagged for appending to the history table."""
    return audit.select(F.lit(run_id).alias("run_id"), F.lit(run_ts).alias("run_at_utc"), *audit.columns)


def append_audit_history(spark: SparkSession, audit: DataFrame, history_path: str, run_id: str, run_ts: str) -> DataFrame:
    """Append one run's audit to the history table and return the whole history.

    The table is partitioned by ``run_id`` and only ever appended to, so
    earlier runs are kept and a reader can compare quality across runs.
    """
    audit_history_rows(audit, run_id, run_ts).write.mode("append").partitionBy("run_id").parquet(history_path)
    return spark.read.parquet(history_path)



def lab_status_summary(lab_results: DataFrame) -> DataFrame:
    """Valid lab results per study, test code and normalised status.

    ``results`` counts rows (repeated lines each time); ``subjects`` counts
    distinct non-null subjects. Test codes are taken as stored, so ``alt``
    and ``ALT`` are separate rows: the breakdown shows such variants.
    """
    return lab_results.groupBy("study_id", "test_code", "lab_status").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("subject_id").cast("bigint").alias("subjects"),
    )


def site_activation_lag(sites: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per site: activation date, first consent, days between them and consents.

    Consents are the valid subjects with a consent date, grouped by site id
    (one row per site before the join, so the hub site costs one row per
    task). Sites that never enrolled keep null dates and 0 consents; a first
    consent before activation gives a negative lag.
    """
    consents = (
        subjects.where(F.col("consent_date").isNotNull() & F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(
            F.min("consent_date").alias("first_consent_date"),
            F.count(F.lit(1)).alias("consented_subjects"),
        )
    )
    joined = sites.select("study_id", "site_id", "site_status", "activation_date").join(consents, "site_id", "left")
    return joined.select(
        "study_id", "site_id", "site_status", "activation_date", "first_consent_date",
        F.datediff("first_consent_date", "activation_date").cast("int").alias("days_to_first_consent"),
        F.coalesce(F.col("consented_subjects"), F.lit(0)).cast("bigint").alias("consented_subjects"),
    )
