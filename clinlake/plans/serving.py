"""Dashboard queries over the Gold reports.

A selection is a study name or ``All studies``. It resolves to study ids
through the enrolment report (several ids may share a name; an unknown name
selects none), and the other reports are cut to those ids by a semi-join.
KPIs are unrounded ratios of sums, 0 when there is nothing to divide by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.metrics import pct_half_even, ratio_pct
from clinlake.operators.ranking import rank_rows

ALL_STUDIES = "All studies"


def selected_study_ids(enrolment: DataFrame, study_name: str = ALL_STUDIES) -> DataFrame:
    ids = enrolment.where(F.col("study_id").isNotNull())
    if study_name != ALL_STUDIES:
        ids = ids.where(F.col("study_name") == F.lit(study_name))
    return ids.select("study_id").distinct()


def scoped(report: DataFrame, enrolment: DataFrame, study_name: str = ALL_STUDIES) -> DataFrame:
    """Rows of ``report`` whose study id is selected."""
    return report.join(selected_study_ids(enrolment, study_name), "study_id", "left_semi")


def _ratio_or_zero(n, d):
    return F.coalesce(ratio_pct(n, d), F.lit(0.0))


def _zero_count(column: str):
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def study_names(enrolment: DataFrame, work_path: str) -> DataFrame:
    names = enrolment.where(F.col("study_name").isNotNull()).select("study_name").distinct()
    return rank_rows(names, [F.col("study_name")], "position", work_path)


def study_overview(enrolment: DataFrame, study_name: str = ALL_STUDIES) -> DataFrame:
    return scoped(enrolment, enrolment, study_name).select(
        "study_id", "study_name", "phase", "therapeutic_area", "planned_enrolment",
        "enrolled_subjects", "active_subjects", "completed_subjects", "withdrawn_subjects",
        "screen_failed_subjects", "enrolment_progress_pct",
    )


def enrolment_kpis(enrolment: DataFrame, study_name: str = ALL_STUDIES) -> DataFrame:
    rows = scoped(enrolment, enrolment, study_name)
    agg = rows.agg(
        F.coalesce(F.sum("planned_enrolment"), F.lit(0)).cast("bigint").alias("total_planned"),
        F.coalesce(F.sum("enrolled_subjects"), F.lit(0)).cast("bigint").alias("total_enrolled"),
    )
    return agg.select("*", _ratio_or_zero("total_enrolled", "total_planned").alias("overall_enrolment_pct"))


def visit_kpis(compliance: DataFrame, enrolment: DataFrame, study_name: str = ALL_STUDIES) -> DataFrame:
    rows = scoped(compliance, enrolment, study_name)
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("total_visits", "completed_visits", "overdue_visits", "missed_visits")
    ]
    return rows.agg(*sums).select(
        "*", _ratio_or_zero("completed_visits", "total_visits").alias("overall_completion_pct")
    )


def total_violations(violations: DataFrame) -> DataFrame:
    """The sum over all datasets; takes the audit or only the counts of violations."""
    return violations.agg(
        F.coalesce(F.sum("quarantine_rule_violations"), F.lit(0)).cast("bigint").alias("total_violations")
    )


def top_risk_score(risk: DataFrame, enrolment: DataFrame, study_name: str = ALL_STUDIES) -> DataFrame:
    rows = scoped(risk, enrolment, study_name)
    return rows.agg(F.coalesce(F.max("operational_risk_score"), F.lit(0.0)).alias("top_risk_score"))


def risk_order() -> list:
    """Highest score first, ties by site id."""
    return [F.col("operational_risk_score").desc_nulls_last(), F.col("site_id").asc_nulls_last()]


def site_risk_ranking(
    risk: DataFrame, enrolment: DataFrame, work_path: str, study_name: str = ALL_STUDIES
) -> DataFrame:
    rows = scoped(risk, enrolment, study_name).select(
        "site_id", "country", "region", "enrolled_subjects", "enrolment_progress_pct",
        "overdue_visits", "missed_visits", "protocol_deviations", "operational_risk_score",
    )
    ranked = rank_rows(rows, risk_order(), "rank", work_path)
    return ranked.select("rank", *rows.columns)


def top_risk_sites(risk: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-risk sites, ties at the cut decided by site id."""
    top = risk.orderBy(*risk_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*risk_order())).cast("int").alias("rank"),
        "site_id", "country", "operational_risk_score", "overdue_visit_rate_pct", "protocol_deviations",
    )


def compliance_by_visit_type(
    compliance: DataFrame, enrolment: DataFrame, work_path: str, study_name: str = ALL_STUDIES
) -> DataFrame:
    rows = scoped(compliance, enrolment, study_name).where(F.col("visit_name").isNotNull())
    agg = rows.groupBy("visit_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_visits", "completed_visits", "missed_visits", "overdue_visits")]
    )
    rated = agg.select(
        "*",
        ratio_pct("completed_visits", "total_visits").alias("completion_rate_pct"),
        ratio_pct(F.col("missed_visits") + F.col("overdue_visits"), "total_visits").alias("noncompliance_rate_pct"),
    )
    order = [F.col("noncompliance_rate_pct").desc_nulls_last(), F.col("visit_name").asc()]
    return rank_rows(rated, order, "rank", work_path)


def retention_report(audit: DataFrame) -> DataFrame:
    return audit.select(
        "dataset", "bronze_records", "silver_records",
        (F.col("bronze_records") - F.col("silver_records")).alias("records_removed"),
        "quarantine_rule_violations",
        pct_half_even("silver_records", "bronze_records").alias("silver_retention_pct"),
    )


def study_kpis(enrolment: DataFrame, compliance: DataFrame, risk: DataFrame, violations: DataFrame) -> DataFrame:
    """Headline figures for every selection at once, in one pass per report.

    Each report row is tagged with the selections it belongs to (its study's
    name and ``All studies``) and aggregated per selection, instead of running
    the single-selection queries once per study name.
    """
    names = enrolment.where(F.col("study_id").isNotNull()).select("study_id", "study_name")
    tags = names.select(
        "study_id",
        F.explode(
            F.filter(F.array(F.lit(ALL_STUDIES), F.col("study_name")), lambda x: x.isNotNull())
        ).alias("selection"),
    ).distinct()
    everything = enrolment.sparkSession.createDataFrame([(ALL_STUDIES,)], "selection string")
    selections = tags.select("selection").unionByName(everything).distinct()

    e = enrolment.join(tags, "study_id").groupBy("selection").agg(
        F.sum("planned_enrolment").alias("total_planned"),
        F.sum("enrolled_subjects").alias("total_enrolled"),
    )
    v = compliance.join(tags, "study_id").groupBy("selection").agg(
        *[F.sum(c).alias(c) for c in ("total_visits", "completed_visits", "overdue_visits", "missed_visits")]
    )
    r = risk.join(tags, "study_id").groupBy("selection").agg(F.max("operational_risk_score").alias("top_risk_score"))
    t = total_violations(violations).withColumn("_one", F.lit(1))
    joined = (
        selections.join(e, "selection", "left").join(v, "selection", "left").join(r, "selection", "left")
        .withColumn("_one", F.lit(1)).join(t, "_one", "left").drop("_one")
    )
    z = _zero_count
    return joined.select(
        "selection",
        z("total_planned").alias("total_planned"),
        z("total_enrolled").alias("total_enrolled"),
        _ratio_or_zero(z("total_enrolled"), z("total_planned")).alias("overall_enrolment_pct"),
        z("total_visits").alias("total_visits"),
        z("completed_visits").alias("completed_visits"),
        z("overdue_visits").alias("overdue_visits"),
        z("missed_visits").alias("missed_visits"),
        _ratio_or_zero(z("completed_visits"), z("total_visits")).alias("overall_completion_pct"),
        z("total_violations").alias("total_violations"),
        F.coalesce(F.col("top_risk_score"), F.lit(0.0)).alias("top_risk_score"),
    )
