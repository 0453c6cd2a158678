"""Gold: the four report tables built from Silver and the quarantine.

Every report aggregates before it joins: per-site and per-study totals are
reduced to one row per key (partial aggregation map-side) and only then
left-joined to the sites or studies, so no join multiplies raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.cleaning import safe_int
from clinlake.functions.metrics import pct, ratio_pct, risk_score, zero_if_null

ON_TIME_WINDOW_DAYS = 3
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)

AUDIT_ORDER = ("lab_results", "protocol_deviations", "sites", "studies", "subjects", "visits")


def _status_is(column: str, value: str):
    return F.col(column) == F.lit(value)


def trial_enrolment(studies: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per study: planned and enrolled subjects, subjects per status, progress %."""
    counts = subjects.where(F.col("study_id").isNotNull()).groupBy("study_id").agg(
        F.count("subject_id").alias("enrolled_subjects"),
        F.count_if(_status_is("subject_status", "active")).alias("active_subjects"),
        F.count_if(_status_is("subject_status", "completed")).alias("completed_subjects"),
        F.count_if(_status_is("subject_status", "withdrawn")).alias("withdrawn_subjects"),
        F.count_if(_status_is("subject_status", "screen_failed")).alias("screen_failed_subjects"),
    )
    count_cols = [
        "enrolled_subjects", "active_subjects", "completed_subjects",
        "withdrawn_subjects", "screen_failed_subjects",
    ]
    joined = studies.select(
        "study_id", "study_name", "therapeutic_area", "phase",
        safe_int("planned_enrolment").alias("planned_enrolment"),
    ).join(counts, "study_id", "left")
    return joined.select(
        "study_id", "study_name", "therapeutic_area", "phase", "planned_enrolment",
        *[zero_if_null(c).cast("bigint").alias(c) for c in count_cols],
        pct(zero_if_null("enrolled_subjects"), "planned_enrolment").alias("enrolment_progress_pct"),
    )


def visit_compliance(visits: DataFrame, on_time_window_days: int = ON_TIME_WINDOW_DAYS) -> DataFrame:
    """Per (study, site, visit name): visit counts, on-time completions and rates."""
    completed = _status_is("completion_status", "completed")
    on_time = completed & (F.col("actual_date") <= F.date_add(F.col("scheduled_date"), on_time_window_days))
    agg = visits.groupBy("study_id", "site_id", "visit_name").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_if(completed).alias("completed_visits"),
        F.count_if(_status_is("completion_status", "missed")).alias("missed_visits"),
        F.count_if(_status_is("completion_status", "overdue")).alias("overdue_visits"),
        F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time_completed_visits"),
    )
    return agg.select(
        "*",
        pct("completed_visits", "total_visits").alias("completion_rate_pct"),
        pct(F.col("missed_visits") + F.col("overdue_visits"), "total_visits").alias("noncompliance_rate_pct"),
    )


def site_subject_totals(subjects: DataFrame) -> DataFrame:
    return subjects.groupBy("study_id", "site_id").agg(
        F.count(F.lit(1)).alias("enrolled_subjects"),
        F.count_if(_status_is("subject_status", "screen_failed")).alias("screen_failed_subjects"),
        F.count_if(_status_is("subject_status", "withdrawn")).alias("withdrawn_subjects"),
    )


def site_visit_totals(visits: DataFrame) -> DataFrame:
    return visits.groupBy("study_id", "site_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_if(_status_is("completion_status", "overdue")).alias("overdue_visits"),
        F.count_if(_status_is("completion_status", "missed")).alias("missed_visits"),
    )


def site_deviation_totals(deviations: DataFrame) -> DataFrame:
    return deviations.groupBy("study_id", "site_id").agg(F.count(F.lit(1)).alias("protocol_deviations"))


def site_counts(sites: DataFrame, subjects: DataFrame, visits: DataFrame, deviations: DataFrame) -> DataFrame:
    """Per site: its subjects, visits and deviations, which all rates are made of.

    Joined on (study_id, site_id) by plain equality, so a site whose study id
    is null or foreign matches no totals and gets zeros.
    """
    key = ["study_id", "site_id"]
    s = site_subject_totals(subjects).select(*key, "enrolled_subjects", "screen_failed_subjects")
    v = site_visit_totals(visits)
    d = site_deviation_totals(deviations)
    base = sites.select(*key, "country", "region", safe_int("target_enrolment").alias("target_enrolment"))
    joined = base.join(s, key, "left").join(v, key, "left").join(d, key, "left")
    counts = {c: zero_if_null(c).cast("bigint") for c in (
        "enrolled_subjects", "screen_failed_subjects", "total_visits", "overdue_visits",
        "missed_visits", "protocol_deviations",
    )}
    return joined.withColumns(counts)


def site_operational_risk(
    sites: DataFrame,
    subjects: DataFrame,
    visits: DataFrame,
    deviations: DataFrame,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Per site: enrolment progress, visit and deviation rates, weighted risk score."""
    return rate_sites(site_counts(sites, subjects, visits, deviations), weights)


def rate_sites(counts: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """The site risk report from its counts (see :func:`site_counts`)."""
    overdue_rate = ratio_pct("overdue_visits", "total_visits")
    screen_rate = ratio_pct("screen_failed_subjects", "enrolled_subjects")
    deviation_rate = ratio_pct("protocol_deviations", "total_visits")
    return counts.select(
        "study_id", "site_id", "country", "region", "target_enrolment", "enrolled_subjects",
        pct("enrolled_subjects", "target_enrolment").alias("enrolment_progress_pct"),
        "total_visits", "overdue_visits", "missed_visits", "protocol_deviations",
        pct("overdue_visits", "total_visits").alias("overdue_visit_rate_pct"),
        pct("screen_failed_subjects", "enrolled_subjects").alias("screen_failure_rate_pct"),
        pct("protocol_deviations", "total_visits").alias("deviation_rate_pct"),
        risk_score(overdue_rate, screen_rate, deviation_rate, weights).alias("operational_risk_score"),
    )


# The rates of the site risk score: what is counted, out of what.
SITE_RATES = {
    "overdue_rate": ("overdue_visits", "total_visits"),
    "screen_failure_rate": ("screen_failed_subjects", "enrolled_subjects"),
    "deviation_rate": ("protocol_deviations", "total_visits"),
}


def adjusted_site_risk(counts: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Site risk with every rate drawn towards the study's mean, the more so the fewer records a site has.

    A site of median size counts half, the study's mean the other half; a site
    without records has the mean. So one overdue visit of two no longer puts a
    small site on top. Rates are percentages, unrounded.
    """
    with_any = lambda c, n: F.when(F.col(n) > 0, F.col(c))
    means = counts.groupBy(F.col("study_id").alias("_study")).agg(*[
        F.try_divide(F.sum(with_any(x, n)), F.sum(with_any(n, n))).alias(f"_mean_{rate}") for rate, (x, n) in SITE_RATES.items()
    ])
    medians = counts.agg(*[F.median(with_any(n, n)).alias(f"_median_{rate}") for rate, (_, n) in SITE_RATES.items()])
    # The medians are one row, met by a constant key.
    joined = counts.join(means, F.col("study_id") == F.col("_study"), "left").withColumn("_all", F.lit(1))
    joined = joined.join(medians.withColumn("_all", F.lit(1)), "_all")
    rates = {}
    for rate, (x, n) in SITE_RATES.items():
        mean, median = F.coalesce(f"_mean_{rate}", F.lit(0.0)), F.col(f"_median_{rate}")
        own = (F.col(x) + median * mean) / (F.col(n) + median)
        rates[rate] = F.lit(100.0) * F.when(F.col(n) > 0, own).otherwise(mean)
    score = sum((F.lit(w) * F.col(rate) for w, rate in zip(weights[1:], list(rates)[1:])), F.lit(weights[0]) * F.col("overdue_rate"))
    scored = joined.withColumns(rates).withColumn("adjusted_score", score)
    unadjusted = risk_score(*[ratio_pct(x, n) for x, n in SITE_RATES.values()], weights)
    return scored.select("study_id", "site_id", *rates, "adjusted_score", unadjusted.alias("unadjusted_score"))


def _table_counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = df.groupBy().agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("dataset"), column)
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_audit(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    silver: dict[str, DataFrame],
    quarantine: DataFrame,
) -> DataFrame:
    """Six rows, one per dataset: Bronze rows, Silver rows and rule violations."""
    names = spark.createDataFrame([(n,) for n in AUDIT_ORDER], "dataset string")
    b = _table_counts(bronze, "bronze_records")
    s = _table_counts(silver, "silver_records")
    q = violation_counts(quarantine)
    joined = names.join(b, "dataset", "left").join(s, "dataset", "left").join(q, "dataset", "left")
    return joined.select(
        "dataset",
        *[zero_if_null(c).cast("bigint").alias(c) for c in (
            "bronze_records", "silver_records", "quarantine_rule_violations",
        )],
    )


def report_order(name: str, df: DataFrame) -> DataFrame:
    """Sort a Gold report into its published order."""
    if name == "gold_trial_enrolment":
        return df.orderBy(F.col("study_id").asc_nulls_last())
    if name == "gold_visit_compliance":
        return df.orderBy(
            F.col("study_id").asc_nulls_last(), F.col("site_id").asc_nulls_last(),
            F.col("visit_name").asc_nulls_last(),
        )
    if name == "gold_site_operational_risk":
        return df.orderBy(F.col("operational_risk_score").desc_nulls_last(), F.col("site_id").asc_nulls_last())
    if name == "gold_data_quality_audit":
        return df.orderBy("dataset")
    raise KeyError(name)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("dataset", "failure_rule").agg(F.count(F.lit(1)).alias("records"))


def violation_counts(quarantine: DataFrame) -> DataFrame:
    """Rule violations per dataset that has any, named as in the audit."""
    return quarantine.groupBy("dataset").agg(F.count(F.lit(1)).alias("quarantine_rule_violations"))
