"""Reports for following up on records: what is missing, late, left out or lost, and where it came from.

Every report first counts the large tables per key (combined map-side) and
only then joins, so a hub site costs one row per task and no join multiplies
visit or lab rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.metrics import zero_if_null
from clinlake.operators.batches import VISIT_PLAN, planned_visit_count, visit_schedule
from clinlake.operators.rules import FAILED

# Subject columns that two lines of one subject id may disagree on.
SUBJECT_DETAILS = ("age_band", "consent_date", "sex", "site_id", "study_id", "subject_status")


def report_lineage(sites: DataFrame, subjects: DataFrame, visits: DataFrame, deviations: DataFrame) -> DataFrame:
    """Per site of the risk report: the landed files behind its figures, with their record counts.

    Records count for a site when both their site and their study are the
    site's, as in the report itself.
    """
    parts = [sites.select("site_id", F.lit("sites").alias("dataset"), "source_file", "ingestion_date",
                          F.lit(1).cast("bigint").alias("records"))]
    reported = sites.select("site_id", "study_id")
    for name, records in {"subjects": subjects, "visits": visits, "protocol_deviations": deviations}.items():
        per_file = records.groupBy("site_id", "study_id", "source_file", "ingestion_date").agg(F.count(F.lit(1)).alias("records"))
        parts.append(
            per_file.join(reported, ["site_id", "study_id"], "left_semi")
            .select("site_id", F.lit(name).alias("dataset"), "source_file", "ingestion_date", "records")
        )
    return reduce(DataFrame.unionByName, parts)


def unreported_records(sites: DataFrame, subjects: DataFrame, visits: DataFrame, deviations: DataFrame) -> DataFrame:
    """Per dataset and site: valid records, and those the risk report leaves out for their study.

    The report counts a record only if its study is the site's own study.
    """
    own_study = sites.select("site_id", F.col("study_id").alias("_site_study"))
    rows = F.col("_rows")
    in_report = F.coalesce(F.col("study_id") == F.col("_site_study"), F.lit(False))

    def total(condition) -> Column:
        return F.sum(F.when(condition, rows).otherwise(0))

    parts = []
    for name, records in {"subjects": subjects, "visits": visits, "protocol_deviations": deviations}.items():
        per_study = records.groupBy("site_id", "study_id").agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            per_study.join(own_study, "site_id", "left").groupBy("site_id").agg(
                F.sum(rows).alias("silver_records"),
                total(in_report).alias("reported_records"),
                total(F.col("study_id").isNull()).alias("null_study_records"),
                total(F.col("study_id").isNotNull() & ~in_report).alias("other_study_records"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def visit_followup_list(subjects: DataFrame, visits: DataFrame) -> DataFrame:
    """Valid subjects with overdue or missed visits, for their sites to follow up.

    ``first_overdue_date`` is the earliest scheduled date among the overdue
    visits, ``last_completed_date`` the latest date of a completed one.
    """
    status = F.col("completion_status")
    per_subject = visits.groupBy("subject_id").agg(
        F.count_if(status == "overdue").alias("overdue_visits"),
        F.count_if(status == "missed").alias("missed_visits"),
        F.min(F.when(status == "overdue", F.col("scheduled_date"))).alias("first_overdue_date"),
        F.max(F.when(status == "completed", F.col("actual_date"))).alias("last_completed_date"),
    ).where("overdue_visits + missed_visits > 0")
    return subjects.select("subject_id", "site_id", "study_id", "subject_status").join(per_subject, "subject_id")


def subject_visit_completeness(
    subjects: DataFrame, visits: DataFrame, withdrawn_visits: int = 2, plan: tuple[str, ...] = VISIT_PLAN
) -> DataFrame:
    """Per valid subject: planned visits against recorded ones, and the names of those missing.

    Recorded visits are counted per planned name, so a subject's share of the
    result has a fixed size however many visits it has. Names are compared
    exactly.
    """
    recorded = visits.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("recorded_visits"),
        F.array(*[F.count_if(F.col("visit_name") == name) for name in plan]).alias("_per_name"),
    )
    none = F.array(*[F.lit(0).cast("bigint") for _ in plan])
    planned = planned_visit_count(withdrawn_visits, len(plan))
    per_name = F.slice(F.coalesce("_per_name", none), 1, planned)
    names = F.slice(F.array(*[F.lit(name) for name in plan]), 1, planned)
    missing = F.filter(names, lambda _, i: F.get("_planned", i) == 0)
    on_plan = F.aggregate("_planned", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return (
        subjects.join(recorded, "subject_id", "left")
        .withColumns({"_planned": per_name, "recorded_visits": zero_if_null("recorded_visits").cast("bigint")})
        .withColumn("missing_visit_names", missing)
        .select(
            "subject_id", "site_id", "study_id", "subject_status",
            planned.cast("bigint").alias("planned_visits"), "recorded_visits",
            F.size("missing_visit_names").cast("bigint").alias("missing_visits"),
            (F.col("recorded_visits") - on_plan).alias("unplanned_visits"),
            "missing_visit_names",
        )
    )


def rejected_subject_impact(flagged_subjects: DataFrame, bronze_visits: DataFrame, bronze_labs: DataFrame) -> DataFrame:
    """Per rejected subject id: the failed rules, what its lines disagree on, and the lines lost with it.

    Visit and lab lines are counted as landed: every version and repeat.
    """
    def differs(column: str) -> Column:
        known = F.count(column)
        return (F.min(column) != F.max(column)) | ((known > 0) & (known < F.count(F.lit(1))))

    differing = F.array(*[F.when(differs(c), F.lit(c)) for c in SUBJECT_DETAILS])
    rejected = flagged_subjects.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(FAILED)))).alias("failure_rules"),
        F.array_compact(differing).alias("differing_columns"),
    ).where(F.size("failure_rules") > 0)
    lost_visits = bronze_visits.groupBy("subject_id").agg(F.count(F.lit(1)).alias("visit_lines"))
    lost_labs = bronze_labs.groupBy("subject_id").agg(F.count(F.lit(1)).alias("lab_lines"))
    return rejected.join(lost_visits, "subject_id", "left").join(lost_labs, "subject_id", "left").select(
        "subject_id", "copies", "failure_rules", "differing_columns",
        *[zero_if_null(c).cast("bigint").alias(c) for c in ("visit_lines", "lab_lines")],
    )


def site_risk_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Overdue visits and risk score per site in two risk reports, and how the score moved.

    Sites that only one of the reports has are kept, with nulls for the other.
    """
    def report(risk: DataFrame, when: str) -> DataFrame:
        return risk.select(
            F.col("site_id").alias(f"_site_{when}"), F.col("overdue_visits").alias(f"overdue_{when}"),
            F.col("operational_risk_score").alias(f"score_{when}"),
        )

    joined = report(before, "before").join(
        report(after, "after"), F.col("_site_before").eqNullSafe(F.col("_site_after")), "full"
    )
    return joined.select(
        F.coalesce("_site_after", "_site_before").alias("site_id"),
        "overdue_before", "overdue_after", "score_before", "score_after",
        F.round(F.col("score_after") - F.col("score_before"), 1).alias("score_change"),
    )


def visit_plan_matches(
    subjects: DataFrame, visits: DataFrame, withdrawn_visits: int = 2, max_days: int = 14
) -> DataFrame:
    """Pair each planned visit with the recorded one closest in time, whatever its name.

    Within a subject, the closest pair at most ``max_days`` apart is made first,
    and both are then taken; of equally close pairs, the earlier planned visit
    and then the lower visit id come first. A record's date is its scheduled
    date, or else the actual one. Planned visits that nothing is paired with
    have nulls.
    """
    planned = visit_schedule(subjects, withdrawn_visits).select(
        "subject_id", "visit_position", F.col("visit_name").alias("planned_name"), F.col("scheduled_date").alias("planned_date")
    )
    records = visits.select(
        "subject_id", "visit_id", F.col("visit_name").alias("recorded_name"), "completion_status",
        F.coalesce("scheduled_date", "actual_date").alias("recorded_date"),
    )
    days = F.datediff("recorded_date", "planned_date")
    pairs = planned.join(records, "subject_id").where(F.abs(days) <= max_days).withColumn("days_off", days)
    # Other planned visits can take fewer records than the plan has visits, so the partner is among as many.
    closest = Window.partitionBy("subject_id", "visit_position").orderBy(F.abs("days_off"), "visit_id")
    few = pairs.withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= len(VISIT_PLAN))
    order = [F.abs("days_off").alias("apart"), "visit_position", F.coalesce("visit_id", F.lit("")).alias("record")]
    pair = F.struct(*order, "visit_id", "recorded_name", "completion_status", "days_off")
    made = F.expr("""
        aggregate(pairs, filter(pairs, p -> false), (made, p) -> if(
            exists(made, m -> m.visit_position = p.visit_position or m.record = p.record), made, array_append(made, p)))
    """)
    matches = few.groupBy("subject_id").agg(F.array_sort(F.collect_list(pair)).alias("pairs")).select(
        "subject_id", F.explode(made).alias("pair")
    )
    found = ["visit_id", "recorded_name", "completion_status", "days_off"]
    matches = matches.select("subject_id", "pair.visit_position", *[f"pair.{c}" for c in found])
    return planned.join(matches, ["subject_id", "visit_position"], "left").select(*planned.columns, *found)
