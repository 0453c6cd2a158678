"""Reports for reviewing data: what late batches changed, which sites slip, and which dates can be recovered."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.cleaning import strip_whitespace
from clinlake.schemas import BY_NAME, DATASETS

# Datasets whose Silver rows have an id that is theirs alone.
COMPARED = ("studies", "sites", "subjects", "visits")


def silver_changes(earlier: Mapping[str, DataFrame], current: Mapping[str, DataFrame], datasets: Iterable[str] = COMPARED) -> DataFrame:
    """Records that were added, removed or changed between two versions of the Silver tables.

    ``changed_columns`` names what differs in a changed record. Where a record
    came from isn't compared, so one that is now taken from another line with the
    same data is not listed. A missing id counts as an id.
    """
    return reduce(DataFrame.unionByName, [_changes(BY_NAME[name], earlier[name], current[name]) for name in datasets])


def _changes(ds, earlier: DataFrame, current: DataFrame) -> DataFrame:
    row = F.struct(*ds.columns)
    sides = earlier.select(ds.key, row.alias("before"), F.lit(None).alias("after")).unionByName(
        current.select(ds.key, F.lit(None).alias("before"), row.alias("after"))
    )
    # Each side has one row per id, so a single shuffle brings both versions together.
    both = sides.groupBy(ds.key).agg(*[F.first(side, ignorenulls=True).alias(side) for side in ("before", "after")])
    differs = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(ds.columns)]
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return both.select(
        F.lit(ds.name).alias("dataset"), F.col(ds.key).alias("record_id"), change.alias("change"), names.alias("changed_columns")
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def compliance_alerts(visits: DataFrame, slack: float = 0.1, limit: float = 5.0) -> DataFrame:
    """Weeks in which a site's missed and overdue visits have climbed lastingly above its usual share.

    A cumulative sum per site: each week adds the missed and overdue visits beyond
    the usual share plus ``slack`` and takes off those below, never falling under
    zero. An alert stands while the sum is above ``limit`` visits.
    """
    missed = F.col("completion_status").isin("missed", "overdue")
    weeks = visits.where(F.col("scheduled_date").isNotNull()).groupBy(
        "site_id", F.date_trunc("week", "scheduled_date").cast("date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(missed, 1)).alias("noncompliant_visits"))
    site = Window.partitionBy("site_id")
    so_far = site.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    usual = F.sum("noncompliant_visits").over(site) / F.sum("visits").over(site)
    beyond = F.col("noncompliant_visits") - F.col("visits") * (usual + F.lit(slack))
    # A sum that restarts at zero is the plain sum less its lowest point so far.
    sums = weeks.withColumn("_beyond", beyond).withColumn("_sum", F.sum("_beyond").over(so_far))
    excess = F.round(F.col("_sum") - F.least(F.lit(0.0), F.min("_sum").over(so_far)), 6)
    return sums.withColumn("excess", excess).select(
        "site_id", "week_start", "visits", "noncompliant_visits", "excess", (F.col("excess") > limit).alias("alert")
    )


# One or two digits, a slash or dot, one or two digits, the same sign, and a year from 1 on.
_NUMERIC_DATE = r"^([0-9]{1,2})([/.])([0-9]{1,2})\2(?!0000)([0-9]{4})$"


def _read_date(text: Column, month: int, day: int) -> Column:
    part = lambda group: F.lpad(F.regexp_extract(text, _NUMERIC_DATE, group), 2, "0")
    return F.concat_ws("-", F.regexp_extract(text, _NUMERIC_DATE, 4), part(month), part(day)).try_cast("date")


def date_recovery(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Dates such as 03/15/2025 that the usual parsing makes null, read in the layout of their file.

    A file's column is month-first if some of its dates can only be read so and
    none only day-first, and the other way round; each separator is judged by
    itself. Where the layout stays unclear, only dates with one possible reading
    are recovered, and the others are listed with a null date.
    """
    found = []
    for ds in DATASETS:
        values = F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("value")) for c in ds.date_columns])
        found.append(
            bronze[ds.name].select("source_file", F.inline(values)).where(strip_whitespace("value").rlike(_NUMERIC_DATE))
            .groupBy(F.lit(ds.name).alias("dataset"), "date_column", "source_file", "value").agg(F.count(F.lit(1)).alias("lines"))
        )
    text = strip_whitespace("value")
    dates = reduce(DataFrame.unionByName, found).withColumns({
        "_sign": F.regexp_extract(text, _NUMERIC_DATE, 2), "_month_first": _read_date(text, 1, 3), "_day_first": _read_date(text, 3, 1),
    }).where("_month_first is not null or _day_first is not null")
    column = Window.partitionBy("dataset", "date_column", "source_file", "_sign")
    only_month, only_day = (F.max(F.col(c).isNull()).over(column) for c in ("_day_first", "_month_first"))
    layout = F.when(only_month & ~only_day, "month_first").when(only_day & ~only_month, "day_first").otherwise("unclear")
    one_reading = F.expr("if(coalesce(_month_first = _day_first, true), coalesce(_month_first, _day_first), null)")
    date = F.when(F.col("layout") == "month_first", F.col("_month_first")).when(F.col("layout") == "day_first", F.col("_day_first"))
    return dates.withColumn("layout", layout).select(
        "dataset", "date_column", "source_file", "value", "layout",
        F.when(F.col("layout") == "unclear", one_reading).otherwise(date).alias("recovered_date"), "lines",
    )
