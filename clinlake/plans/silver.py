"""Silver: cleaned, validated and deduplicated tables, and the quarantine.

Validation follows the dependency order of the data: sites are known from
Bronze, subjects are checked against sites, and visits and lab results are
checked against the subjects that survived. Each validated dataset becomes
one flagged DataFrame (its rows plus the names of the rules they fail); the
Silver table and that dataset's quarantine rows are both cut from it.

Shuffles: one aggregate per key policy (site keys, subject id counts), one
join per foreign-key check and one window over the versions of each visit id.
Aggregates are combined map-side and joins meet one row per key, so a hot
site or the null key stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.cleaning import format_date, bool_text, late_flag, normalize_status, parse_date
from clinlake.operators.dedup import keep_first
from clinlake.operators.keys import distinct_keys, with_key_count, with_key_match
from clinlake.operators.rules import FAILED, Rule, accepted, failures, flag
from clinlake.schemas import BY_NAME, QUARANTINE_COLUMNS, VALIDATED, Dataset, bronze_columns

Stage = Callable[[str, DataFrame], DataFrame]

# Lab statuses a result may carry after normalisation.
LAB_STATUSES = ("complete", "pending", "missing")

# Quarantine rule names, per dataset.
MISSING_SITE_ID = "missing_site_id"
UNKNOWN_SITE_ID = "unknown_site_id"
DUPLICATE_SUBJECT_ID = "duplicate_subject_id"
UNKNOWN_SUBJECT_ID = "unknown_subject_id"
EARLY_VISIT = "actual_date_outside_early_visit_window"
DUPLICATE_VISIT_ID = "duplicate_visit_id_superseded"
INVALID_LAB_STATUS = "invalid_lab_status"

DEFAULT_EARLY_WINDOW_DAYS = 3

# What becomes of a checked line: it enters Silver, or it's in quarantine for a rule.
OUTCOME, ACCEPTED = "outcome", "accepted"


def clean(bronze_df: DataFrame, dataset: str | Dataset) -> DataFrame:
    """Parse the dataset's date columns, normalise its statuses, read its flags."""
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    exprs = {c: parse_date(c) for c in ds.date_columns}
    exprs.update({c: normalize_status(c) for c in ds.status_columns})
    exprs.update({c: late_flag(c) for c in ds.boolean_columns})
    return bronze_df.withColumns(exprs)


def source_order() -> list[Column]:
    """Landing order: file path by code point, then line within the file."""
    return [F.col("source_file"), F.col("source_line")]


def visit_precedence(late: Column | None = None) -> list[Column]:
    """Version order of a visit: late-flagged first, then landing order."""
    return [~(F.col("is_late_arriving") if late is None else late), *source_order()]


def silver_studies(bronze_studies: DataFrame) -> DataFrame:
    """First line of each study id, with its start date typed."""
    return keep_first(clean(bronze_studies, "studies"), "study_id", source_order())


def silver_sites(bronze_sites: DataFrame) -> DataFrame:
    """First line of each site id, typed and normalised. Sites are not validated."""
    return keep_first(clean(bronze_sites, "sites"), "site_id", source_order())


def site_keys(bronze_sites: DataFrame) -> DataFrame:
    """Every site id landed, as the reference set for site checks."""
    return distinct_keys(bronze_sites, "site_id")


def subject_rules() -> list[Rule]:
    return [
        Rule(MISSING_SITE_ID, F.col("site_id").isNull()),
        Rule(UNKNOWN_SITE_ID, F.col("site_id").isNotNull() & ~F.col("_site_known")),
        Rule(DUPLICATE_SUBJECT_ID, F.col("copies") > 1),
    ]


def flag_subjects(bronze_subjects: DataFrame, known_sites: DataFrame) -> DataFrame:
    """Subjects with ``copies`` (rows sharing the id) and their failed rules."""
    df = clean(bronze_subjects, "subjects")
    df = with_key_match(df, "site_id", known_sites, "site_id", "_site_known")
    df = with_key_count(df, "subject_id", "copies")
    return flag(df, subject_rules()).drop("_site_known")


def silver_subjects(flagged_subjects: DataFrame) -> DataFrame:
    return accepted(flagged_subjects).select(*bronze_columns(BY_NAME["subjects"]))


def subject_keys(silver_subjects_df: DataFrame) -> DataFrame:
    """Valid subject ids (unique in Silver), as the reference set for subject checks."""
    return silver_subjects_df.select("subject_id").where(F.col("subject_id").isNotNull())


def early_visit(early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS) -> Column:
    """Whether a visit took place more than the window before its scheduled date."""
    early = F.col("actual_date") < F.date_sub(F.col("scheduled_date"), early_window_days)
    return F.coalesce(early, F.lit(False))


def visit_rules(early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS) -> list[Rule]:
    return [
        Rule(UNKNOWN_SUBJECT_ID, ~F.col("_subject_known")),
        Rule(UNKNOWN_SITE_ID, ~F.col("_site_known")),
        Rule(EARLY_VISIT, early_visit(early_window_days)),
    ]


def flag_visits(
    bronze_visits: DataFrame,
    valid_subjects: DataFrame,
    known_sites: DataFrame,
    early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS,
) -> DataFrame:
    """Visits, cleaned, with the names of the visit checks they fail."""
    df = clean(bronze_visits, "visits")
    df = with_key_match(df, "subject_id", valid_subjects, "subject_id", "_subject_known")
    df = with_key_match(df, "site_id", known_sites, "site_id", "_site_known")
    return flag(df, visit_rules(early_window_days)).drop("_subject_known", "_site_known")


def visit_versions(
    flagged_visits: DataFrame, *ties: Column, late: Column | None = None, spread_by: str = "visit_id"
) -> DataFrame:
    """Every visit line with ``is_valid``, ``versions`` and ``is_winner``.

    ``versions`` is the number of valid lines of the visit id (of invalid
    ones, for an invalid line), and the winner is the valid line that sorts
    first by precedence. One window per visit id gives both, so Silver and
    the quarantine are cut from the same rows without joining them back.
    ``ties`` order copies of one line. ``late`` reads the late flag of lines
    that aren't cleaned. ``spread_by`` is the id or a column that follows from it.
    """
    # Spread by one column alone, so that later steps by it need not move the rows again.
    lines = flagged_visits.withColumn("is_valid", F.size(FAILED) == 0).repartition(spread_by)
    ranked = Window.partitionBy(*dict.fromkeys([spread_by, "visit_id", "is_valid"])).orderBy(*visit_precedence(late), *ties)
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return lines.withColumns({
        "versions": F.count(F.lit(1)).over(whole),
        "is_winner": F.col("is_valid") & (F.row_number().over(ranked) == 1),
    })


def visit_failures() -> Column:
    """The rules that a line of ``visit_versions`` is in quarantine for."""
    return F.when(F.expr("is_valid and versions > 1"), F.array(F.lit(DUPLICATE_VISIT_ID))).otherwise(F.col(FAILED))


def silver_visits(versions: DataFrame) -> DataFrame:
    return versions.where("is_valid and is_winner").select(*bronze_columns(BY_NAME["visits"]))


def superseded_versions(versions: DataFrame) -> DataFrame:
    """Every valid version of a repeated visit id, the winner included."""
    return versions.where("is_valid and versions > 1")


def invalid_lab_status() -> Column:
    return ~F.coalesce(F.col("lab_status").isin(*LAB_STATUSES), F.lit(False))


def lab_rules() -> list[Rule]:
    return [
        Rule(UNKNOWN_SUBJECT_ID, ~F.col("_subject_known")),
        Rule(INVALID_LAB_STATUS, invalid_lab_status()),
    ]


def flag_lab_results(bronze_labs: DataFrame, valid_subjects: DataFrame) -> DataFrame:
    df = clean(bronze_labs, "lab_results")
    df = with_key_match(df, "subject_id", valid_subjects, "subject_id", "_subject_known")
    return flag(df, lab_rules()).drop("_subject_known")


def deviation_rules() -> list[Rule]:
    return [Rule(UNKNOWN_SITE_ID, ~F.col("_site_known"))]


def flag_protocol_deviations(bronze_devs: DataFrame, known_sites: DataFrame) -> DataFrame:
    df = clean(bronze_devs, "protocol_deviations")
    df = with_key_match(df, "site_id", known_sites, "site_id", "_site_known")
    return flag(df, deviation_rules()).drop("_site_known")


def accepted_rows(flagged: DataFrame, dataset: str) -> DataFrame:
    return accepted(flagged).select(*bronze_columns(BY_NAME[dataset]))


def _as_text(dtypes: dict[str, str], column: str) -> Column:
    dtype = dtypes.get(column)
    if dtype is None:
        return F.lit(None).cast("string")
    if dtype == "date":
        return format_date(column)
    if dtype == "boolean":
        return bool_text(column)
    return F.col(column).cast("string")


def quarantine_rows(rows: DataFrame, dataset: str, rule: str | None = None) -> DataFrame:
    """Rows in quarantine shape: all columns as text, absent ones null.

    ``rows`` either carries a ``failure_rule`` column or gets ``rule``.
    """
    dtypes = dict(rows.dtypes)
    out = []
    for c in QUARANTINE_COLUMNS:
        if c == "dataset":
            out.append(F.lit(dataset).alias(c))
        elif c == "failure_rule":
            out.append((F.lit(rule) if rule is not None else F.col("failure_rule")).alias(c))
        else:
            out.append(_as_text(dtypes, c).alias(c))
    return rows.select(*out)


def rule_failures(flagged: DataFrame, dataset: str) -> DataFrame:
    """Quarantine rows of one flagged dataset: one per (row, failed rule)."""
    return quarantine_rows(failures(flagged), dataset)


class SilverLayer:
    """All Silver outputs of one validation run, each planned when it is first asked for.

    ``stage`` is called as ``stage(name, df)`` at the points where a job should
    materialise an intermediate result that several outputs read; it returns
    the DataFrame to use from then on.
    """

    def __init__(self, bronze: Mapping[str, DataFrame], early_window_days: int, stage: Stage) -> None:
        self._bronze = bronze
        self._early_window_days = early_window_days
        self._stage = stage

    @cached_property
    def _known_sites(self) -> DataFrame:
        return site_keys(self._bronze["sites"])

    @cached_property
    def _valid_subjects(self) -> DataFrame:
        return subject_keys(self.subjects)

    @cached_property
    def flagged_subjects(self) -> DataFrame:
        return self._stage("flagged_subjects", flag_subjects(self._bronze["subjects"], self._known_sites))

    @cached_property
    def flagged_visits(self) -> DataFrame:
        return flag_visits(self._bronze["visits"], self._valid_subjects, self._known_sites, self._early_window_days)

    @cached_property
    def visit_versions(self) -> DataFrame:
        return self._stage("visit_versions", visit_versions(self.flagged_visits))

    @cached_property
    def flagged_lab_results(self) -> DataFrame:
        return self._stage("flagged_lab_results", flag_lab_results(self._bronze["lab_results"], self._valid_subjects))

    @cached_property
    def flagged_protocol_deviations(self) -> DataFrame:
        return flag_protocol_deviations(self._bronze["protocol_deviations"], self._known_sites)

    @cached_property
    def studies(self) -> DataFrame:
        return silver_studies(self._bronze["studies"])

    @cached_property
    def sites(self) -> DataFrame:
        return silver_sites(self._bronze["sites"])

    @cached_property
    def subjects(self) -> DataFrame:
        return silver_subjects(self.flagged_subjects)

    @cached_property
    def visits(self) -> DataFrame:
        return silver_visits(self.visit_versions)

    @cached_property
    def lab_results(self) -> DataFrame:
        return accepted_rows(self.flagged_lab_results, "lab_results")

    @cached_property
    def protocol_deviations(self) -> DataFrame:
        return accepted_rows(self.flagged_protocol_deviations, "protocol_deviations")

    def table(self, dataset: str) -> DataFrame:
        return getattr(self, dataset)

    def outcomes(self, dataset: str) -> DataFrame:
        """Every checked line of a validated dataset in Bronze columns, once per outcome.

        The outcome is ``accepted`` or the name of a failed rule. The winner of a repeated visit id has both.
        """
        if dataset == "visits":
            checked, enters, rules = self.visit_versions, F.expr("is_valid and is_winner"), visit_failures()
        else:
            checked, enters, rules = getattr(self, f"flagged_{dataset}"), F.size(FAILED) == 0, F.col(FAILED)
        outcomes = F.when(enters, F.concat(F.array(F.lit(ACCEPTED)), rules)).otherwise(rules)
        return checked.select(*bronze_columns(BY_NAME[dataset]), F.explode(outcomes).alias(OUTCOME))

    def use_stored(self, dataset: str, table: DataFrame) -> None:
        """Read the Silver table of ``dataset`` from ``table`` wherever other datasets are checked against it."""
        self.__dict__[dataset] = table

    def failed_rules(self, datasets: Iterable[str] = VALIDATED) -> DataFrame:
        """``dataset`` and ``failure_rule`` of every quarantine row, without its data."""
        parts = []
        for dataset in datasets:
            rows, rules = self.visit_versions if dataset == "visits" else getattr(self, f"flagged_{dataset}"), F.col(FAILED)
            if dataset == "visits":
                rules = visit_failures()
            parts.append(rows.select(F.lit(dataset).alias("dataset"), F.explode(rules).alias("failure_rule")))
        return reduce(DataFrame.unionByName, parts)

    def quarantine(self, datasets: Iterable[str] = VALIDATED) -> DataFrame:
        """Every rejected or superseded row of the given validated datasets, once per failed rule."""
        parts = []
        for dataset in datasets:
            if dataset == "visits":
                parts.append(rule_failures(self.visit_versions.withColumn(FAILED, visit_failures()), dataset))
            else:
                parts.append(rule_failures(getattr(self, f"flagged_{dataset}"), dataset))
        return reduce(DataFrame.unionByName, parts)


def build_silver(
    bronze: Mapping[str, DataFrame],
    early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS,
    stage: Stage | None = None,
) -> SilverLayer:
    """Validate Bronze into Silver; without ``stage`` all outputs are one lazy plan each."""
    return SilverLayer(bronze, early_window_days, stage or (lambda name, df: df))
