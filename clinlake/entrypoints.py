"""One function per report, job and check, each reading a folder of landed tables.

Every function takes a ``SparkSession`` and the folder that holds the six
landed raw tables (``studies.parquet``, ``sites.parquet``, ...) and returns a
DataFrame. Functions that answer a question (a rule listing, a KPI) build a
lazy plan over the raw tables. Functions that correspond to a job step
(Bronze, Silver, Gold tables, the quarantine) run that job into a fresh lake
under the session's ``spark.checkpoint.dir`` and return the published table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.cleaning import late_flag, normalize_status, parse_date, safe_int
from clinlake.operators import batches
from clinlake.operators.keys import with_key_count, with_key_match
from clinlake.plans import followup as FU
from clinlake.plans import gold as G
from clinlake.plans import incremental as I
from clinlake.plans import merge as VM
from clinlake.plans import monitoring as M
from clinlake.plans import pipeline as P
from clinlake.plans import review as RV
from clinlake.plans import serving as S
from clinlake.plans import silver as SV
from clinlake.plans.bronze import batch_dates, bronze, bronze_tables
from clinlake.schemas import DATASETS
from clinlake.sources import lineage
from clinlake.sources.csv_files import read_csv_dataset, read_with_damage
from clinlake.sources.lineage import run_id, run_timestamp
from clinlake.sources.sinks import Lake, default_lake
from clinlake.sources.tables import LazyTables, read_raw_table

ALL_STUDIES = S.ALL_STUDIES


# Building blocks ---------------------------------------------------------

def raw_tables(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    return LazyTables([d.name for d in DATASETS], lambda name: read_raw_table(spark, source_dir, name))


def lazy_layers(
    spark: SparkSession,
    source_dir: str,
    early_window_days: int = SV.DEFAULT_EARLY_WINDOW_DAYS,
    lake: Lake | None = None,
    until: str | None = None,
    shared: tuple[str, ...] | None = None,
) -> tuple[Mapping[str, DataFrame], SV.SilverLayer]:
    """Bronze and Silver of ``source_dir``, opened and planned as far as they are used.

    With a ``lake``, the intermediate results named in ``shared`` (all by
    default) are stored in its work folder, for callers that read them more than
    once; without one, nothing is written. ``until`` leaves out
    batches dated later, and undated files.
    """
    b = bronze_tables(spark, source_dir, run_timestamp())
    if until is not None:
        landed = b
        b = LazyTables(landed, lambda name: landed[name].where(F.col("ingestion_date") <= until))
    return b, SV.build_silver(b, early_window_days, P.stager(spark, lake, shared) if lake else None)


def lazy_gold(
    spark: SparkSession, source_dir: str, lake: Lake | None = None, shared: tuple[str, ...] | None = None
) -> Mapping[str, DataFrame]:
    """The Gold reports of ``source_dir``, each built only if it is used; see ``lazy_layers`` for what is stored."""
    b, s = lazy_layers(spark, source_dir, lake=lake, shared=shared)
    return P.gold_frames(spark, b, LazyTables([d.name for d in DATASETS], s.table), s.failed_rules)


def lazy_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """``dataset`` and ``failure_rule`` of every quarantine row; subjects are stored, as three datasets depend on them."""
    _, s = lazy_layers(spark, source_dir, lake=default_lake(spark), shared=("flagged_subjects",))
    return s.failed_rules()


def lazy_site_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The site risk report of ``source_dir`` as one lazy plan, nothing written."""
    _, s = lazy_layers(spark, source_dir)
    return G.site_operational_risk(s.sites, s.subjects, s.visits, s.protocol_deviations)


def refresh(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> P.Run:
    """Run Bronze, Silver and Gold over ``source_dir`` into a fresh lake."""
    return P.full_refresh(spark, raw_tables(spark, source_dir), lake or default_lake(spark))


def silver_run(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> P.Run:
    run, _ = P.ingest_bronze(spark, raw_tables(spark, source_dir), lake or default_lake(spark))
    P.validate_silver(run)
    return run


# Bronze ------------------------------------------------------------------

def _bronze_one(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    lake = default_lake(spark)
    run = P.Run(spark, lake, run_timestamp())
    df = bronze(read_raw_table(spark, source_dir, dataset), dataset, run.ingested_at_utc)
    return P.write_table(run, df, "bronze", f"bronze_{dataset}")


def bronze_studies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_one(spark, source_dir, "studies")


def bronze_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_one(spark, source_dir, "sites")


def bronze_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_one(spark, source_dir, "subjects")


def bronze_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_one(spark, source_dir, "visits")


def bronze_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_one(spark, source_dir, "lab_results")


def bronze_protocol_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_one(spark, source_dir, "protocol_deviations")


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    _, summary = P.ingest_bronze(spark, raw_tables(spark, source_dir), default_lake(spark))
    return summary


def batch_date_from_path(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_dates(raw_tables(spark, source_dir))


# Cleaning ----------------------------------------------------------------

def _bronze_lazy(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return bronze(read_raw_table(spark, source_dir, dataset), dataset, run_timestamp())


def clean_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _bronze_lazy(spark, source_dir, "visits")
    return v.select(
        "source_file", "source_line",
        parse_date("scheduled_date").alias("scheduled_date"),
        parse_date("actual_date").alias("actual_date"),
    )


def clean_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _bronze_lazy(spark, source_dir, "visits")
    return v.select("source_file", "source_line", normalize_status("completion_status").alias("completion_status"))


def late_flag_query(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _bronze_lazy(spark, source_dir, "visits")
    return v.select("source_file", "source_line", late_flag("is_late_arriving").alias("is_late_arriving"))


def safe_int_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _bronze_lazy(spark, source_dir, "sites")
    return s.select("source_file", "source_line", "site_id", safe_int("target_enrolment").alias("target_enrolment"))


# Batch operators ---------------------------------------------------------

def correction_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the late correction batch and write it as a dated CSV batch."""
    batch = batches.correction_batch(_bronze_lazy(spark, source_dir, "visits"))
    landing = default_lake(spark)
    batches.write_correction_batch(batch, f"{landing.root}/landing/run={landing.run_id}", "2026-07-14")
    return batch


def visit_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return batches.visit_schedule(s.subjects)


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.duplicate_key_count(raw_tables(spark, source_dir))


# Monitoring --------------------------------------------------------------

def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return M.late_arrival_report(s.visit_versions)


def deviation_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return M.deviation_category_summary(s.protocol_deviations)


def monthly_enrolment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return M.monthly_enrolment_trend(s.subjects)


def batch_freshness(spark: SparkSession, source_dir: str, as_of: _dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    b = bronze_tables(spark, source_dir, run_timestamp())
    return M.batch_freshness(b, as_of)


def lab_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lab results per study, test code and status."""
    _, s = lazy_layers(spark, source_dir)
    return M.lab_status_summary(s.lab_results)


def site_activation_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each site's activation to its first valid consent."""
    _, s = lazy_layers(spark, source_dir)
    return M.site_activation_lag(s.sites, s.subjects)


def visit_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return M.visit_delay_quantiles(s.visits)


def run_audit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then append this run's audit to the lake's audit history."""
    lake = default_lake(spark)
    run = refresh(spark, source_dir, lake)
    history = f"{lake.root}/history/audit"
    return M.append_audit_history(spark, run.table("gold_data_quality_audit"), history, lake.run_id, run.ingested_at_utc)


def site_risk_custom_weights(
    spark: SparkSession,
    source_dir: str,
    wa: float = 0.5,
    wb: float = 0.3,
    wc: float = 0.2,
    early_window_days: int = SV.DEFAULT_EARLY_WINDOW_DAYS,
) -> DataFrame:
    _, s = lazy_layers(spark, source_dir, early_window_days)
    return G.site_operational_risk(s.sites, s.subjects, s.visits, s.protocol_deviations, (wa, wb, wc))


def adjusted_site_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site risk that is fair to small sites, next to the unadjusted score."""
    _, s = lazy_layers(spark, source_dir)
    return G.adjusted_site_risk(G.site_counts(s.sites, s.subjects, s.visits, s.protocol_deviations))


# Following up records ----------------------------------------------------

def report_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed files behind each site's row of the risk report."""
    _, s = lazy_layers(spark, source_dir)
    return FU.report_lineage(s.sites, s.subjects, s.visits, s.protocol_deviations)


def unreported_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid records per site that the risk report leaves out for their study."""
    _, s = lazy_layers(spark, source_dir)
    return FU.unreported_records(s.sites, s.subjects, s.visits, s.protocol_deviations)


def visit_followup_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid subjects with overdue or missed visits."""
    _, s = lazy_layers(spark, source_dir)
    return FU.visit_followup_list(s.subjects, s.visits)


def subject_visit_completeness(spark: SparkSession, source_dir: str, withdrawn_visits: int = 2) -> DataFrame:
    """Planned against recorded visits of every valid subject."""
    _, s = lazy_layers(spark, source_dir)
    return FU.subject_visit_completeness(s.subjects, s.visits, withdrawn_visits)


def visit_plan_matches(
    spark: SparkSession, source_dir: str, withdrawn_visits: int = 2, max_days: int = 14
) -> DataFrame:
    """The recorded visit behind each planned visit of every valid subject, found by date."""
    _, s = lazy_layers(spark, source_dir)
    return FU.visit_plan_matches(s.subjects, s.visits, withdrawn_visits, max_days)


def rejected_subject_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each rejected subject was rejected, and the visit and lab lines lost with it."""
    b, s = lazy_layers(spark, source_dir)
    return FU.rejected_subject_impact(s.flagged_subjects, b["visits"], b["lab_results"])


def site_risk_changes(spark: SparkSession, source_dir: str, earlier_until: str = "2026-07-01") -> DataFrame:
    """How each site's risk moved since the refresh that had the batches up to ``earlier_until``."""
    before, after = (
        lazy_layers(spark, source_dir, until=until)[1] for until in (earlier_until, None)
    )
    return FU.site_risk_changes(*(
        G.site_operational_risk(s.sites, s.subjects, s.visits, s.protocol_deviations) for s in (before, after)
    ))


# Gold --------------------------------------------------------------------

def _gold_run(spark: SparkSession, source_dir: str, name: str) -> P.Run:
    """Build, write and export one Gold report from the tables it needs."""
    run = P.Run(spark, default_lake(spark), run_timestamp())
    # The audit alone reads an intermediate result more than once.
    lake = run.lake if name == "gold_data_quality_audit" else None
    P.write_report(run, name, lazy_gold(spark, source_dir, lake, ("flagged_subjects",))[name])
    return run


def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return G.report_order(name, _gold_run(spark, source_dir, name).table(name))


def gold_trial_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "gold_trial_enrolment")


def gold_visit_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "gold_visit_compliance")


def gold_site_operational_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "gold_site_operational_risk")


def gold_data_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "gold_data_quality_audit")


def site_subject_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return G.site_subject_totals(s.subjects)


def site_visit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return G.site_visit_totals(s.visits)


def site_deviation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return G.site_deviation_totals(s.protocol_deviations)


def top_risk_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_risk_sites(lazy_site_risk(spark, source_dir))


# Jobs --------------------------------------------------------------------

def silver_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    run, _ = P.ingest_bronze(spark, raw_tables(spark, source_dir), default_lake(spark))
    return P.validate_silver(run)


def gold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    run = silver_run(spark, source_dir)
    return P.build_gold(run)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.report_order("gold_data_quality_audit", refresh(spark, source_dir).table("gold_data_quality_audit"))


def refresh_from_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Refresh every layer from the CSV files under ``landing_root`` and report what became of each file's lines."""
    raw = {ds.name: read_csv_dataset(spark, landing_root, ds) for ds in DATASETS}
    return P.file_outcomes(P.full_refresh(spark, raw, default_lake(spark)))


def land_with_damage(spark: SparkSession, landing_root: str, datasets: tuple[str, ...] = ("studies", "sites", "subjects", "visits")) -> DataFrame:
    """Land the sound lines of CSV files in Bronze and list the damaged ones with their place, for repair."""
    run = P.Run(spark, default_lake(spark), run_timestamp())
    lists = []
    for dataset in datasets:
        sound, damaged = read_with_damage(spark, landing_root, dataset)
        P.write_table(run, bronze(sound, dataset, run.ingested_at_utc), "bronze", f"bronze_{dataset}")
        lists.append(damaged.select(F.lit(dataset).alias("dataset"), "*"))
    run.record(run.tables)
    return reduce(DataFrame.unionByName, lists)


def gold_from_stored_layers(spark: SparkSession, source_dir: str, silver_until: str = "2026-07-31") -> DataFrame:
    """Run the layers in separate sessions that share only the lake's folder.

    The first lands and validates the batches up to ``silver_until``, the
    second lands everything without validating it, and the third builds Gold
    from the tables it finds. The audit therefore shows lines that have
    landed but aren't validated yet.
    """
    root = default_lake(spark, f"stored_layers/{run_id()}").root
    session = spark.newSession()
    dated = lineage.batch_date_from_path("source_file") <= silver_until
    early = {name: raw.where(dated) for name, raw in raw_tables(session, source_dir).items()}
    run, _ = P.ingest_bronze(session, early, Lake(root), allow_empty=True)
    P.validate_silver(run)

    session = spark.newSession()
    P.ingest_bronze(session, raw_tables(session, source_dir), Lake(root))

    P.build_gold(P.open_run(spark.newSession(), Lake(root)))
    return G.report_order("gold_data_quality_audit", P.open_run(spark, Lake(root)).table("gold_data_quality_audit"))


def catalog_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.catalog(refresh(spark, source_dir))


def gold_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.read_gold_export(_gold_run(spark, source_dir, "gold_site_operational_risk"), "gold_site_operational_risk")


# Rules -------------------------------------------------------------------

def _unmatched(spark: SparkSession, source_dir: str, dataset: str, key: str) -> DataFrame:
    """Bronze lines whose ``key`` is missing or matches no known site or valid subject."""
    b, s = lazy_layers(spark, source_dir)
    known = SV.site_keys(b["sites"]) if key == "site_id" else SV.subject_keys(s.subjects)
    return with_key_match(b[dataset], key, known, key, "_known").where(~F.col("_known"))


def rule_subjects_missing_site_id(spark: SparkSession, source_dir: str) -> DataFrame:
    subjects = SV.clean(_bronze_lazy(spark, source_dir, "subjects"), "subjects")
    return subjects.where(F.col("site_id").isNull()).select("subject_id", "source_file", "source_line")


def rule_subjects_unknown_site_id(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _unmatched(spark, source_dir, "subjects", "site_id").where(F.col("site_id").isNotNull())
    return lines.select("subject_id", "site_id", "source_file", "source_line")


def rule_subjects_duplicate_subject_id(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = with_key_count(_bronze_lazy(spark, source_dir, "subjects"), "subject_id").where(F.col("copies") > 1)
    return lines.select("subject_id", F.col("copies").cast("bigint").alias("copies"), "source_file", "source_line")


def rule_visits_unknown_subject_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unmatched(spark, source_dir, "visits", "subject_id").select("visit_id", "subject_id", "source_file", "source_line")


def rule_visits_unknown_site_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unmatched(spark, source_dir, "visits", "site_id").select("visit_id", "site_id", "source_file", "source_line")


def rule_visits_early_actual_date(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = SV.clean(_bronze_lazy(spark, source_dir, "visits"), "visits")
    return visits.where(SV.early_visit()).select(
        "visit_id", "scheduled_date", "actual_date",
        F.datediff("scheduled_date", "actual_date").cast("int").alias("days_early"),
        "source_file", "source_line",
    )


def rule_visits_duplicate_visit_id(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir)
    return SV.superseded_versions(s.visit_versions).select(
        "visit_id", "is_late_arriving", "is_winner", F.col("versions").cast("bigint").alias("versions"),
        "source_file", "source_line",
    )


def rule_labs_unknown_subject_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unmatched(spark, source_dir, "lab_results", "subject_id").select("result_id", "subject_id", "source_file")


def rule_labs_invalid_lab_status(spark: SparkSession, source_dir: str) -> DataFrame:
    labs = SV.clean(_bronze_lazy(spark, source_dir, "lab_results"), "lab_results")
    return labs.where(SV.invalid_lab_status()).select("result_id", "lab_status", "source_file")


def rule_deviations_unknown_site_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unmatched(spark, source_dir, "protocol_deviations", "site_id").select("deviation_id", "site_id", "source_file")


# Silver and quarantine ---------------------------------------------------

def _silver(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """Build and write one Silver table, and the quarantine rows of its dataset if it is validated."""
    run = P.Run(spark, default_lake(spark), run_timestamp())
    _, s = lazy_layers(spark, source_dir, lake=run.lake)
    if dataset in P.VALIDATED:
        P.write_table(run, s.quarantine([dataset]), "quarantine", "quarantine_records")
    return P.write_table(run, s.table(dataset), "silver", f"silver_{dataset}")


def silver_studies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "studies")


def silver_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "sites")


def silver_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "subjects")


def silver_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "visits")


def silver_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "lab_results")


def silver_protocol_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "protocol_deviations")


def quarantine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    run = P.Run(spark, default_lake(spark), run_timestamp())
    _, s = lazy_layers(spark, source_dir, lake=run.lake)
    return P.write_table(run, s.quarantine(), "quarantine", "quarantine_records")


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.quarantine_summary(lazy_violations(spark, source_dir))


# Serving -----------------------------------------------------------------

def study_names(spark: SparkSession, source_dir: str) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.study_names(g["gold_trial_enrolment"], default_lake(spark).path("work", "study_names"))


def study_overview(spark: SparkSession, source_dir: str, study_name: str = ALL_STUDIES) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.study_overview(g["gold_trial_enrolment"], study_name)


def enrolment_kpis(spark: SparkSession, source_dir: str, study_name: str = ALL_STUDIES) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.enrolment_kpis(g["gold_trial_enrolment"], study_name)


def visit_kpis(spark: SparkSession, source_dir: str, study_name: str = ALL_STUDIES) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.visit_kpis(g["gold_visit_compliance"], g["gold_trial_enrolment"], study_name)


def total_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.total_violations(G.violation_counts(lazy_violations(spark, source_dir)))


def top_risk_score(spark: SparkSession, source_dir: str, study_name: str = ALL_STUDIES) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.top_risk_score(g["gold_site_operational_risk"], g["gold_trial_enrolment"], study_name)


def site_risk_ranking(spark: SparkSession, source_dir: str, study_name: str = ALL_STUDIES) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.site_risk_ranking(
        g["gold_site_operational_risk"], g["gold_trial_enrolment"],
        default_lake(spark).path("work", "site_risk_ranking"), study_name,
    )


def compliance_by_visit_type(spark: SparkSession, source_dir: str, study_name: str = ALL_STUDIES) -> DataFrame:
    g = lazy_gold(spark, source_dir)
    return S.compliance_by_visit_type(
        g["gold_visit_compliance"], g["gold_trial_enrolment"],
        default_lake(spark).path("work", "compliance_by_visit_type"), study_name,
    )


def retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    g = lazy_gold(spark, source_dir, default_lake(spark), ("flagged_subjects",))
    return S.retention_report(g["gold_data_quality_audit"])


def study_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = lazy_layers(spark, source_dir, lake=default_lake(spark), shared=("flagged_subjects", "visit_versions"))
    return S.study_kpis(
        G.trial_enrolment(s.studies, s.subjects), G.visit_compliance(s.visits),
        G.site_operational_risk(s.sites, s.subjects, s.visits, s.protocol_deviations), G.violation_counts(s.failed_rules()),
    )


def silver_visits_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the visit batches one by one into Silver visits and return the result.

    Bronze visits are staged partitioned by batch, so each merge reads only
    its own batch. The partition value is the batch date behind a one-letter
    prefix, so an empty batch name stays distinct from an undated file (a
    partition folder cannot hold an empty value). Subjects and sites are
    validated once, as they stand.
    """
    lake = default_lake(spark)
    ts = run_timestamp()
    b = bronze_tables(spark, source_dir, ts)
    layer = SV.build_silver(b)
    work = lake.path("work", "visit_merge")
    valid_subjects = SV.subject_keys(P.stage_table(spark, layer.subjects, f"{work}/silver_subjects"))
    known_sites = P.stage_table(spark, SV.site_keys(b["sites"]), f"{work}/site_keys")
    by_batch = b["visits"].withColumn("_batch", F.concat(F.lit("b"), F.col("ingestion_date")))
    staged = P.stage_table(spark, by_batch, f"{work}/bronze_visits", partition_by=["_batch"])
    merger = VM.VisitMerge(spark, f"{work}/state")
    for batch in VM.batches_in_order(staged):
        part = F.col("_batch").isNull() if batch is None else F.col("_batch") == F.lit("b" + batch)
        merger.merge(staged.where(part).drop("_batch"), batch, valid_subjects, known_sites)
    return merger.silver_visits()


# Lines of the largest dataset that one bucket of the incremental store holds, about. A task sorts a bucket in memory.
BUCKET_LINES = 1_000_000


def incremental_refresh(spark: SparkSession, source_dir: str, order: list[str | None] | None = None) -> DataFrame:
    """Merge the batches one after the other into all layers and report what each changed.

    ``order`` lists the batch dates as they arrive, None for undated files; by
    default the newest comes first and undated files last. One row per batch
    and dataset: the lines landed, those of them in Silver, the earlier lines that
    entered or left Silver with the batch, and the Silver rows after it.
    """
    lake = default_lake(spark)
    work = lake.path("work", "incremental_refresh")
    staged, landed = {}, {}
    for name, df in bronze_tables(spark, source_dir, run_timestamp()).items():
        # The prefix tells an empty batch name from an undated file.
        by_batch = df.withColumn("_batch", F.concat(F.lit("b"), F.col("ingestion_date")))
        staged[name] = P.stage_table(spark, by_batch, f"{work}/{name}", partition_by=["_batch"])
        landed[name] = dict(map(tuple, staged[name].groupBy("ingestion_date").count().collect()))
    dates = {date for counts in landed.values() for date in counts}
    if order is None:
        order = sorted(dates - {None}, reverse=True) + [None] * (None in dates)
    largest = max(sum(counts.values()) for counts in landed.values())
    store = I.LayerStore(spark, f"{work}/state", buckets=4 + largest // BUCKET_LINES)
    rows, total = [], dict.fromkeys(staged, 0)
    for date in order:
        part = F.col("_batch").isNull() if date is None else F.col("_batch") == F.lit("b" + date)
        changes = store.merge({name: df.where(part).drop("_batch") for name, df in staged.items() if date in landed[name]})
        I.update_reports(store, P.Run(spark, default_lake(spark), run_timestamp()), changes)
        for name in staged:
            c = changes.get(name, I.Change())
            total[name] += c.accepted + c.released - c.removed
            rows.append((date, name, c.landed, c.accepted, c.released, c.removed, total[name]))
    I.publish_layers(store)
    return spark.createDataFrame(
        rows, "ingestion_date string, dataset string, landed_records bigint, accepted_records bigint,"
        " released_records bigint, removed_records bigint, silver_records bigint",
    )


# Reviewing data ----------------------------------------------------------

def silver_changes(spark: SparkSession, source_dir: str, earlier_until: str = "2026-07-01") -> DataFrame:
    """What the batches after ``earlier_until`` changed in Silver; subjects are stored, as visits depend on them too."""
    shared = ("flagged_subjects",)
    _, earlier = lazy_layers(spark, source_dir, lake=default_lake(spark), until=earlier_until, shared=shared)
    _, current = lazy_layers(spark, source_dir, lake=default_lake(spark), shared=shared)
    return RV.silver_changes(*[LazyTables(RV.COMPARED, layer.table) for layer in (earlier, current)])


def compliance_alerts(spark: SparkSession, source_dir: str, slack: float = 0.1, limit: float = 5.0) -> DataFrame:
    """Sites whose missed and overdue visits stay above their usual level, week by week."""
    _, s = lazy_layers(spark, source_dir)
    return RV.compliance_alerts(s.visits, slack, limit)


def date_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-first and month-first dates of every landed file, recovered where its layout is clear."""
    return RV.date_recovery(bronze_tables(spark, source_dir, run_timestamp()))
