"""Batch jobs: Bronze ingest, Silver validation, Gold reports and full refresh.

Each job writes its layer once, as new Parquet snapshots (see
``clinlake.sources.sinks``), publishes every output under its table name and
hands the next job DataFrames that read those snapshots back. The next layer
therefore starts from files, not from a growing lazy plan, and a lost
executor only costs the tasks of the stage it was running.

Silver writes every checked line once, into a folder for what became of it:
accepted lines are the Silver table, and the quarantine is made of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.plans import gold as G
from clinlake.plans.bronze import bronze
from clinlake.plans.silver import ACCEPTED, DEFAULT_EARLY_WINDOW_DAYS, OUTCOME, build_silver, quarantine_rows
from clinlake.schemas import DATASETS, GOLD_SCHEMAS, VALIDATED, bronze_columns
from clinlake.sources.catalog import current_tables, record_tables
from clinlake.sources.lineage import run_timestamp
from clinlake.sources.sinks import (
    Lake, export_csv, path_exists, publish, read_csv_export, read_snapshot, write_parquet, write_parts,
)
from clinlake.sources.tables import LazyTables

GOLD_TABLES = tuple(GOLD_SCHEMAS)


class EmptyInput(ValueError):
    """An input dataset has no rows."""


@dataclass
class Run:
    """The published outputs of one refresh."""

    spark: SparkSession
    lake: Lake
    ingested_at_utc: str
    tables: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    csv_exports: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return read_snapshot(self.spark, self.tables[name], self.schemas.get(name))

    def record(self, names: Iterable[str]) -> None:
        """Make this run's tables the current ones for every later session."""
        record_tables(self.spark, self.lake.root, {name: (self.tables[name], self.schemas[name]) for name in names})

    def bronze(self) -> dict[str, DataFrame]:
        return {d.name: self.table(f"bronze_{d.name}") for d in DATASETS}

    def silver_tables(self) -> dict[str, DataFrame]:
        return {d.name: self.table(f"silver_{d.name}") for d in DATASETS}


def open_run(spark: SparkSession, lake: Lake) -> Run:
    """A run that continues from the tables stored under the lake's root, whichever session wrote them."""
    run = Run(spark, lake, run_timestamp())
    for name, (path, schema) in current_tables(spark, lake.root).items():
        run.tables[name] = path
        run.schemas[name] = schema
        publish(spark, name, path, schema)
    return run


def stage_table(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write an intermediate result once and continue from the written files.

    Partition columns are read back with the types they were written with,
    so a text batch date stays text and a null one stays null.
    """
    write_parquet(df, path, partition_by)
    reader = spark.read.schema(df.schema)
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*df.columns)


def stager(spark: SparkSession, lake: Lake, names: Iterable[str] | None = None) -> Callable[[str, DataFrame], DataFrame]:
    """Store the intermediate results of these names, or all, in the run's work folder."""

    def stage(name: str, df: DataFrame) -> DataFrame:
        if names is not None and name not in names:
            return df
        path = lake.path("work", name)
        write_parquet(df, path)
        return read_snapshot(spark, path, df.schema)

    return stage


def write_table(run: Run, df: DataFrame, layer: str, name: str) -> DataFrame:
    path = run.lake.path(layer, name)
    write_parquet(df, path)
    run.tables[name] = path
    run.schemas[name] = df.schema
    return publish(run.spark, name, path, df.schema)


def write_outcomes(run: Run, outcomes: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """Write checked lines once, by outcome; returns the Silver table and the quarantine rows."""
    name = f"silver_{dataset}"
    path = run.lake.path("silver", name)
    write_parts(outcomes, path, OUTCOME)
    accepted, schema = f"{path}/{OUTCOME}={ACCEPTED}", outcomes.drop(OUTCOME).schema
    if not path_exists(run.spark, accepted):
        write_parquet(run.spark.createDataFrame([], schema), accepted)
    run.tables[name], run.schemas[name] = accepted, schema
    others = read_snapshot(run.spark, path, outcomes.schema).where(F.col(OUTCOME) != ACCEPTED)
    return publish(run.spark, name, accepted, schema), quarantine_rows(others.withColumnRenamed(OUTCOME, "failure_rule"), dataset)


def _count_rows(tables: dict[str, DataFrame], value: str, extra=None) -> DataFrame:
    out = None
    for name, df in tables.items():
        cols = [F.lit(name).alias("dataset"), F.count(F.lit(1)).cast("bigint").alias(value)]
        part = df.agg(*cols[1:]).select(cols[0], value)
        if extra is not None:
            part = part.select("*", *extra(name))
        out = part if out is None else out.unionByName(part)
    return out


def ingest_bronze(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    lake: Lake,
    ingested_at_utc: str | None = None,
    run: Run | None = None,
    allow_empty: bool = False,
) -> tuple[Run, DataFrame]:
    """Land the raw tables as Bronze under one run timestamp.

    Rows are counted while they are written (an observed metric of the
    write, not a separate scan). The run fails, naming the dataset, when an
    input has no rows, unless ``allow_empty``; nothing is published then. Returns the run and a
    summary with the rows and columns of each Bronze table.
    """
    ts = ingested_at_utc or run_timestamp()
    run = run or Run(spark, lake, ts)
    counts: dict[str, int] = {}
    paths: dict[str, tuple[str, T.StructType]] = {}
    for ds in DATASETS:
        name = f"bronze_{ds.name}"
        observation = Observation(name)
        df = bronze(raw[ds.name], ds, ts)
        path = lake.path("bronze", name)
        write_parquet(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
        counts[ds.name] = observation.get["rows"]
        paths[name] = (path, df.schema)
    empty = [name for name, n in counts.items() if n == 0]
    if empty and not allow_empty:
        raise EmptyInput(f"input dataset {empty[0]!r} has no rows")
    for name, (path, schema) in paths.items():
        run.tables[name] = path
        run.schemas[name] = schema
        publish(spark, name, path, schema)
    run.record(paths)
    summary = spark.createDataFrame(
        [(ds.name, counts[ds.name], len(bronze_columns(ds))) for ds in DATASETS],
        "dataset string, bronze_records bigint, column_count int",
    )
    return run, summary


def validate_silver(
    run: Run,
    bronze_tables: dict[str, DataFrame] | None = None,
    early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS,
) -> DataFrame:
    """Validate Bronze into six Silver tables and the quarantine; publish them all.

    Returns one row per dataset with its Silver rows and quarantine rows.
    """
    bronze_tables = bronze_tables or run.bronze()

    layer = build_silver(bronze_tables, early_window_days)
    written, rejected = {}, []
    for ds in DATASETS:
        if ds.name in VALIDATED:
            written[ds.name], others = write_outcomes(run, layer.outcomes(ds.name), ds.name)
            layer.use_stored(ds.name, written[ds.name])
            rejected.append(others)
        else:
            written[ds.name] = write_table(run, layer.table(ds.name), "silver", f"silver_{ds.name}")
    quarantine = write_table(run, reduce(DataFrame.unionByName, rejected), "quarantine", "quarantine_records")
    run.record([*(f"silver_{name}" for name in written), "quarantine_records"])
    q_counts = quarantine.groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("quarantine_rows"))
    summary = _count_rows(written, "silver_records").join(q_counts, "dataset", "left")
    return summary.select(
        "dataset", "silver_records", F.coalesce("quarantine_rows", F.lit(0)).cast("bigint").alias("quarantine_rows")
    )


def gold_frames(
    spark: SparkSession,
    bronze_tables: Mapping[str, DataFrame],
    silver: Mapping[str, DataFrame],
    quarantine: Callable[[], DataFrame],
    weights: tuple[float, float, float] = G.DEFAULT_WEIGHTS,
) -> Mapping[str, DataFrame]:
    """The four Gold reports as lazy DataFrames, each planned when it is first asked for."""
    make = {
        "gold_trial_enrolment": lambda: G.trial_enrolment(silver["studies"], silver["subjects"]),
        "gold_visit_compliance": lambda: G.visit_compliance(silver["visits"]),
        "gold_site_operational_risk": lambda: G.site_operational_risk(
            silver["sites"], silver["subjects"], silver["visits"], silver["protocol_deviations"], weights
        ),
        "gold_data_quality_audit": lambda: G.data_quality_audit(spark, bronze_tables, silver, quarantine()),
    }
    return LazyTables(make, lambda name: make[name]())


def write_report(run: Run, name: str, df: DataFrame) -> DataFrame:
    """Write one Gold report as Parquet and as headed CSV in report order, and publish it."""
    table = write_table(run, df, "gold", name)
    csv_path = run.lake.csv_path(name)
    export_csv(G.report_order(name, table), csv_path)
    run.csv_exports[name] = csv_path
    return table


def build_gold(run: Run) -> DataFrame:
    """Build, write, export and publish the four Gold reports.

    Reads the run's Bronze, Silver and quarantine tables only, so it can run
    alone over stored ones (``open_run``).
    Each report is written as Parquet and as headed CSV in its report order.
    Returns one row per table with its row count.
    """
    spark = run.spark
    frames = gold_frames(spark, run.bronze(), run.silver_tables(), lambda: run.table("quarantine_records"))
    written = {name: write_report(run, name, df) for name, df in frames.items()}
    run.record(written)
    out = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("records")).select(F.lit(name).alias("table_name"), "records")
        out = part if out is None else out.unionByName(part)
    return out


def full_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    lake: Lake,
    ingested_at_utc: str | None = None,
    early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS,
) -> Run:
    """Rebuild Bronze, Silver, quarantine and Gold from every raw batch."""
    run, _ = ingest_bronze(spark, raw, lake, ingested_at_utc)
    validate_silver(run, early_window_days=early_window_days)
    build_gold(run)
    return run


def read_gold_export(run: Run, name: str) -> DataFrame:
    """Read a Gold CSV export back with the report's declared types."""
    return read_csv_export(run.spark, run.csv_exports[name], GOLD_SCHEMAS[name])


def file_outcomes(run: Run) -> DataFrame:
    """Per landed file: its Bronze lines, the Silver rows from it and its quarantine rows."""
    file = ["dataset", "source_file", "ingestion_date"]
    layers = {"bronze_records": run.bronze(), "silver_records": run.silver_tables()}
    counted = [
        df.groupBy(F.lit(name).alias("dataset"), "source_file", "ingestion_date").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_layer", F.lit(layer))
        for layer, tables in layers.items() for name, df in tables.items()
    ]
    quarantined = run.table("quarantine_records").groupBy(*file).agg(F.count(F.lit(1)).alias("_rows"))
    counted.append(quarantined.withColumn("_layer", F.lit("quarantine_rows")))
    return reduce(DataFrame.unionByName, counted).groupBy(*file).agg(*[
        F.coalesce(F.sum(F.when(F.col("_layer") == layer, F.col("_rows"))), F.lit(0)).cast("bigint").alias(layer)
        for layer in (*layers, "quarantine_rows")
    ])


def catalog(run: Run) -> DataFrame:
    """Every table the run published, with its layer and row count."""
    out = None
    for name in run.tables:
        if name.startswith("bronze_"):
            layer = "bronze"
        elif name.startswith("silver_"):
            layer = "silver"
        elif name.startswith("gold_"):
            layer = "gold"
        elif name == "quarantine_records":
            layer = "quarantine"
        else:
            continue
        part = run.spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("records")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "records"
        )
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "EmptyInput",
    "GOLD_TABLES",
    "Run",
    "VALIDATED",
    "build_gold",
    "catalog",
    "file_outcomes",
    "full_refresh",
    "gold_frames",
    "ingest_bronze",
    "open_run",
    "read_gold_export",
    "stage_table",
    "stager",
    "validate_silver",
    "write_report",
    "write_table",
]
