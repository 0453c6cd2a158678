"""Sinks: immutable Parquet snapshots, named views and CSV exports.

Every layer table is written once per run into its own snapshot folder
(``<root>/<layer>/<table>/run=<run id>``), and the table name is then
re-pointed at the new snapshot. Readers of the name see only the newest
output, so a rerun replaces the earlier result, yet no earlier file is ever
deleted: a failed or partial run leaves the published tables untouched, and
old snapshots can be expired by the storage's own retention policy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.sources.lineage import run_id as _new_run_id


@dataclass
class Lake:
    """Where one run writes its layers."""

    root: str
    run_id: str = field(default_factory=_new_run_id)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}/run={self.run_id}"

    def csv_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/exports/{table}/run={self.run_id}"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session names none: intermediate tables must live on
    storage every executor can reach, never on a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return root.rstrip("/")


def default_lake(spark: SparkSession, name: str = "clinlake") -> Lake:
    """A fresh run of the lake kept under the session's shared scratch folder."""
    return Lake(f"{scratch_root(spark)}/{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever storage it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a snapshot folder. The folder is new, so nothing is overwritten."""
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# How many files a task writes side by side before Spark sorts its rows by their folder.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_parts(df: DataFrame, path: str, column: str) -> None:
    """Write a snapshot with a folder per value of ``column``, which has few values, without sorting the rows."""
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "16")
    try:
        write_parquet(df, path, [column])
    finally:
        conf.set(OPEN_FILES, before)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet snapshot, with its known schema when given.

    A known schema spares the job that would read file footers to infer it.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def publish(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Point the session name ``name`` at the Parquet snapshot in ``path``."""
    df = read_snapshot(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df


# Outer white space is data (a padded visit name is its own value), so it is
# neither stripped when writing, which Spark's CSV writer does by default,
# nor when reading.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands for quoted empty text while a file is read; the reader would make it null.
EMPTY_TEXT = "\ue000empty\ue000"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV, keeping nulls distinct from empty text.

    Null is written as an empty field and empty text as ``""``; fields with
    separators, quotes or line breaks are quoted. The row order of ``df`` is
    kept across the part files, which are numbered in that order.
    """
    (
        df.write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its declared column types; null and empty text stay apart."""
    table = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("emptyValue", EMPTY_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    text = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return table.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in text})
