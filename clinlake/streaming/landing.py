"""Continuous Bronze landing of visit batch files.

New CSV files under ``<landing_root>/visits/`` are picked up by a Structured
Streaming file source. The source only discovers files: it is a
``binaryFile`` scan that selects the path alone, so file contents are not
read by it. Each micro-batch then reads its own files with the batch CSV
reader (header grouping, so files with extra or missing columns align by
name, and exact line numbers), lands them as Bronze, and writes them into
the table folder.

Exactly once: the stream's checkpoint records which files each micro-batch
owns before the batch runs, and a restarted query replays an unfinished
batch with the same id and the same files. A batch is written into a fresh
attempt folder under ``_attempts/`` (ignored by readers, since its name
starts with an underscore) and then renamed in one step to
``batch=<id>``. A replayed batch whose ``batch=<id>`` folder already exists
is skipped, so no line is ever landed twice and none is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinlake.plans.bronze import bronze
from clinlake.schemas import BY_NAME, bronze_columns, bronze_schema
from clinlake.sources.csv_files import read_csv_dataset
from clinlake.sources.lineage import run_timestamp
from clinlake.sources.sinks import path_exists

VISITS = BY_NAME["visits"]

# Most files in a micro-batch. Reading and publishing a micro-batch has a fixed cost, far above that of
# a small file, so it takes all files that wait; the limit bounds the paths that the driver holds.
FILES_PER_TRIGGER = 1000

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    return fs.rename(s, d)


def land_files(
    spark: SparkSession,
    paths: list[str],
    landing_root: str,
    table_dir: str,
    batch_name: str,
) -> bool:
    """Land the given visit files as one Bronze batch folder, at most once.

    Returns False when ``batch_name`` was landed before.
    """
    table_dir = table_dir.rstrip("/")
    target = f"{table_dir}/batch={batch_name}"
    if path_exists(spark, target):
        return False
    raw = read_csv_dataset(spark, landing_root, VISITS, paths=paths)
    landed = bronze(raw, VISITS, run_timestamp())
    attempt = f"{table_dir}/_attempts/{batch_name}-{uuid.uuid4().hex}"
    landed.write.mode("errorifexists").parquet(attempt)
    if not _rename(spark, attempt, target) and not path_exists(spark, target):
        raise RuntimeError(f"could not publish landed batch {batch_name} to {target}")
    return True


def start_visit_landing(
    spark: SparkSession,
    landing_root: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the landing stream; returns the running query.

    ``available_now`` processes every file present at start (in micro-batches
    of ``files_per_trigger`` files) and then stops; otherwise the query keeps
    polling, every ``processing_time`` if given.
    """
    folder = f"{landing_root.rstrip('/')}/{VISITS.name}"
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        # By default the source skips files a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .load(folder)
        .select("path")
    )

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per file of this micro-batch, bounded by files_per_trigger.
        paths = [r["path"] for r in batch.collect()]
        if paths:
            land_files(spark, paths, landing_root, table_dir, f"{batch_id:012d}")

    writer = files.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed Bronze visits: every published batch folder."""
    schema = bronze_schema(VISITS)
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_dir)
        .parquet(f"{table_dir.rstrip('/')}/batch=*")
        .select(*bronze_columns(VISITS))
    )
