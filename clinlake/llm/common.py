"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clinlake.sources.sinks import scratch_root

# A word is a run of anything but ASCII white space, which is also how bytes.split() cuts.
WORD = r"[^\x20\x09-\x0D]+"

# Whether Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's shared checkpoint folder and go on from there.

    A table used more than once is then computed once, and a lost executor
    costs a read of its files, not the work behind them. Spark removes the
    files when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.

    The shuffles behind the stored table are of no more use, so their files are
    removed at once and don't add up on the executors' disks.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for frames made under it, hence the select.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in batch.column(name).cast(pa.binary()).to_pylist()]


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: T.StructType, at_once: int | None = None
) -> DataFrame:
    """Apply ``work`` to each Arrow batch, or to ``at_once`` rows of it at a time; it returns the new columns by name."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = at_once or max(batch.num_rows, 1)
            for start in range(0, batch.num_rows, step):
                columns = work(batch.slice(start, step))
                yield pa.RecordBatch.from_arrays(
                    [_array(columns[field.name], field.type) for field in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def with_columns(df: DataFrame, **columns: T.DataType) -> T.StructType:
    """The schema of ``df`` with more columns; a column of the same name is replaced."""
    kept = [f for f in df.schema.fields if f.name not in columns]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in columns.items()])


def unnamed_mark() -> Column:
    """A hash of the text where ``doc_id`` is null, else null: documents without an id are told apart by their text."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def attach(documents: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Join what was ``found`` per ``doc_id`` and ``unnamed`` (see :func:`unnamed_mark`) to the documents."""
    other = found.withColumnsRenamed({"doc_id": "_found_key", "unnamed": "_found_mark"})
    same = F.col("doc_id").eqNullSafe(F.col("_found_key")) & unnamed_mark().eqNullSafe(F.col("_found_mark"))
    return documents.join(other, same, how).drop("_found_key", "_found_mark")
