"""Incremental Silver visits: merge one Bronze batch at a time.

A full rebuild validates every visit version ever landed. When batches
arrive one at a time (one ``ingestion_date`` each) it is cheaper to validate
only the new batch and merge its valid rows into the existing Silver visits
by ``visit_id``. Version precedence (late-flagged first, then earliest
landing order) is a total order, so the winner of a visit id is the minimum
over all its versions whatever the arrival order, and merging batch after
batch gives exactly the table a rebuild over all input gives.

The merge state lives in one folder:

* ``log/``: one row per merged batch (``batch``, ``seq``, ``merge_dir``),
  appended after the batch's outputs are complete.
* ``<merge_dir>/files/``: the source files that the merge took in. Rows of
  files merged before are skipped, so rerunning a batch changes nothing, and
  a file that arrives later for the same date is merged like any other.
* ``<merge_dir>/winners/``: the batch's best version of each visit id it
  holds, with ``versions``, the number of its valid versions.
* ``<merge_dir>/quarantine/``: the visits quarantine rows the batch added.

A merge writes in proportion to its batch, never to the table. The current
table is the best of all stored winners per visit id, found when it is read;
``compact`` stores it as one set of winners, so that reading stays cheap
after many batches. Outputs of a merge that crashed before its log row was
written are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators.rules import accepted
from clinlake.plans.silver import (
    DEFAULT_EARLY_WINDOW_DAYS,
    DUPLICATE_VISIT_ID,
    flag_visits,
    quarantine_rows,
    rule_failures,
    visit_precedence,
)
from clinlake.schemas import BY_NAME, QUARANTINE_SCHEMA, bronze_columns
from clinlake.sources.sinks import path_exists, write_parquet

VISIT_COLUMNS = bronze_columns(BY_NAME["visits"])
NULL_BATCH = "__undated__"
COMPACTED = "__compacted__"

_VISIT_TYPES = {"scheduled_date": T.DateType(), "actual_date": T.DateType(),
                "is_late_arriving": T.BooleanType(), "source_line": T.LongType()}
TABLE_SCHEMA = T.StructType(
    [T.StructField(c, _VISIT_TYPES.get(c, T.StringType())) for c in VISIT_COLUMNS]
    + [T.StructField("versions", T.LongType())]
)

LOG_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("merge_dir", T.StringType(), False),
])

FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def batch_label(ingestion_date: str | None) -> str:
    """The log name of a batch; files outside any batch folder form one batch."""
    return NULL_BATCH if ingestion_date is None else ingestion_date


def _precedence_key() -> Column:
    """Sortable struct of a version's precedence, smallest wins."""
    return F.struct(*[rank.alias(f"_o{i}") for i, rank in enumerate(visit_precedence())])


class VisitMerge:
    """Merge state of Silver visits kept under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.log_dir = f"{self.state_dir}/log"
        self._rows: list | None = None

    def log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_dir):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)

    def _log_rows(self) -> list:
        # One small row per merged batch: the number of batches, not of visits.
        # Read once per object; a state folder has one writer at a time.
        if self._rows is None:
            self._rows = [tuple(r) for r in self.log().orderBy("seq").collect()]
        return [dict(zip(("batch", "seq", "merge_dir"), r)) for r in self._rows]

    def merged_batches(self) -> list[str]:
        return [r["batch"] for r in self._merges()]

    def _merges(self) -> list[dict]:
        return [r for r in self._log_rows() if r["batch"] != COMPACTED]

    def _read(self, rows: list[dict], folder: str, schema: T.StructType) -> DataFrame:
        if not rows:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{r['merge_dir']}/{folder}" for r in rows])

    def _winners(self) -> DataFrame:
        """The stored winners of every merge since the last compaction, which is one itself."""
        rows = self._log_rows()
        start = max((i for i, r in enumerate(rows) if r["batch"] == COMPACTED), default=0)
        return self._read(rows[start:], "winners", TABLE_SCHEMA)

    def table(self) -> DataFrame:
        """The current Silver visits, with ``versions``."""
        return best_versions(self._winners())

    def silver_visits(self) -> DataFrame:
        return self.table().select(*VISIT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every visits quarantine row appended by the logged merges."""
        return self._read(self._merges(), "quarantine", QUARANTINE_SCHEMA)

    def merged_files(self) -> DataFrame:
        """``source_file`` of every file merged so far."""
        return self._read(self._merges(), "files", FILES_SCHEMA)

    def _next(self) -> tuple[int, str]:
        rows = self._log_rows()
        seq = rows[-1]["seq"] + 1 if rows else 0
        return seq, f"{self.state_dir}/merges/seq={seq:06d}-{uuid.uuid4().hex[:8]}"

    def _log_merge(self, label: str, seq: int, merge_dir: str) -> None:
        self.spark.createDataFrame([(label, seq, merge_dir)], LOG_SCHEMA).write.mode("append").parquet(self.log_dir)
        self._rows = [*self._rows, (label, seq, merge_dir)]

    def compact(self) -> None:
        """Store the current table as one set of winners; the results stay the same."""
        seq, merge_dir = self._next()
        write_parquet(self.table(), f"{merge_dir}/winners")
        self._log_merge(COMPACTED, seq, merge_dir)

    def merge(
        self,
        bronze_batch: DataFrame,
        ingestion_date: str | None,
        valid_subjects: DataFrame,
        known_sites: DataFrame,
        early_window_days: int = DEFAULT_EARLY_WINDOW_DAYS,
    ) -> bool:
        """Validate a batch's new files and merge them; returns False if there are none."""
        bronze_batch = bronze_batch.join(self.merged_files(), "source_file", "left_anti").select(*bronze_batch.columns)
        if bronze_batch.isEmpty():
            return False
        seq, merge_dir = self._next()

        def stage(name: str, df: DataFrame) -> DataFrame:
            write_parquet(df, f"{merge_dir}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{merge_dir}/{name}")

        write_parquet(bronze_batch.select("source_file").distinct(), f"{merge_dir}/files")
        flagged = stage("flagged", flag_visits(bronze_batch, valid_subjects, known_sites, early_window_days))
        valid = accepted(flagged).select(*VISIT_COLUMNS, F.lit(1).cast("bigint").alias("versions"))
        winners = stage("winners", best_versions(valid))
        stored = self._winners()
        earlier = stage("earlier", best_versions(stored.join(*_same_visit(stored, winners), "left_semi")))
        quarantine = rule_failures(flagged, "visits").unionByName(
            quarantine_rows(newly_superseded(valid, winners, earlier), "visits", DUPLICATE_VISIT_ID)
        )
        write_parquet(quarantine, f"{merge_dir}/quarantine")
        self._log_merge(batch_label(ingestion_date), seq, merge_dir)
        return True


def best_versions(versions: DataFrame) -> DataFrame:
    """The best row of each visit id by precedence, with the sum of ``versions``."""
    row = F.struct(*VISIT_COLUMNS)
    best = versions.groupBy("visit_id").agg(
        F.sum("versions").alias("versions"), F.min_by(row, _precedence_key()).alias("_best")
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in VISIT_COLUMNS], "versions")


def _same_visit(left: DataFrame, right: DataFrame) -> tuple[DataFrame, Column]:
    """The visit ids of ``right`` and the condition that joins ``left`` to them; null ids match."""
    ids = right.select(F.col("visit_id").alias("_visit"))
    return ids, left["visit_id"].eqNullSafe(ids["_visit"])


def newly_superseded(valid: DataFrame, winners: DataFrame, earlier: DataFrame) -> DataFrame:
    """The versions that a batch adds to the superseded ones.

    These are the batch's ``valid`` rows whose visit id now has two or more
    versions, and the one ``earlier`` version of a visit id that the batch
    repeats for the first time.
    """
    repeated = winners.where("versions > 1").unionByName(earlier)
    return valid.join(*_same_visit(valid, repeated), "left_semi").unionByName(earlier.where("versions = 1"))


def batches_in_order(bronze_visits: DataFrame) -> list[str | None]:
    """Distinct batch dates of a Bronze table, in date order with undated last.

    One row per batch reaches the driver, never a data row.
    """
    dates = [r[0] for r in bronze_visits.select("ingestion_date").distinct().collect()]
    return sorted([d for d in dates if d is not None]) + ([None] if None in dates else [])


def batch_rows(bronze_visits: DataFrame, ingestion_date: str | None) -> DataFrame:
    col = F.col("ingestion_date")
    return bronze_visits.where(col.isNull() if ingestion_date is None else col == F.lit(ingestion_date))
