"""Named tables that outlive a session.

Every job writes new snapshots. Which snapshot of a table is current is
recorded here: one small row per table and job, appended to
``<root>/catalog``. All tables of a job are recorded in one append, after
they are complete, so a failed job leaves the earlier tables in place. A new
session that knows only the root finds every table by its name.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.sources.lineage import run_timestamp
from clinlake.sources.sinks import path_exists

RECORD = "table_name string, recorded_at_utc string, path string, schema string"

Snapshot = tuple[str, T.StructType]


def record_tables(spark: SparkSession, root: str, snapshots: Mapping[str, Snapshot]) -> None:
    """Make the given snapshots (path and schema) the current ones of their tables."""
    now = run_timestamp()
    rows = [(name, now, path, schema.json()) for name, (path, schema) in snapshots.items()]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(_folder(root))


def current_tables(spark: SparkSession, root: str) -> dict[str, Snapshot]:
    """The current snapshot of every table stored under ``root``; one row per table is collected."""
    if not path_exists(spark, _folder(root)):
        return {}
    latest = spark.read.schema(RECORD).parquet(_folder(root)).groupBy("table_name").agg(
        F.max_by(F.struct("path", "schema"), F.struct("recorded_at_utc", "path")).alias("current")
    )
    return {
        row["table_name"]: (row["current"]["path"], T.StructType.fromJson(json.loads(row["current"]["schema"])))
        for row in latest.collect()
    }


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/catalog"
