"""Global 1-based ranks without gathering all rows into one task.

A rank over a whole table (every site by risk, every study name) needs a
total order across partitions. A window without ``partitionBy`` would move
every row into one task, so instead the rows are sorted and written once
(Spark range-partitions the sort, and each task writes its range to part
files whose names follow the range order), then read back: the rank of a row
is the number of rows in the splits before its split, plus its position in
its own split. Only one small row per split is aggregated centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], rank_column: str, work_path: str) -> DataFrame:
    """``df`` with ``rank_column`` (int, 1-based) by ``order``, which must be total."""
    spark: SparkSession = df.sparkSession
    df.orderBy(*order).write.mode("errorifexists").parquet(work_path)
    back = spark.read.schema(df.schema).parquet(work_path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    splits = back.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_row_id")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    ranked = back.join(offsets.select("_file", "_block", "_offset", "_first_row_id"), ["_file", "_block"])
    rank = (F.col("_offset") + F.col("_row_id") - F.col("_first_row_id") + F.lit(1)).cast("int")
    return ranked.withColumn(rank_column, rank).drop("_file", "_block", "_row_id", "_offset", "_first_row_id")
