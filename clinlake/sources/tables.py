"""Landed raw tables: one Parquet table per dataset, every data column text.

A landed table already carries its file lineage (``source_file`` and, where
row order matters, ``source_line``). Only the columns a dataset needs are
selected, so the Parquet scan reads nothing else; columns that the landed
files lack (a feed that never carried them) are added as nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.schemas import BY_NAME, Dataset, raw_schema


def table_path(source_dir: str, dataset: str) -> str:
    return f"{source_dir.rstrip('/')}/{dataset}.parquet"


def conform(df: DataFrame, ds: Dataset) -> DataFrame:
    """Select the dataset's raw columns in order, adding absent ones as null."""
    have = set(df.columns)
    cols = []
    for c in ds.columns:
        cols.append(F.col(c).cast("string").alias(c) if c in have else F.lit(None).cast("string").alias(c))
    cols.append(F.col("source_file").cast("string").alias("source_file"))
    if ds.has_line_numbers:
        if "source_line" in have:
            cols.append(F.col("source_line").cast("bigint").alias("source_line"))
        else:
            cols.append(F.lit(None).cast("bigint").alias("source_line"))
    return df.select(*cols)


def read_raw_table(spark: SparkSession, source_dir: str, dataset: str | Dataset) -> DataFrame:
    """Read the landed table of one dataset from ``source_dir``.

    The declared schema spares a footer-reading job; columns a landed table
    lacks come back as nulls.
    """
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    return conform(spark.read.schema(raw_schema(ds)).parquet(table_path(source_dir, ds.name)), ds)


class LazyTables(Mapping):
    """Named tables, each opened or planned when it is first asked for.

    A job that needs two of six tables then runs where only those two exist.
    """

    def __init__(self, names: Iterable[str], make: Callable[[str], DataFrame]) -> None:
        self._names = tuple(names)
        self._make = cache(make)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._make(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
