"""Bronze: raw lines as text, with batch lineage and one run timestamp.

Landing is a narrow projection of each raw line: null tokens become null,
the batch date is read from the file path and the run's timestamp is
stamped on. Nothing is dropped, merged or trimmed, so it never shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.cleaning import NULL_TOKENS, null_tokens_to_null
from clinlake.schemas import BY_NAME, DATASETS, Dataset
from clinlake.sources.lineage import batch_date_from_path
from clinlake.sources.tables import LazyTables, read_raw_table


def bronze(raw: DataFrame, dataset: str | Dataset, ingested_at_utc: str, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Land the raw rows of one dataset in Bronze shape."""
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    cols = [null_tokens_to_null(c, tokens).alias(c) for c in ds.columns]
    cols.append(F.col("source_file"))
    if ds.has_line_numbers:
        cols.append(F.col("source_line"))
    cols.append(batch_date_from_path("source_file").alias("ingestion_date"))
    cols.append(F.lit(ingested_at_utc).alias("ingested_at_utc"))
    return raw.select(*cols)


def bronze_tables(spark: SparkSession, source_dir: str, ingested_at_utc: str) -> Mapping[str, DataFrame]:
    """Bronze frames of all six datasets from the landed tables in ``source_dir``."""
    return LazyTables(
        [ds.name for ds in DATASETS],
        lambda name: bronze(read_raw_table(spark, source_dir, name), name, ingested_at_utc),
    )


def batch_dates(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct ``source_file`` of the given tables, with its batch date."""
    paths = None
    for df in raw_tables.values():
        part = df.select("source_file")
        paths = part if paths is None else paths.unionByName(part)
    return paths.distinct().select("source_file", batch_date_from_path("source_file").alias("ingestion_date"))
