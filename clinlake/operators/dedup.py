"""Deduplication policies.

``keep_first``: one row per key, the first in a given total order; later rows
are dropped. It is an aggregate (``min_by`` over a struct of the order
columns), so each task pre-reduces its share of a hot key before the shuffle.

``reject_all_copies``: see ``clinlake.operators.keys.with_key_count``; every
row of a repeated key fails, none survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list[Column]) -> Column:
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])


def keep_first(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key`` value: the row that sorts first by ``order``.

    ``order`` must be a total order within a key (for example source file and
    line), so the survivor does not depend on partitioning. Null keys form
    one group of their own.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(F.col(key).alias("_k")).agg(F.min_by(row, _order_struct(order)).alias("_row"))
    return agg.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
