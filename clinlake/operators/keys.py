"""Key operators: foreign-key lookups and repeated-key counts.

Both are written as an aggregate to one row per key followed by an equi-join,
never as a window over the raw rows: the aggregate is combined map-side, so
a key that holds a large share of the rows (a hub site, the null key) costs
one row per task before the shuffle. The join is left to the planner, which
broadcasts the key side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins,
splitting skewed partitions under adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_keys(parent: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``."""
    return parent.select(F.col(key)).where(F.col(key).isNotNull()).distinct()


# Join partitions over which rows with a null key are spread.
NULL_KEY_BUCKETS = 1024


def _salt(df: DataFrame, buckets: int, columns: list[str] | None = None) -> Column:
    """A join key for a row without one, the same whenever the row is computed."""
    if columns is None:
        columns = [df.columns[0]] + [c for c in ("source_file", "source_line") if c in df.columns]
    return F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("string"))


def with_key_match(
    df: DataFrame, key: str, parent_keys: DataFrame, parent_key: str, flag: str,
    null_buckets: int = NULL_KEY_BUCKETS,
    salt_columns: list[str] | None = None,
) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` equals some ``parent_key``.

    Comparison is plain equality, so a null key never matches. ``parent_keys``
    must hold each key at most once (see ``distinct_keys``), which keeps the
    left join from multiplying rows.

    Rows with a null key can match nothing, yet a shuffled join would send
    them all to the one partition of the null value; when a large share of
    the rows lacks the key that partition becomes the bottleneck. Their join
    key is therefore replaced by one of ``null_buckets`` salt values hashed
    from ``salt_columns`` (default: the first column and the file lineage,
    which identify a landed row and are read anyway), so a retried task
    routes each row the same way; the join condition still requires the
    real key to be present.
    """
    tmp = f"_{flag}_key"
    marker = f"_{flag}_hit"
    join_key = f"_{flag}_join_key"
    right = parent_keys.select(F.col(parent_key).alias(tmp), F.lit(True).alias(marker))
    left = df.withColumn(join_key, F.coalesce(F.col(key), _salt(df, null_buckets, salt_columns)))
    joined = left.join(right, (left[join_key] == right[tmp]) & left[key].isNotNull(), "left")
    return joined.withColumn(flag, F.coalesce(F.col(marker), F.lit(False))).drop(tmp, marker, join_key)


def key_counts(df: DataFrame, key: str, count: str = "copies") -> DataFrame:
    """Rows per value of ``key``, null counting as one value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count))


def with_key_count(df: DataFrame, key: str, count: str = "copies", null_buckets: int = NULL_KEY_BUCKETS) -> DataFrame:
    """Add ``count``: how many rows of ``df`` share this row's text ``key``, null counting as one value."""
    tmp, join_key = f"_{count}_key", f"_{count}_join_key"
    counts = key_counts(df, key, count)
    # The count of the null key stands under every salt value, so that its rows need not meet in one task.
    salts = F.expr(f"transform(sequence(0, {null_buckets - 1}), i -> concat('\\0', i))")
    counts = counts.select(count, F.explode(F.when(F.col(key).isNull(), salts).otherwise(F.array(key))).alias(tmp))
    rows = df.withColumn(join_key, F.coalesce(F.col(key), _salt(df, null_buckets)))
    return rows.join(counts, rows[join_key] == counts[tmp], "left").drop(tmp, join_key)
