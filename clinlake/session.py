"""Session settings suited to this workload."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes (broadcasting a side
# only when it is proven small), splits skewed join partitions such as a hub
# site's, and coalesces small shuffle partitions. Dates are kept in UTC.
# Shuffle partitions start high and are coalesced at run time to about the
# advisory size, so a partition of the largest table (visits) fits a task's
# memory without spilling at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def shuffle_partitions(total_cores: int, per_core: int = 3) -> int:
    """A starting shuffle width for a cluster: a few partitions per core.

    Adaptive execution then merges small ones, so erring high is cheap.
    """
    return max(1, total_cores * per_core)


def configure(builder: SparkSession.Builder, total_cores: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder.

    With ``total_cores`` the shuffle width is set from it as well.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if total_cores is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions(total_cores)))
    return builder
