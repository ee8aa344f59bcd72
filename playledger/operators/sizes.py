"""DataFrame size estimates, and the broadcast and partitioning decisions based on them."""

from __future__ import annotations

from functools import reduce
from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's default minimum file split size, and the smaller size at which a parse or write task already pays off.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_BYTES_PER_TASK = 200 * 1024
# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 4
MIN_STORED_BYTES_PER_TASK = 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. For stored data, this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources. Unlike ``estimated_bytes``, this sums the sides of a join.

    A source whose size Spark does not know counts as empty.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(
        size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()
    )


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that scales with the source size, keeping the data per task bounded."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(source_bytes(df) / _target_bytes_per_task(df)),
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= broadcast_limit(df)


def broadcast_if_small(
    df: DataFrame, n_bytes: int, threshold: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within ``threshold``, which defaults to the session's.

    Above the threshold, the join is shuffled as usual. Spark overestimates the size of derived DataFrames,
    and without a hint would prefer to broadcast a far larger side that is well compressed on disk.
    """
    return F.broadcast(df) if n_bytes <= (threshold or broadcast_limit(df)) else df


def repartition_if_small(df: DataFrame, n_bytes: int, *keys: Column | str) -> DataFrame:
    """Repartition a small input that would leave most cores idle during expensive work. Large inputs are unchanged."""
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 2 * ceil(n_bytes / MIN_SPLIT_BYTES)
        else df
    )


def split_scan_by_key(df: DataFrame, key: str) -> DataFrame:
    """Split a file scan into partitions small enough to sort in memory, without a shuffle.

    A well-compressed file split can decompress to gigabytes. In that case several tasks read it, each
    keeping one hash bucket of the key. The bucket count depends on the split size, not the table size.
    Anything other than a plain file scan is returned unchanged, as recomputing it might give different rows.
    """
    if not _is_plain_scan(df._jdf.queryExecution().optimizedPlan()):
        return df
    n_bytes = source_bytes(df)
    bytes_per_task = _target_bytes_per_task(df)
    n_buckets = (
        ceil(n_bytes / bytes_per_task / max(1, df.rdd.getNumPartitions()))
        if n_bytes > bytes_per_task
        else 1
    )
    if n_buckets == 1:
        return df
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
    return reduce(DataFrame.union, (df.filter(bucket == i) for i in range(n_buckets)))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if it is disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _target_bytes_per_task(df: DataFrame) -> int:
    """Return the on-disk size that yields about one shuffle partition of the session's advisory size."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    n_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(MIN_STORED_BYTES_PER_TASK, n_bytes // SHUFFLE_EXPANSION_FACTOR)


def _is_plain_scan(plan: JavaObject) -> bool:
    if (
        plan.nodeName() not in ("LogicalRelation", "Project", "Filter", "Union")
        or not plan.deterministic()
    ):
        return False
    children = plan.children()
    return all(_is_plain_scan(children.apply(i)) for i in range(children.size()))
