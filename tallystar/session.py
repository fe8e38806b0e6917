"""SparkSession configuration and tuning for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Parquet data expands to several times its size in a shuffle. The partition count is capped because
# the overhead of tracking partitions eventually outweighs the cost of spilling.
_PARQUET_BYTES_PER_PARTITION = 32 << 20
_MAX_PARTITIONS = 200_000

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Runtime defaults, applied unless already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    _SKEW_JOIN_KEY: "true",
    # Prefer shuffled hash join to sort-merge join when every partition is small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Order lines compress to a few bytes each, so 1 MB justifies its own task, and larger files
    # should only be broadcast based on runtime statistics.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with this library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        set_default_conf(spark, key, value)
    return spark


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Allow adaptive query execution (AQE) to split skewed joins even if that adds a shuffle.

    By default, Spark skips this optimization when a downstream aggregation could reuse the join's
    partitioning, as happens when joining on the order key and then counting distinct orders.
    """
    set_default_conf(spark, _SKEW_JOIN_KEY, "true")


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the Parquet input size, unless already set.

    AQE coalesces small partitions but never increases the partition count.
    """
    required_partitions = input_bytes // _PARQUET_BYTES_PER_PARTITION
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    if configured_partitions is None and required_partitions > get_shuffle_partitions(
        spark
    ):
        set_default_conf(
            spark,
            _INITIAL_PARTITIONS_KEY,
            str(min(required_partitions, _MAX_PARTITIONS)),
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
