"""SparkSession setup for the jobs. These settings affect speed and memory use, never results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Choose broadcast joins from AQE runtime statistics only, never from size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Seen IDs are never evicted from streaming state, so store them on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoints that no DataFrame references. Streaming jobs rely on this cleanup.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so per-query planning overhead adds up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_submit_session() -> SparkSession:
    """Return a session using the master and configuration from ``spark-submit`` or its defaults."""
    return (
        SparkSession.builder.appName("stockpot").config(map=_SPARK_CONF).getOrCreate()
    )


def get_local_session(cores: int | str = "*", memory: str = "4g") -> SparkSession:
    """Return a local session with one shuffle partition per core and the Spark UI disabled."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config(map=_SPARK_CONF)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return spark


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit parallel file listing to one task per core instead of one per folder."""
    parallelism = spark.sparkContext.defaultParallelism
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
