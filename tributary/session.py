"""A Spark session configured for the pipeline's jobs.

Adaptive query execution re-plans joins and aggregations at run time: a
side measured small is broadcast, skewed join partitions of a hot key are
split, and shuffle partitions are coalesced to their real size.  Times are
zone-free, so the session time zone is pinned to UTC for file modification
times, which are instants.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


# Settings for inputs of many terabytes on a large cluster: enough initial
# shuffle partitions that none has to spill heavily (AQE coalesces the ones
# that end up small), larger scan splits, and skew splitting for hot keys.
LARGE_CLUSTER = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": str(512 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int = 200,
    app: str = "tributary",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the pipeline's settings; ``extra`` (for example
    :data:`LARGE_CLUSTER`) overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
