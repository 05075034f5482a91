"""A Spark session configured for marketplace jobs at scale.

Adaptive execution re-plans joins from measured sizes (broadcasting only
what turns out small), splits skewed shuffle partitions of hot listings or
buyers, and coalesces small partitions; the shuffle partition count is then
an upper bound sized to the data, not a fixed guess.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every marketplace job expects.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def marketplace_session(app_name: str = "marketspark", shuffle_partitions: int | None = None,
                        **conf: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED` plus ``conf`` overrides.

    ``shuffle_partitions`` should leave partitions of about 128 MB at the
    largest shuffle (purchases); adaptive execution coalesces below it.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(RECOMMENDED)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
