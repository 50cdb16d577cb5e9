"""Recommended Spark session settings. They affect only performance, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by hot accounts, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds one row per account, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These cannot change after the session starts, so only the `settings` argument of `build_session` overrides them.
STARTUP_SETTINGS = {
    # Disable the Spark UI by default for batch jobs.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs also reuse generated code and produce many plans that would otherwise be printed in full.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "paysift", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` and spark-submit options take precedence."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark_conf: SparkConf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as `10MB` in bytes, or -1 if it is disabled."""
    value = spark.conf.get(key)
    if value.startswith("-"):
        return -1
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        value
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
