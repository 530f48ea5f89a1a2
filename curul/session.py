"""Spark session setup for the CLI and tests. These settings affect only performance, never results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Settings that are read when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The marts compile several hundred small stages; the default codegen cache of 100 entries would thrash.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would prevent streaming queries from sharing the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or ``spark-submit``.
DEFAULT_SETTINGS = {
    # 1 MB of Parquet holds about 350,000 marks, so the default 128 MB split size would make every task spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming state grows with the number of people and deliveries, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Adaptive query execution (AQE) regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}

# Spark sizes tasks by compressed bytes, but a row of a few bytes on disk takes 100-200 bytes in a sort. These limits
# cap the input per task for highly compressed tables, for file scans and shuffle reads respectively.
DENSE_SPLIT_BYTES = 4 << 20
DENSE_SHUFFLE_BYTES = 16 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer partitions than cores, to parallelize expensive downstream work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def session_for_dense_table(spark: SparkSession, size_bytes: int) -> SparkSession:
    """Return a session that caps partition size and scales partition count for a highly compressed table.

    Returns ``spark`` if ``size_bytes`` fits in one split, or else a copy, so the caller's settings never change.
    """
    if size_bytes <= DENSE_SPLIT_BYTES:
        return spark
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_limits = {
        "spark.sql.files.maxPartitionBytes": DENSE_SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": DENSE_SPLIT_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": DENSE_SHUFFLE_BYTES,
    }
    settings = {"spark.sql.parquet.compression.codec": "zstd", **spark.conf.getAll}
    settings |= {
        key: str(min(parse_bytes(spark.conf.get(key)), limit))
        for key, limit in size_limits.items()
    }
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        size_bytes // (2 * DENSE_SPLIT_BYTES),
    )
    settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    # AQE coalesces small partitions but never splits those of an aggregation, so start with a higher partition count.
    # Streaming queries, which keep a state store per partition, still use the shuffle partition count above.
    initial_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    settings[initial_key] = str(
        max(
            int(spark.conf.get(initial_key) or num_partitions),
            2 * size_bytes // DENSE_SPLIT_BYTES,
        )
    )
    return with_settings(spark, settings)


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that deletes shuffle files after each action instead of on garbage collection."""
    return with_settings(
        spark,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        | spark.conf.getAll,
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with the given settings overridden."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items() - inherited.items():
        if key not in inherited or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over all other configuration."""
    builder = SparkSession.builder.appName("curul").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark
