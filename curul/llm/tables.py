"""Helpers for preserving input columns through an operator and materialising intermediate tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
)

from curul.sources.scratch import create_scratch_folder, scratch_scope

# Rows can be megabytes in size, so check sizes often and keep row groups small. This bounds the batch size on read.
STORAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
ROW_BITS = 33


class AliasedFrame:
    """A DataFrame wrapper that aliases columns by position to avoid name collisions with an operator's own columns.

    Only the ``exposed`` columns keep their names.
    """

    def __init__(self, df: DataFrame, exposed: Sequence[str] = ()):
        self.names = df.columns
        self.aliases = [f"carried_{index}" for index in range(len(self.names))]
        for name in exposed:
            self.aliases[self.aliases.index(self.alias_of(name))] = name
        self.frame = df.toDF(*self.aliases)

    def alias_of(self, name: str) -> str:
        """Return the alias of the first column matching ``name``, case-insensitively."""
        for alias, original_name in zip(self.aliases, self.names):
            if original_name.lower() == name.lower():
                return alias
        raise ValueError(f"no column {name!r} among {self.names}")

    def __getitem__(self, name: str) -> Column:
        return col(self.alias_of(name))

    def restore(
        self,
        df: DataFrame,
        output_cols: Sequence[str] = (),
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Restore the original column names and append ``output_cols``, dropping input columns of the same name."""
        excluded = {name.lower() for name in (*output_cols, *without)}
        input_cols = [
            col(alias).alias(name)
            for alias, name in zip(self.aliases, self.names)
            if name.lower() not in excluded
        ]
        return df.select(*input_cols, *output_cols)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured, since tasks expand texts tenfold in memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def group_count(spark: SparkSession, num_items: int, items_per_group: int) -> int:
    """Return the number of hash groups needed for each to fit in a task, with at least one per shuffle partition."""
    return max(
        -(-num_items // items_per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to the shared scratch folder, free its shuffle files, and read it back."""
    return _write(df, create_scratch_folder(df.sparkSession))


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialise` the result of ``compute`` and delete the intermediate tables it created."""
    path = create_scratch_folder(spark)
    with scratch_scope():
        return _write(compute(), path)


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add a 0-based ``position`` to a range-partitioned, sorted DataFrame without moving all rows to one partition."""
    df = materialise(sorted_df.withColumn("position", monotonically_increasing_id()))
    df = df.withColumn("part", shiftright("position", ROW_BITS))
    partition_stats = df.groupBy("part").agg(
        count("*").alias("rows"), F.min("position").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    # Safe to broadcast: one row per partition, regardless of the row count.
    offsets = broadcast(
        partition_stats.select("part", (preceding_rows - col("first")).alias("shift"))
    )
    return (
        df.join(offsets, "part")
        .withColumn("position", col("position") + col("shift"))
        .drop("part", "shift")
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    configure_arrow_batch_size(spark)
    with _shuffle_cleanup(spark):
        df.write.mode("append").options(**STORAGE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup unless it is already configured.

    A materialised table no longer needs its shuffle files, which would otherwise remain until garbage collection.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
