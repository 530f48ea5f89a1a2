"""Write streaming micro-batches to the warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curul.session import is_local
from curul.sources.scratch import scratch_scope
from curul.sources.warehouse import Draft, Warehouse
from curul.streaming.inbox import Inbox

FOLDERS_PER_TIER = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


def write_stream(
    stream: DataFrame,
    name: str,
    inbox: Inbox,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, Draft], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each batch to a draft with ``write_batch``, checkpointing alongside the tables.

    The batch id is committed atomically with the tables, so a batch that Spark replays after a restart is detected
    and skipped. This prevents duplicate rows even if ``write_batch`` is not idempotent.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_id = warehouse.current().batches.get(name, -1)
        if batch_id == last_id:
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_id + 1:
            raise RuntimeError(
                f"the checkpoint of {name} is at batch {batch_id}, but its tables are at batch {last_id}"
            )
        with scratch_scope(), warehouse.draft() as draft:
            draft.batches[name] = batch_id
            write_batch(batch_df, draft)

    checkpoint = warehouse.folder.path_of(f"streams/{name}/checkpoint")
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return _start(
        inbox.spark, writer.trigger(**inbox.trigger).foreachBatch(write_batch_once)
    )


def append_rows(
    draft: Draft,
    table: str,
    df: DataFrame,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    folders_per_tier: int = FOLDERS_PER_TIER,
) -> None:
    """Append rows to a table as a new folder, with tiered compaction.

    When a tier reaches ``folders_per_tier`` folders, they are merged through ``compact`` into one folder of the next
    tier. Both the folder count and the write amplification therefore grow logarithmically with the number of batches.
    """
    folder_counts, tier = draft.partitions(table), 0
    while folder_counts[str(tier)] + 1 >= folders_per_tier:
        tier += 1
    full_tiers = {str(lower_tier) for lower_tier in range(tier)}
    if full_tiers:
        df = compact(df.unionByName(draft.read_partitions(table, full_tiers)))
    draft.write(table, df, str(tier), keep=folder_counts.keys() - full_tiers)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, using one shuffle partition per core in a local session with no explicit partition count.

    Adaptive execution cannot coalesce state store partitions, and committing the default 200 takes minutes.
    """
    with _START_LOCK:
        if _SHUFFLE_PARTITIONS_KEY in spark.conf.getAll or not is_local(spark):
            return writer.start()
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
