"""A map-side combiner that collects rows with the same key into arrays before expensive per-key processing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

ROWS_PER_BATCH = 500_000


def collect_within_partitions(
    df: DataFrame, keys: Sequence[str], rows_per_batch: int = ROWS_PER_BATCH
) -> DataFrame:
    """Group distinct rows by ``keys`` and collect the other columns into parallel arrays. Null keys are grouped too.

    There is no shuffle, so a key gets one output row per batch that contains it. Unlike a partial aggregate, these
    rows can be transformed before they are shuffled.
    """
    keys, value_cols = list(keys), [name for name in df.columns if name not in keys]

    def collect_by_key(batches):
        distinct_rows = (
            pa.Table.from_batches(batches)
            .group_by(keys + value_cols, use_threads=False)
            .aggregate([])
        )
        indexed_keys = distinct_rows.select(keys).append_column(
            "_row", pa.array(np.arange(len(distinct_rows)))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        indices = groups["_row_list"].combine_chunks()
        ordered = distinct_rows.select(value_cols).take(indices.values)
        lists = {
            name: pa.ListArray.from_arrays(
                indices.offsets, ordered[name].combine_chunks()
            )
            for name in value_cols
        }
        return pa.record_batch(
            {name: groups[name].combine_chunks() for name in keys} | lists
        )

    def combine_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                buffer.append(batch.slice(start, rows_per_batch))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= rows_per_batch:
                    yield collect_by_key(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield collect_by_key(buffer)

    array_fields = (
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_cols
    )
    return df.mapInArrow(
        combine_partition,
        StructType([*(df.schema[name] for name in keys), *array_fields]),
    )
