"""Block-based word addressing, so that per-word results can be joined back to their texts in bulk.

A block is one or two megabytes of consecutive rows, or a single larger row. A word's position (``place``) stores the
block id in the high bits and the word's index within the block in the low bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import LongType, StructType

from curul.llm.tables import materialise
from curul.llm.words import Words, slice_batches

BLOCK_BYTES = 2 << 20
# Spark limits strings to two gigabytes, so a text has at most 2**30 words.
WORD_BITS = 30
# Leaves 20 bits for the partition id: a million partitions of eight gigabytes each.
BLOCKS_PER_PARTITION = 1 << 13


def store_in_blocks(df: DataFrame) -> DataFrame:
    """Materialise rows with a ``text`` column, adding ``block``, ``place`` (first word position) and ``n_words``."""

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * BLOCKS_PER_PARTITION
        block_id, n_bytes, n_words = first_block_id, 0, 0
        for batch in slice_batches(batches):
            if n_bytes and n_bytes + batch.nbytes > BLOCK_BYTES:
                block_id, n_bytes, n_words = block_id + 1, 0, 0
            if block_id == first_block_id + BLOCKS_PER_PARTITION:
                raise ValueError(
                    "a partition holds over eight gigabytes; split the input into more partitions"
                )
            offsets = Words(batch["text"]).offsets
            positions = (block_id << WORD_BITS) + n_words + offsets[:-1]
            n_bytes = n_bytes + batch.nbytes
            n_words = n_words + offsets[-1]
            batch = batch.append_column(
                "block", pa.array(np.full(len(batch), block_id))
            )
            yield batch.append_column("place", pa.array(positions)).append_column(
                "n_words", pa.array(np.diff(offsets))
            )

    schema = (
        StructType(list(df.schema))
        .add("block", LongType())
        .add("place", LongType())
        .add("n_words", LongType())
    )
    return materialise(df.mapInArrow(assign_positions, schema))


def store_compressed_blocks(df: DataFrame) -> DataFrame:
    """Materialise ``text`` rows as one row per ``block``, with compressed ``rows``, ``n_rows`` and ``n_words``.

    Readers cannot split a block, so tasks receive whole blocks without a shuffle. Decode with :func:`decompress_block`.
    """

    def compress_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(batches)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_table(block)
        counts = {"n_rows": [len(block)], "n_words": [len(Words(block["text"]).starts)]}
        return pa.record_batch({"rows": [sink.getvalue().to_pybytes()], **counts})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in slice_batches(batches):
            if buffer and n_bytes + batch.nbytes > BLOCK_BYTES:
                yield compress_block(buffer)
                buffer, n_bytes = [], 0
            buffer.append(batch)
            n_bytes += batch.nbytes
        if buffer:
            yield compress_block(buffer)

    blocks_df = df.mapInArrow(
        build_blocks, "rows binary, n_rows bigint, n_words bigint"
    )
    return materialise(blocks_df.withColumn("block", monotonically_increasing_id()))


def decompress_block(compressed: pa.BinaryScalar) -> pa.Table:
    """Decompress a block written by :func:`store_compressed_blocks` into an Arrow table."""
    return pa.ipc.open_stream(
        compressed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def get_word_positions(words: Words, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the corpus position of each word in the batch."""
    return (np.repeat(batch["place"].to_numpy(), words.counts) + words.ordinals).view(
        np.uint64
    )
