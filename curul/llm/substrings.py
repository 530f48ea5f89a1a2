"""Detect repeated passages by iteratively doubling the window length.

A window can only repeat if every shorter window inside it does. The first level therefore scans all short windows, and
each later level doubles the length and scans only the passages formed by the previous level's repeats.

Window fingerprints are shuffled into hash buckets of bounded size. Each task first deduplicates its own batch and emits
one representative per fingerprint, so even a passage shared by a third of the corpus does not cause bucket skew.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from curul.llm.arrays import (
    combine_hashes,
    coalesce_arrays,
    to_list_array,
    mix,
    lengths_to_offsets,
    pack_columns,
    hashes_to_range,
    sort_by_low_bits,
    iter_key_runs,
    unpack_batches,
)
from curul.llm.blocks import WORD_BITS, get_word_positions, store_in_blocks
from curul.llm.tables import AliasedFrame, group_count, materialise, materialise_result
from curul.llm.words import (
    Words,
    buffer_to_binary_array,
    slice_batches,
    half_window_hashes,
)
from curul.sources.literals import create_local_dataframe

WINDOWS_PER_BUCKET = 1 << 20

# Sentinel fingerprint for a window that is already known to repeat. All real fingerprints are odd.
KNOWN = np.uint64(0)

REPEATS_SCHEMA = "block bigint, packed binary"
PASSAGES_SCHEMA = "block bigint, place bigint, n_words bigint, text string"
REMOVALS_SCHEMA = (
    "n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    first_length: int = 9,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``window`` words that also occurs at another position.

    All occurrences are removed, including those within one document, and repeats are detected on the original input.
    Matching is exact, using 63-bit fingerprints within a bucket. The lengths to scan are obtained by halving ``window``
    until it is at most ``first_length``.

    Adds ``n_words`` (the input word count), ``n_removed`` and ``removed_spans`` (half-open ranges of word indices).
    Each span is removed along with its trailing whitespace; the rest of the text is unchanged.

    Each row is one document and produces one output row, so no id is needed. Duplicate rows count as repeats and have
    their words removed. Null, empty and short texts are unchanged. Texts of any length are processed in full, and empty
    input produces empty output. Other columns are preserved unless an output column has the same name.
    """
    if min(window, first_length) < 1:
        raise ValueError("windows hold at least one word")
    lengths = [window]
    while lengths[0] > first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)

    spark = docs.sparkSession
    aliased = AliasedFrame(docs, exposed=["text"])
    blocks = store_in_blocks(aliased.frame)

    def find_final_repeats() -> DataFrame:
        levels = dict(
            _iter_repeats_by_length(blocks, lengths, window, windows_per_bucket)
        )
        return levels.get(window, create_local_dataframe(spark, [], REPEATS_SCHEMA))

    def remove_repeats(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        return _remove_covered_words(
            rows, *_find_repeat_starts(rows, repeats, window), window
        )

    schema = StructType([*blocks.schema, *StructType.fromDDL(REMOVALS_SCHEMA)])
    cleaned_df = _cogroup_by_block(
        blocks, materialise_result(spark, find_final_repeats)
    ).applyInArrow(remove_repeats, schema)
    return aliased.restore(cleaned_df, ["n_words", "n_removed", "removed_spans"])


def with_repeat_length(
    docs: DataFrame, first_length: int = 8, windows_per_bucket: int = WINDOWS_PER_BUCKET
) -> DataFrame:
    """Estimate each text's longest repeat by doubling the window from ``first_length`` until no candidates remain.

    Adds ``repeat_length``: the largest scanned length at which a window of ``text`` also occurs elsewhere, or 0. The
    longest repeat is at least that long and less than twice as long. Edge cases are handled as in
    :func:`remove_repeated_passages`.
    """
    if first_length < 1:
        raise ValueError("windows hold at least one word")
    aliased = AliasedFrame(docs, exposed=["text"])
    blocks = store_in_blocks(aliased.frame)
    levels = {0: create_local_dataframe(docs.sparkSession, [], REPEATS_SCHEMA)}
    levels.update(
        _iter_repeats_by_length(
            blocks,
            (first_length << level for level in count()),
            first_length,
            windows_per_bucket,
        )
    )
    all_repeats = reduce(
        DataFrame.union,
        (
            repeats.withColumn("length", lit(length))
            for length, repeats in levels.items()
        ),
    )

    def add_repeat_length(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        max_lengths = np.zeros(len(rows), np.int64)
        for length in sorted(pc.unique(repeats["length"]).to_pylist()):
            words, starts = _find_repeat_starts(
                rows, repeats.filter(pc.equal(repeats["length"], length)), length
            )
            max_lengths[words.owners[starts]] = length
        return rows.append_column("repeat_length", pa.array(max_lengths))

    result_df = _cogroup_by_block(blocks, all_repeats).applyInArrow(
        add_repeat_length, StructType([*blocks.schema]).add("repeat_length", "long")
    )
    return aliased.restore(result_df, ["repeat_length"])


def _iter_repeats_by_length(
    blocks: DataFrame,
    lengths: Iterable[int],
    min_reported_length: int,
    windows_per_bucket: int,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with the positions of its repeated windows, until no candidates remain.

    Levels below ``min_reported_length`` only select candidates, so they may contain false positives.
    """
    passages = blocks.select("block", "place", "n_words", "text")
    level = None
    for length in lengths:
        if level:
            passages = materialise(
                _extract_candidate_passages(
                    passages, *level, max(length, min_reported_length)
                )
            )
        num_windows = passages.agg(
            F.sum(greatest(col("n_words") - length + 1, lit(0)))
        ).first()[0]
        if not num_windows:
            return
        num_buckets = group_count(blocks.sparkSession, num_windows, windows_per_bucket)
        hash_bits = 64 if length >= min_reported_length else 32
        level = length, materialise(
            _find_repeated_windows(
                passages, length, hash_bits, num_buckets, windows_per_bucket
            )
        )
        yield level


def _find_repeated_windows(
    passages: DataFrame, length: int, hash_bits: int, num_buckets: int, batch_size: int
) -> DataFrame:
    """Return the start positions of repeated windows in the passages, packed by block."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            starts = words.window_starts(length)
            left, right = (
                half[starts] for half in half_window_hashes(words.hashes, length)
            )
            yield np.array(
                [
                    get_word_positions(words, batch)[starts],
                    combine_hashes(left, right),
                    combine_hashes(right, ~left),
                ]
            )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions, fingerprints, bucket_hashes in coalesce_arrays(
            hash_windows(batches), batch_size
        ):
            distinct, repeated = _deduplicate_fingerprints(fingerprints)
            bucket_hashes = np.concatenate(
                [
                    bucket_hashes[distinct],
                    mix(positions[repeated] >> np.uint64(WORD_BITS)),
                ]
            )
            positions = np.concatenate([positions[distinct], positions[repeated]])
            fingerprints = (
                fingerprints[distinct] >> np.uint64(64 - hash_bits)
            ) | np.uint64(1)
            fingerprints = np.concatenate([fingerprints, np.full(len(repeated), KNOWN)])
            yield _pack_by_key(
                "bucket",
                hashes_to_range(bucket_hashes, num_buckets),
                positions,
                fingerprints,
            )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.empty((2, 0), np.uint64)
        for chunk in coalesce_arrays(unpack_batches(batches), batch_size):
            is_known_repeat = chunk[1] == KNOWN
            seen = np.concatenate(
                [seen, chunk.compress(~is_known_repeat, axis=1)], axis=1
            )
            distinct, repeated = _deduplicate_fingerprints(seen[1])
            positions = np.sort(
                np.concatenate([seen[0][repeated], chunk[0][is_known_repeat]])
            )
            seen = seen.take(distinct, axis=1)
            yield _pack_by_key("block", positions >> np.uint64(WORD_BITS), positions)

    bucketed_df = passages.select("place", "text").mapInArrow(
        assign_buckets, "bucket bigint, packed binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_bucket_repeats, REPEATS_SCHEMA
    )


def _deduplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct fingerprint, and the indices of all occurrences of duplicated fingerprints."""

    def equals_previous(values: np.ndarray) -> np.ndarray:
        is_repeat = np.zeros(len(values) + 1, bool)
        is_repeat[1:-1] = values[1:] == values[:-1]
        return is_repeat

    # Prefilter on the low bits, which sort much faster and are already unique for most fingerprints.
    low_bits, order = sort_by_low_bits(fingerprints)
    is_repeat = equals_previous(low_bits)
    candidates = order[is_repeat[:-1] | is_repeat[1:]]
    candidates = candidates[np.argsort(fingerprints[candidates])]
    is_repeat, keep_mask = equals_previous(fingerprints[candidates]), np.ones(
        len(fingerprints), bool
    )
    keep_mask[candidates[is_repeat[:-1]]] = False
    return np.flatnonzero(keep_mask), np.sort(
        candidates[is_repeat[:-1] | is_repeat[1:]]
    )


def _pack_by_key(
    key_name: str, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the column values into one row per key, preserving their order."""
    order = sort_by_low_bits(keys.view(np.uint64))[1]
    packed = {
        key: pack_columns(*(column[order[span]] for column in columns))
        for key, span in iter_key_runs(keys[order])
    }
    return pa.record_batch(
        {
            key_name: pa.array(packed, pa.int64()),
            "packed": pa.array(packed.values(), pa.binary()),
        }
    )


def _cogroup_by_block(df: DataFrame, repeats: DataFrame):
    return df.groupBy("block").cogroup(repeats.groupBy("block"))


def _find_repeat_starts(
    rows: pa.Table, repeats: pa.Table, length: int
) -> tuple[Words, np.ndarray]:
    """Tokenise a block's rows and return the words and the indices at which repeated windows start."""
    words = Words(rows["text"])
    starts = words.window_starts(length)
    repeated = np.concatenate(
        [np.empty((1, 0), np.uint64), *unpack_batches([repeats])], axis=1
    )
    return (
        words,
        starts[
            np.isin(
                get_word_positions(words, rows)[starts].view(np.int64),
                repeated.view(np.int64),
            )
        ],
    )


def _merge_windows_into_spans(
    words: Words, starts: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows starting at most ``reach`` words apart in a text; return each span's first and last word index."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > reach) | (np.diff(words.owners[starts]) != 0)
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + length - 1


def _extract_candidate_passages(
    passages: DataFrame, length: int, repeats: DataFrame, min_words: int
) -> DataFrame:
    """Return the passages of at least ``min_words`` words in which every window of ``length`` words is a repeat."""

    def extract_from_block(rows: pa.Table, block_repeats: pa.Table) -> pa.Table:
        words, starts = _find_repeat_starts(rows, block_repeats, length)
        first, last = _merge_windows_into_spans(words, starts, length, reach=1)
        long_enough = last - first + 1 >= min_words
        first, last = first[long_enough], last[long_enough]
        positions = get_word_positions(words, rows)[first].view(np.int64)
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[first], words.ends[last])
        ]
        text = pa.array(texts, pa.binary()).view(pa.string())
        return pa.table(
            {
                "block": positions >> WORD_BITS,
                "place": positions,
                "n_words": last - first + 1,
                "text": text,
            }
        )

    return _cogroup_by_block(passages, repeats).applyInArrow(
        extract_from_block, PASSAGES_SCHEMA
    )


def _remove_covered_words(
    rows: pa.Table, words: Words, starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the words covered by the windows at ``starts``, and add ``n_removed`` and ``removed_spans``."""
    first, last = _merge_windows_into_spans(words, starts, window, reach=window)
    row_indices = words.owners[first]
    byte_starts = words.starts[first]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last + 1],
        words.bounds[row_indices + 1],
    )
    keep_mask = np.ones(len(words.data), bool)
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False

    def sum_per_row(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row_indices, weights, len(rows)).astype(np.int64)

    texts = buffer_to_binary_array(
        words.data[keep_mask],
        lengths_to_offsets(
            np.diff(words.bounds) - sum_per_row(byte_ends - byte_starts)
        ),
    )
    texts = pc.if_else(
        rows["text"].is_valid(),
        texts.view(pa.large_string()).cast(rows["text"].type),
        rows["text"],
    )
    spans = pa.StructArray.from_arrays(
        [words.ordinals[first], words.ordinals[last] + 1], ["start", "end"]
    )
    rows = rows.set_column(rows.column_names.index("text"), "text", texts)
    rows = rows.append_column("n_removed", pa.array(sum_per_row(last - first + 1)))
    return rows.append_column("removed_spans", to_list_array(spans, sum_per_row()))
