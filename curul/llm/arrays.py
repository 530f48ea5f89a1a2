"""Executor-side NumPy helpers for hashing, shuffle serialisation and union-find."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix(left * GOLDEN_GAMMA + right)


def hashes_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly onto ``range(size)``, preserving order. ``size`` must be below 2**32."""
    return (((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).view(
        np.int64
    )


def sort_by_low_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort keys by the low bits that fit in a uint64 with an index. Return truncated keys and sort indices."""
    index_bits = np.uint64(len(keys).bit_length())
    indexed_keys = np.sort((keys << index_bits) | np.arange(len(keys), dtype=np.uint64))
    return indexed_keys >> index_bits, (
        indexed_keys & ((np.uint64(1) << index_bits) - np.uint64(1))
    ).view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with the sort indices.

    Sorting the high bits packed with an index is several times faster than an argsort. The result is nearly sorted,
    so the final stable sort is cheap.
    """
    _, order = sort_by_low_bits(hashes >> np.uint64(len(hashes).bit_length()))
    hashes = hashes.take(order)
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    tiebreak_order = np.argsort(hashes, kind="stable")
    return hashes.take(tiebreak_order), order.take(tiebreak_order)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(key, slice)`` for each run of consecutive equal keys."""
    boundaries = (
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if len(keys)
        else []
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield int(keys[start]), slice(start, end)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays along the last axis into batches of at least ``min_size``. The final batch may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += array.shape[-1]
        if count >= min_size:
            batch = np.concatenate(buffer, axis=-1)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer, axis=-1)


def pack_columns(sorted_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress equal-length unsigned integer columns into one binary value, much smaller to shuffle than rows.

    The first column is delta-encoded. All columns are split into byte planes, and unused high bytes are omitted.
    """
    columns = np.array([sorted_column, *other_columns], "<u8")
    columns[0, 1:] = np.diff(columns[0])
    widths = [(int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns]
    planes = [
        column.view(np.uint8)[plane::8]
        for column, width in zip(columns, widths)
        for plane in range(width)
    ]
    return bytes([len(columns), *widths]) + zstandard.compress(
        np.concatenate(planes), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_columns` into a 2D array with one row per original column."""
    widths = packed[1 : 1 + packed[0]]
    planes = np.frombuffer(
        zstandard.decompress(packed[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1]), "<u8")
    plane_views = (
        column.view(np.uint8)[plane::8]
        for column, width in zip(columns, widths)
        for plane in range(width)
    )
    for plane_view, plane in zip(plane_views, planes):
        plane_view[:] = plane
    np.cumsum(columns[0], out=columns[0])
    return columns


def unpack_batches(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[np.ndarray]:
    """Yield the unpacked array for each value in the ``packed`` column."""
    for batch in batches:
        yield from map(unpack, batch["packed"].to_pylist())


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each item to its set's smallest item."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
