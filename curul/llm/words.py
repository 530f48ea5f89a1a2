"""Vectorised word splitting on Arrow buffers. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from curul.llm.arrays import combine_hashes, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte and row limits for each slice that a task processes. A text over the byte limit gets its own slice.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
# Number of words hashed per batch, chosen so that the intermediate arrays fit in the CPU cache.
WORDS_PER_BATCH = 1 << 13

Texts = pa.Array | pa.ChunkedArray


def word_count(text: Column) -> Column:
    """Return a Spark expression that counts the words in a text; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def iter_text_slices(texts: Texts) -> Iterator[slice]:
    """Yield consecutive row slices of bounded size, never splitting an individual text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that each hold a bounded amount of text."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column]):
            yield batch[row_slice]


def texts_to_buffer(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`texts_to_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def half_window_hashes(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash both halves of each sliding window of ``window_size`` hashes. The halves overlap if the size is odd."""
    half_size = (window_size + 1) // 2
    half_hashes = window_hashes(hashes, half_size)
    second_half_hashes = half_hashes[window_size - half_size :]
    return half_hashes[: len(second_half_hashes)], second_half_hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one combined hash for each sliding window of ``window_size`` hashes."""
    return (
        hashes
        if window_size == 1
        else combine_hashes(*half_window_hashes(hashes, window_size))
    )


class Words:
    """The words of a batch of texts, stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    With ``fold_case``, ASCII letters are treated as lowercase.
    """

    def __init__(self, texts: Texts, fold_case: bool = False):
        self.data, self.bounds = texts_to_buffer(texts)
        self._fold_case = fold_case
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[1:] & self._solid[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def ordinals(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.offsets[:-1], self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The :attr:`distinct` words, as ``bytes``."""
        return self.distinct.to_numpy(zero_copy_only=False)

    @cached_property
    def codes(self) -> np.ndarray:
        """The index of each word in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Nearly all words fit in two 64-bit integers, which allows vectorised hashing."""
        padded = self._folded.tobytes() + bytes(16)
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(padded) - 8, "<u8", padded, strides=(1,))
        masks = np.array(
            [(1 << 8 * min(max(size, 0), 8)) - 1 for size in range(-8, 17)], np.uint64
        )
        hashes = np.empty(len(lengths), np.uint64)
        for start in range(0, len(lengths), WORDS_PER_BATCH):
            batch = slice(start, start + WORDS_PER_BATCH)
            low = uint64_view[self.starts[batch]] & masks[8:].take(
                lengths[batch], mode="clip"
            )
            high = uint64_view[self.starts[batch] + 8] & masks.take(
                lengths[batch], mode="clip"
            )
            hashes[batch] = combine_hashes(
                combine_hashes(lengths[batch].view(np.uint64), low), high
            )
        long_words = np.flatnonzero(lengths > 16)
        spans = zip(self.starts[long_words].tolist(), self.ends[long_words].tolist())
        hashes[long_words] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return np.flatnonzero(
            self.ordinals <= np.repeat(self.counts - window_size, self.counts)
        )

    @cached_property
    def _folded(self) -> np.ndarray:
        if not self._fold_case:
            return self.data
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return self.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return buffer_to_binary_array(
            self._folded[self._solid], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
