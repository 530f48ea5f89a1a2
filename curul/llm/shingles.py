"""Weighted word shingles with ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import xxhash

from curul.llm.arrays import GOLDEN_GAMMA, mix, hashes_to_range
from curul.llm.words import Texts, Words, window_hashes

# Shingle hashes leave the high bits free for the text index, so a single sort groups the shingles of a whole batch.
HASH_BITS = np.uint64(48)
# Maximum number of cells in one dense text-by-shingle matrix.
MATRIX_CELLS = 1 << 20


class Shingles:
    """The distinct shingles of up to 65,536 texts, weighted by their frequency within each text.

    ASCII letters are lower-cased. A text with fewer than ``size`` words, even an empty one, forms a single shingle.
    """

    def __init__(self, texts: Texts, size: int):
        words = Words(texts, fold_case=True)
        starts = words.window_starts(size)
        short_texts = np.flatnonzero(words.counts < size)
        short_hashes = [
            xxhash.xxh3_64_intdigest(
                words.hashes[words.offsets[t] : words.offsets[t + 1]]
            )
            for t in short_texts
        ]
        hashes = np.concatenate(
            [
                window_hashes(words.hashes, size)[starts],
                np.array(short_hashes, np.uint64),
            ]
        )
        text_ids = np.concatenate([words.owners[starts], short_texts]).view(np.uint64)
        hash_mask = (np.uint64(1) << HASH_BITS) - np.uint64(1)
        packed_keys, counts = np.unique(
            (text_ids << HASH_BITS) | (hashes & hash_mask), return_counts=True
        )
        self.count = len(texts)
        self.owners = (packed_keys >> HASH_BITS).view(np.int64)
        self.hashes = packed_keys & hash_mask
        self.weights = counts.astype(np.float64)
        self._offsets = np.searchsorted(self.owners, np.arange(self.count + 1))

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's shingle hashes in ascending order, and their weights."""
        span = slice(self._offsets[text_id], self._offsets[text_id + 1])
        return self.hashes[span], self.weights[span]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text that identifies its shingles and weights."""
        return [
            xxhash.xxh3_128_digest(b"".join(self.of(text_id)))
            for text_id in range(self.count)
        ]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature row per text. Two texts match in a slot with probability equal to their similarity.

        Each shingle generates a Poisson process with its weight as the rate and its hash as the seed. Each arrival is
        assigned to a random slot, which keeps the earliest one. A shingle stops once its arrival time passes the
        maximum over its text's slots, so a long text needs about two arrivals per shingle instead of one per slot.
        """
        min_times = np.full(self.count * num_slots, np.inf)
        slot_hashes = np.zeros(self.count * num_slots, np.uint64)
        text_ids = self.owners
        hashes = self.hashes
        weights = self.weights
        last_arrivals = np.zeros(len(hashes))
        num_draws = 0
        while len(hashes):
            draw_indices = np.arange(
                num_draws + 1, num_draws + max(1, num_draws // 2) + 1, dtype=np.uint64
            )
            random_bits = mix(draw_indices[:, None] * GOLDEN_GAMMA + hashes)
            wait_times = -np.log((random_bits.astype(np.uint32) + 0.5) / 2**32)
            arrivals = last_arrivals + wait_times.cumsum(axis=0) / weights
            slot_indices = (
                text_ids * num_slots + hashes_to_range(random_bits, num_slots)
            ).ravel()
            np.minimum.at(min_times, slot_indices, arrivals.ravel())
            min_indices = np.flatnonzero(min_times[slot_indices] == arrivals.ravel())
            slot_hashes[slot_indices[min_indices]] = hashes[min_indices % len(hashes)]
            active = np.flatnonzero(
                arrivals[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_ids]
            )
            text_ids = text_ids[active]
            hashes = hashes[active]
            weights = weights[active]
            last_arrivals = arrivals[-1, active]
            num_draws += len(draw_indices)
        return slot_hashes.reshape(-1, num_slots)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Return the probability Jaccard similarity of two texts, or the plain Jaccard index if no shingle repeats.

        It is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. When sorted by ``x / y``,
        the maximum switches from one argument to the other at ``i``, so cumulative sums give all terms.
        """
        (left, x), (right, y) = self.of(left_id), self.of(right_id)
        right_indices = np.minimum(np.searchsorted(right, left), len(right) - 1)
        is_shared = right[right_indices] == left
        x_total = x.sum()
        y_total = y.sum()
        x = x[is_shared]
        y = y[right_indices[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            (
                1 / ((x_total - x.cumsum()) / x + (y_total - y.sum() + y.cumsum()) / y)
            ).sum()
        )

    def similarity_ceilings(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, which are exact if no shingle repeats within either text.

        If shared shingles make up fractions ``a`` and ``b`` of two texts' weight, the bound is ``1 / (1/a + 1/b - 1)``.
        """
        overlap = np.zeros((self.count, self.count))
        for weights in self._shared_columns():
            overlap += weights @ np.sign(weights).T
        overlap /= np.bincount(self.owners, self.weights)[:, None]
        with np.errstate(divide="ignore"):
            return 1 / (1 / overlap + 1 / overlap.T - 1)

    def _shared_columns(self) -> Iterator[np.ndarray]:
        """Yield the weights of shingles that occur in multiple texts, as dense matrices of bounded size."""
        _, columns, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        entries = np.flatnonzero(doc_freqs[columns] > 1)
        columns = (np.cumsum(doc_freqs > 1) - 1)[columns[entries]]
        num_shared = int((doc_freqs > 1).sum())
        width = max(1, MATRIX_CELLS // self.count)
        for start in range(0, num_shared, width):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix = np.zeros((self.count, min(width, num_shared - start)))
            matrix[self.owners[entries[in_chunk]], columns[in_chunk] - start] = (
                self.weights[entries[in_chunk]]
            )
            yield matrix
