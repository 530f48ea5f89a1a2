"""Log-frequency Bloom filters (Talbot and Osborne, 2007).

Each count is quantised to a logarithmic level, and its key is inserted once for every level up to that one. A lookup
probes successive levels until the first miss. It never underestimates the level, and the probability of overestimating
by ``d`` levels decays exponentially in ``d``. Most n-grams are rare, so the average cost is close to one insertion.
"""

import math
from dataclasses import dataclass

import numpy as np

from curul.llm.arrays import combine_hashes, mix, hashes_to_range

# Batch size for inserts and probes, chosen so that intermediate arrays fit in the CPU cache.
KEYS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class CountEncoding:
    """Count quantisation: level 1 starts at ``min_count``, and each later threshold is ``base`` times the previous."""

    min_count: int = 2
    base: float = 2.0
    probes: int = 7

    def __post_init__(self):
        if min(self.min_count, self.probes) < 1 or self.base <= 1:
            raise ValueError(
                "the least count and the probes are at least 1, and the base exceeds 1"
            )

    @property
    def bits_per_event(self) -> float:
        """Bits per insertion that leave half the filter unset, for a false positive rate of 1 in ``2 ** probes``."""
        return self.probes / math.log(2)

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels. Counts below ``min_count`` map to 0."""
        ratios = np.maximum(counts / self.min_count, 1)
        return np.where(
            counts < self.min_count, 0, 1 + np.log(ratios) / math.log(self.base) + 1e-9
        ).astype(np.int64)

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of the integer count range for each level."""
        thresholds = np.ceil(
            self.min_count * self.base ** np.arange(levels.max(initial=0) + 1) - 1e-9
        )
        return np.append(
            0, (thresholds[:-1] + np.maximum(thresholds[1:] - 1, thresholds[:-1])) / 2
        )[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray, encoding: CountEncoding) -> bytes:
    """Build the bit array of a Bloom filter shard sized for the given hashed keys and counts."""
    levels = encoding.level_of(counts)
    bits = np.zeros(
        8 * (8 + math.ceil(levels.sum() * encoding.bits_per_event / 8)), bool
    )
    for level in range(1, levels.max(initial=0) + 1):
        active = np.flatnonzero(levels >= level)
        keys = keys.take(active)
        levels = levels.take(active)
        for start in range(0, len(keys), KEYS_PER_BATCH):
            probe_hashes, strides = _probe_start_and_stride(
                keys[start : start + KEYS_PER_BATCH], level
            )
            for _ in range(encoding.probes):
                bits[hashes_to_range(probe_hashes, len(bits))] = True
                probe_hashes += strides
    return np.packbits(bits, bitorder="little").tobytes()


def probe_levels(
    bits: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    max_levels: np.ndarray,
    encoding: CountEncoding,
) -> np.ndarray:
    """Look up the stored level of each key, capped at its entry in ``max_levels``.

    ``bits`` contains the concatenated shards, starting at the given byte ``offsets``. A key's hash selects its shard.
    """
    shard_ids = hashes_to_range(keys, len(offsets) - 1)
    bit_offsets = offsets[shard_ids] * 8
    shard_sizes = (np.diff(offsets) * 8).view(np.uint64)[shard_ids]

    def probe_batch(level: int, indices: np.ndarray) -> np.ndarray:
        probe_hashes, strides = _probe_start_and_stride(keys[indices], level)
        bit_offset = bit_offsets[indices]
        shard_size = shard_sizes[indices]
        is_present = np.ones(len(indices), np.uint8)
        for _ in range(encoding.probes):
            position = bit_offset + hashes_to_range(probe_hashes, shard_size)
            is_present &= bits.take(position >> 3) >> (position.astype(np.uint8) & 7)
            probe_hashes += strides
        return indices[is_present.view(bool)]

    levels, active, level = (
        np.zeros(len(keys), np.int64),
        np.flatnonzero(max_levels > 0),
        0,
    )
    while len(active):
        level += 1
        index_batches = np.split(
            active, range(KEYS_PER_BATCH, len(active), KEYS_PER_BATCH)
        )
        active = np.concatenate(
            [probe_batch(level, indices) for indices in index_batches]
        )
        levels[active] = level
        active = active[max_levels[active] > level]
    return levels


def _probe_start_and_stride(
    keys: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial hash and stride for double hashing each key at the given level."""
    initial_hashes = combine_hashes(keys, np.uint64(level))
    return initial_hashes, mix(initial_hashes)
