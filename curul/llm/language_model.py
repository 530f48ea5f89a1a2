"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenised into its ASCII-lowercased words plus an end token. Token counts are exact. Higher-order n-grams are
also counted exactly, in hash shards of bounded size, but each shard stores only a filter of the quantised counts.

A small model is broadcast in full, and texts are scored without a shuffle. For larger models, only the counts of the
most frequent tokens are collected to the driver. Each block of texts routes its remaining tokens and its n-grams to
their shards as packed lookup requests, and is scored from the responses. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from curul.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    coalesce_arrays,
    to_list_array,
    lengths_to_offsets,
    pack_columns,
    hashes_to_range,
    sort_by_low_bits,
    sort_hashes,
    iter_key_runs,
    unpack,
    unpack_batches,
)
from curul.llm.blocks import decompress_block, store_compressed_blocks
from curul.llm.bloom import CountEncoding, build_shard, probe_levels
from curul.llm.tables import AliasedFrame, materialise, materialise_result
from curul.llm.words import (
    Texts,
    Words,
    buffer_to_binary_array,
    texts_to_buffer,
    slice_batches,
)

NGRAMS_PER_SHARD = 1 << 20
MIN_SHARDS = 64
# N-grams are shuffled in one packet per rack (a group of consecutive shards). With thousands of shards, per-shard
# packets would hold only a few n-grams each, and packing would cost more than counting.
MAX_SHARDS_PER_RACK = 16
MAX_BROADCAST_BYTES = 128 << 20
# Limits on the number and length of the most frequent tokens to broadcast: at most 16 MB in total.
FREQUENT_TOKENS = 1 << 18
FREQUENT_TOKEN_BYTES = 48
# Routed n-grams are several times larger than their texts, so blocks run in rounds that each free their shuffle data.
ROUTING_ROUNDS = 4
KEYS_PER_LOOKUP = 1 << 17

# Words never contain a space, so the end token cannot collide with one.
END_TOKEN = b" "
START_HASH, END_HASH = GOLDEN_GAMMA, ~GOLDEN_GAMMA

SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
# Lookup requests from a block to a rack (tokens or n-grams) and their responses (counts or levels, respectively).
PACKET_SCHEMA = "rack bigint, packed binary, block bigint, of_tokens boolean"

# Maps (n-gram length, n-gram hash per token, maximum level per token) to the n-grams' levels.
Probe = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation on top of additively smoothed token frequencies.

    ``weights`` holds the interpolation weights for bigrams, trigrams and so on, each relative to the mixture of all
    lower orders. An order contributes only where its context is stored.
    """

    weights: tuple[float, ...] = (0.15, 0.3)
    pseudocount: float = 0.1

    def __post_init__(self):
        if self.pseudocount <= 0 or not all(0 <= weight < 1 for weight in self.weights):
            raise ValueError(
                "the pseudocount is positive, and the weights are at least 0 and below 1"
            )


@dataclass(frozen=True)
class Scorer:
    """Parameters and corpus statistics that a task needs to convert counts to probabilities."""

    coding: CountEncoding
    smoothing: Smoothing
    texts: int
    tokens: int
    distinct_tokens: int

    @property
    def smoothed_tokens(self) -> float:
        """The training token count plus one pseudocount per distinct token and one shared by all unknown tokens."""
        return self.tokens + self.smoothing.pseudocount * (self.distinct_tokens + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the vocabulary (``token``, ``count``) and the Bloom filter shards (``shard``, ``bits``)."""

    vocabulary: DataFrame
    shards: DataFrame
    shard_count: int
    scorer: Scorer


def train_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    coding: CountEncoding = CountEncoding(min_count=1),
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
) -> LanguageModel:
    """Train a model by counting the tokens and n-grams in ``text``, without truncation.

    By default every n-gram is kept, so a training text scores higher than a comparable held-out text. N-grams below a
    higher ``coding.min_count`` fall back to the lower orders. A null or empty text contributes only its end token,
    duplicate rows are counted every time, and empty input produces a model with an empty vocabulary.
    """
    aliased = AliasedFrame(docs)
    order = len(smoothing.weights) + 1
    texts = aliased.frame.select(aliased["text"].alias("text"))
    counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
    vocabulary = materialise(counts.groupBy("token").agg(F.sum("count").alias("count")))
    totals = vocabulary.agg(
        F.sum(when(col("token") == lit(END_TOKEN), col("count"))),
        F.sum("count"),
        count("*"),
    )
    scorer = Scorer(coding, smoothing, *(total or 0 for total in totals.first()))
    shard_count = max(MIN_SHARDS, scorer.tokens * order // ngrams_per_shard)

    def pack_ngram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ngrams = (
            keys
            for batch in slice_batches(batches)
            for keys in Tokens(batch["text"]).ngrams(order)
        )
        for keys in coalesce_arrays(ngrams, 2 * ngrams_per_shard):
            yield _pack_by_rack(shard_count, *np.unique(keys, return_counts=True))

    def build_rack_shards(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts_by_shard: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for chunk in coalesce_arrays(unpack_batches(batches), 2 * ngrams_per_shard):
            keys, counts = _sum_counts_by_key(*sort_hashes(chunk[0]), chunk[1])
            for shard, span in iter_key_runs(hashes_to_range(keys, shard_count)):
                sorted_runs = zip(
                    counts_by_shard.get(shard, (keys[:0], counts[:0])),
                    (keys[span], counts[span]),
                )
                counts_by_shard[shard] = _merge_sorted_counts(
                    *map(np.concatenate, sorted_runs)
                )
        for shard, (keys, counts) in counts_by_shard.items():
            yield pa.record_batch(
                {"shard": [shard], "bits": [build_shard(keys, counts, coding)]}
            )

    packets = texts.mapInArrow(pack_ngram_counts, "rack bigint, packed binary")
    shards = materialise(
        packets.groupBy("rack").applyInArrow(
            build_rack_shards, "shard bigint, bits binary"
        )
    )
    return LanguageModel(vocabulary, shards, shard_count, scorer)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    frequent_tokens: int = FREQUENT_TOKENS,
) -> DataFrame:
    """Replace each row's ``text`` with its log10 probability, ``score``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the exact log10 probability under
    the smoothed unigram model). To keep the text, copy it to another column first.

    Returns one row per input row. A null or empty text is scored as just its end token, identical texts get identical
    scores, and texts are never truncated. Other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    aliased = AliasedFrame(docs, exposed=["text"])
    scorer = model.scorer
    rows = aliased.frame
    passthrough_columns = [alias for alias in aliased.aliases if alias != "text"]
    schema = StructType(
        [*rows.select(*passthrough_columns).schema, *StructType.fromDDL(SCORE_SCHEMA)]
    )

    short_tokens = model.vocabulary.filter(F.length("token") <= FREQUENT_TOKEN_BYTES)
    top_tokens = (
        short_tokens.orderBy(desc("count"), "token").limit(frequent_tokens).toArrow()
    )
    frequent = spark.sparkContext.broadcast(
        dict(zip(top_tokens["token"].to_pylist(), top_tokens["count"].to_pylist()))
    )

    def score_block(
        block: pa.Table, tokens: Tokens, distinct_counts: np.ndarray, probe: Probe
    ) -> pa.Table:
        counts = tokens.spread(distinct_counts[tokens.words.codes], scorer.texts)
        return pa.table(
            {name: block[name] for name in passthrough_columns}
            | _compute_scores(tokens, counts, probe, scorer)
        )

    def build_scores() -> DataFrame:
        filter_bytes = model.shards.agg(F.sum(F.length("bits")))
        can_broadcast = (
            len(top_tokens) == scorer.distinct_tokens
            and (filter_bytes.first()[0] or 0) <= max_broadcast_bytes
        )
        return (_score_by_broadcast if can_broadcast else _score_by_routing)(
            rows, model, frequent, score_block, schema
        )

    return aliased.restore(
        materialise_result(spark, build_scores),
        ["n_tokens", "n_known", "base_score", "score"],
        without=["text"],
    )


class Tokens:
    """The concatenated tokens of a batch of texts: each text's words followed by its end token."""

    def __init__(self, texts: Texts):
        self.words = Words(texts, fold_case=True)
        self.offsets = lengths_to_offsets(self.words.counts + 1)
        self.hashes = self.spread(self.words.hashes, END_HASH)

    def spread(self, word_values: np.ndarray, end_value) -> np.ndarray:
        """Expand per-word values to per-token values by inserting ``end_value`` after each text."""
        return np.insert(word_values, self.words.offsets[1:], end_value)

    def preceding(self, values: np.ndarray, start_value) -> np.ndarray:
        """Lag the values by one token, using ``start_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = start_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For lengths 2 to ``order``, yield the hash of the n-gram ending at each token, padded with start tokens."""
        ngrams = self.hashes
        padding = np.array([START_HASH])
        for _ in range(order - 1):
            ngrams = combine_hashes(self.preceding(ngrams, padding[0]), self.hashes)
            padding = combine_hashes(padding, START_HASH)
            yield ngrams

    def distinct_ngrams(self, order: int) -> np.ndarray:
        """Return the hashes from :meth:`ngrams`, deduplicated and sorted, so the order of the texts has no effect."""
        keys = np.sort(np.concatenate([*self.ngrams(order)]))
        return keys[np.append(True, keys[1:] != keys[:-1])]

    def spread_ngrams(self, ngram_values: np.ndarray, order: int) -> np.ndarray:
        """Expand values aligned with :meth:`distinct_ngrams` to one value per token for lengths 2 to ``order``."""
        keys, sort_indices = sort_hashes(np.concatenate([*self.ngrams(order)]))
        values = np.empty(len(keys), ngram_values.dtype)
        values[sort_indices] = ngram_values.take(
            lengths_to_offsets(keys[1:] != keys[:-1])
        )
        return values.reshape(order - 1, -1)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch["text"], fold_case=True)
        tokens = pa.concat_arrays(
            [words.distinct.cast(pa.binary()), pa.array([END_TOKEN])]
        )
        yield pa.record_batch(
            {"token": tokens, "count": np.append(np.bincount(words.codes), len(batch))}
        )


def _sum_counts_by_key(
    keys: np.ndarray, order: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate sorted keys and sum their counts. ``order`` holds the indices that align the counts with the keys."""
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    return keys.take(run_ends), np.diff(
        counts.take(order).cumsum().take(run_ends), prepend=counts.dtype.type(0)
    )


def _merge_sorted_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs and apply :func:`_sum_counts_by_key`. A stable sort is the fastest way to merge them."""
    order = np.argsort(keys, kind="stable")
    return _sum_counts_by_key(keys.take(order), order, counts)


def _shards_per_rack(shard_count: int) -> int:
    return min(MAX_SHARDS_PER_RACK, shard_count // MIN_SHARDS)


def _pack_by_rack(
    shard_count: int, keys: np.ndarray, *value_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their values into one row per rack."""
    spans = dict(
        iter_key_runs(
            hashes_to_range(keys, shard_count) // _shards_per_rack(shard_count)
        )
    )
    packed = [
        pack_columns(
            keys[span], *(values[span].view(np.uint64) for values in value_columns)
        )
        for span in spans.values()
    ]
    return pa.record_batch(
        {"rack": pa.array(spans, pa.int64()), "packed": pa.array(packed, pa.binary())}
    )


def _pack_tokens_by_rack(
    shard_count: int, tokens: pa.Array
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Pack tokens into one row per rack. Return the rows, the tokens' sort indices and the token count per row."""
    racks = hashes_to_range(Words(tokens).hashes, shard_count) // _shards_per_rack(
        shard_count
    )
    (_, order), (distinct_racks, sizes) = sort_by_low_bits(
        racks.view(np.uint64)
    ), np.unique(racks, return_counts=True)
    packed = pc.binary_join(
        to_list_array(tokens.take(order).cast(pa.binary()), sizes), END_TOKEN
    )
    return pa.record_batch({"rack": distinct_racks, "packed": packed}), order, sizes


def _split_into_packets(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split values into consecutive binary packets, where packet ``i`` holds ``sizes[i]`` values."""
    return buffer_to_binary_array(
        values.view(np.uint8), lengths_to_offsets(sizes) * values.itemsize
    ).cast(pa.binary())


def _concat_packets(packets: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """Concatenate packets from :func:`_split_into_packets` into one array of dtype ``kind``."""
    return texts_to_buffer(packets)[0].view(kind)


def _look_up_frequent_counts(words: Words, frequent: dict[bytes, int]) -> np.ndarray:
    """Return the training count of each distinct word, or 0 if it is not in ``frequent``."""
    return np.fromiter(
        map(frequent.get, words.vocabulary, repeat(0)), np.int64, len(words.vocabulary)
    )


def _compute_scores(
    tokens: Tokens, token_counts: np.ndarray, probe: Probe, scorer: Scorer
) -> dict:
    """Compute the score columns for each text from the exact training counts of its tokens."""
    coding = scorer.coding
    weights = scorer.smoothing.weights
    unigram_probabilities = (
        token_counts + scorer.smoothing.pseudocount
    ) / scorer.smoothed_tokens

    # An n-gram is at most as frequent as its prefix and suffix. This bound avoids most probes and most false positives.
    start_level = coding.level_of(np.array(scorer.texts))
    counts = token_counts
    levels = coding.level_of(token_counts)
    probabilities = unigram_probabilities.copy()
    for length, (weight, keys) in enumerate(
        zip(weights, tokens.ngrams(len(weights) + 1)), 2
    ):
        context_counts = tokens.preceding(counts, scorer.texts)
        context_levels = tokens.preceding(levels, start_level)
        levels = probe(length, keys, np.minimum(levels, context_levels))
        counts = np.minimum(coding.count_of(levels), np.minimum(counts, context_counts))
        probabilities += (
            weight
            * (context_levels > 0)
            * (counts / np.maximum(context_counts, 1) - probabilities)
        )

    return {
        "n_tokens": tokens.words.counts + 1,
        "n_known": tokens.per_text((token_counts > 0).astype(np.int64)),
        "base_score": tokens.per_text(np.log10(unigram_probabilities)),
        "score": tokens.per_text(np.log10(probabilities)),
    }


def _probe_distinct(
    bits: bytes,
    offsets: np.ndarray,
    keys: np.ndarray,
    max_levels: np.ndarray,
    coding: CountEncoding,
) -> np.ndarray:
    """Probe each distinct key once, so frequent keys are not probed through all their levels on every occurrence."""
    levels = np.zeros(len(keys), np.int64)
    probe_indices = np.flatnonzero(max_levels)
    distinct_keys, inverse = np.unique(keys[probe_indices], return_inverse=True)
    key_max_levels = np.empty(len(distinct_keys), np.int64)
    key_max_levels[inverse] = max_levels[probe_indices]
    levels[probe_indices] = probe_levels(
        np.frombuffer(bits, np.uint8), offsets, distinct_keys, key_max_levels, coding
    )[inverse]
    return levels


def _concat_shards(
    shards: Iterable[tuple[int, bytes]], shard_count: int
) -> tuple[bytes, np.ndarray]:
    """Return the bits concatenated in shard order, and their offsets. A missing shard becomes a single zero byte."""
    shard_bits = [bytes(1)] * shard_count
    for shard, bits in shards:
        shard_bits[shard] = bits
    return b"".join(shard_bits), lengths_to_offsets(
        np.array([len(bits) for bits in shard_bits])
    )


def _broadcast_filter(model: LanguageModel) -> Probe:
    """Broadcast the concatenated shards and their offsets, and return a function that probes them."""
    shards = model.shards.toLocalIterator(prefetchPartitions=True)
    coding = model.scorer.coding
    broadcast_shards = model.shards.sparkSession.sparkContext.broadcast(
        _concat_shards(shards, model.shard_count)
    )
    return lambda length, keys, max_levels: _probe_distinct(
        *broadcast_shards.value, keys, max_levels, coding
    )


def _score_by_broadcast(
    rows: DataFrame,
    model: LanguageModel,
    frequent: Broadcast,
    scored: Callable,
    schema: StructType,
) -> DataFrame:
    """Score without a shuffle by broadcasting the filter. ``frequent`` must hold the entire vocabulary."""
    probe = _broadcast_filter(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"])
            counts = _look_up_frequent_counts(tokens.words, frequent.value)
            yield from scored(
                pa.Table.from_batches([batch]), tokens, counts, probe
            ).to_batches()

    return rows.mapInArrow(score_batches, schema)


def _partition_model_by_rack(model: LanguageModel, count_type: np.dtype) -> DataFrame:
    """Key the model by ``rack``, as filter rows (``shard``, ``bits``) and vocabulary rows (``packed``, ``counts``)."""
    shard_count = model.shard_count

    def pack_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packets, order, sizes = _pack_tokens_by_rack(shard_count, batch["token"])
            yield packets.append_column(
                "counts",
                _split_into_packets(
                    batch["count"].to_numpy()[order].astype(count_type), sizes
                ),
            )

    words = model.vocabulary.filter(col("token") != lit(END_TOKEN))
    counts = materialise(
        words.mapInArrow(pack_vocabulary, "rack bigint, packed binary, counts binary")
    )
    shards = model.shards.withColumn(
        "rack", floor(col("shard") / _shards_per_rack(shard_count))
    )
    return shards.unionByName(counts, allowMissingColumns=True)


def _look_up_tokens(
    packets: pa.ChunkedArray, rack: pa.Table, count_type: np.dtype
) -> pa.Array:
    """Return a packet of exact counts for each packet of tokens."""
    vocabulary = rack.select(["packed", "counts"]).drop_null()
    requested = pc.split_pattern(packets, END_TOKEN)
    known = pc.list_flatten(pc.split_pattern(vocabulary["packed"], END_TOKEN))
    indices = pc.index_in(
        pc.list_flatten(requested), known.combine_chunks()
    ).combine_chunks()
    counts = (
        pa.array(_concat_packets(vocabulary["counts"], count_type))
        .take(indices)
        .fill_null(0)
    )
    return _split_into_packets(
        counts.to_numpy(), pc.list_value_length(requested).to_numpy()
    )


def _look_up_ngrams(
    packets: pa.ChunkedArray,
    rack: pa.Table,
    shard_count: int,
    max_level: int,
    coding: CountEncoding,
) -> pa.Array:
    """Return a packet of levels for each packet of n-grams."""
    shards = rack.select(["shard", "bits"]).drop_null()
    bits, offsets = _concat_shards(
        zip(shards["shard"].to_pylist(), shards["bits"].to_pylist()), shard_count
    )
    sizes = []
    levels = [np.empty(0, np.min_scalar_type(max_level))]

    def iter_requested_keys() -> Iterator[np.ndarray]:
        for packed in packets:
            (keys,) = unpack(packed.as_py())
            sizes.append(len(keys))
            yield keys

    for keys in coalesce_arrays(iter_requested_keys(), KEYS_PER_LOOKUP):
        chunk_levels = probe_levels(
            np.frombuffer(bits, np.uint8),
            offsets,
            keys,
            np.full(len(keys), max_level),
            coding,
        )
        levels.append(chunk_levels.astype(levels[0].dtype))
    return _split_into_packets(np.concatenate(levels), np.array(sizes, np.int64))


def _score_by_routing(
    rows: DataFrame,
    model: LanguageModel,
    frequent: Broadcast,
    scored: Callable,
    schema: StructType,
) -> DataFrame:
    """Route each block's distinct rare tokens and n-grams to their racks, then score the block from the responses.

    Responses hold counts and levels in request order and omit the keys, which are recomputed from the block. The texts
    are therefore shuffled only once, and no shuffle has a row per token.
    """
    scorer = model.scorer
    shard_count = model.shard_count
    order = len(scorer.smoothing.weights) + 1
    max_level = int(scorer.coding.level_of(np.array(scorer.tokens)))
    level_type = np.min_scalar_type(max_level)
    count_type = np.min_scalar_type(scorer.tokens)

    def split_by_type(packets: pa.Table) -> tuple[pa.Table, pa.Table]:
        return packets.filter(packets["of_tokens"]), packets.filter(
            pc.invert(packets["of_tokens"])
        )

    def pack_rare_tokens(
        words: Words, counts: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rare_indices = np.flatnonzero(counts == 0)
        packets, request_order, _ = _pack_tokens_by_rack(
            shard_count, words.distinct.take(rare_indices)
        )
        return packets, rare_indices[request_order]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, compressed in zip(batch["block"], batch["rows"]):
                tokens = Tokens(decompress_block(compressed)["text"])
                rare, _ = pack_rare_tokens(
                    tokens.words, _look_up_frequent_counts(tokens.words, frequent.value)
                )
                for has_tokens, packets in (
                    (True, rare),
                    (False, _pack_by_rack(shard_count, tokens.distinct_ngrams(order))),
                ):
                    requests = packets.append_column(
                        "block", pa.repeat(block_id, len(packets))
                    )
                    yield requests.append_column(
                        "of_tokens", pa.repeat(has_tokens, len(packets))
                    )

    def serve_requests(requests: pa.Table, rack: pa.Table) -> pa.Table:
        rare, ngrams = split_by_type(requests)
        counts = _look_up_tokens(rare["packed"], rack, count_type)
        levels = _look_up_ngrams(
            ngrams["packed"], rack, shard_count, max_level, scorer.coding
        )
        packed_index = requests.schema.get_field_index("packed")
        return pa.concat_tables([rare, ngrams]).set_column(
            packed_index, "packed", pa.concat_arrays([counts, levels])
        )

    def score_from_responses(compressed: pa.Table, responses: pa.Table) -> pa.Table:
        block, (rare, ngrams) = decompress_block(compressed["rows"][0]), split_by_type(
            responses.sort_by("rack")
        )
        tokens = Tokens(block["text"])
        counts = _look_up_frequent_counts(tokens.words, frequent.value)
        counts[pack_rare_tokens(tokens.words, counts)[1]] = _concat_packets(
            rare["packed"], count_type
        )
        levels = tokens.spread_ngrams(
            _concat_packets(ngrams["packed"], level_type), order
        )

        def probe(length: int, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
            return np.minimum(levels[length - 2], max_levels)

        return scored(block, tokens, counts, probe)

    blocks = store_compressed_blocks(rows)
    ngram_count = (
        blocks.agg(F.sum(col("n_words") + col("n_rows"))).first()[0] or 0
    ) * order
    round_count = min(ROUTING_ROUNDS, 1 + ngram_count // NGRAMS_PER_SHARD)
    # Replicate each rack across enough salt values (``lane``) that no task gets more lookups than the rack had n-grams.
    salt_count = 1 + ngram_count // (round_count * shard_count * NGRAMS_PER_SHARD)
    replicas = _partition_model_by_rack(model, count_type).withColumn(
        "lane", explode(sequence(lit(0), lit(salt_count - 1)))
    )

    def score_round(round_index: int) -> DataFrame:
        round_blocks = blocks.filter(
            pmod(xxhash64("block"), lit(round_count)) == round_index
        ).select("block", "rows")
        requests = round_blocks.mapInArrow(build_requests, PACKET_SCHEMA).withColumn(
            "lane", pmod(F.hash("block"), lit(salt_count))
        )
        racks = requests.groupBy("rack", "lane").cogroup(
            replicas.groupBy("rack", "lane")
        )
        responses = materialise(
            racks.applyInArrow(serve_requests, f"{PACKET_SCHEMA}, lane int").drop(
                "lane"
            )
        )
        return (
            round_blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_from_responses, schema)
        )

    scores = [
        materialise_result(rows.sparkSession, partial(score_round, round_index))
        for round_index in range(round_count)
    ]
    return reduce(DataFrame.unionByName, scores)
