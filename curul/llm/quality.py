"""Document quality filter trained on pairwise preferences with the Bradley-Terry model.

A text's *strength* is linear in its features, and the probability that one text is preferred to another is the logistic
function of their difference in strength. Documents below a corpus-wide strength quantile are rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from curul.llm.arrays import to_list_array
from curul.llm.tables import AliasedFrame, materialise, configure_arrow_batch_size
from curul.llm.words import Texts, Words, iter_text_slices, window_hashes

# Limits on the training sample, since fitting runs on the driver. Scores and thresholds always cover every document.
MAX_LABELS = 20_000
MAX_PAIRS = 60_000

# Byte classes whose relative frequencies are features; all remaining bytes form one extra class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+=@^~",
    b"|<>[]{}\\/_",
)
# Bin edges for word lengths in bytes; each edge is the inclusive lower bound of the next class.
LENGTH_CLASSES = (2, 3, 4, 6, 9, 13, 21)
# Word n-gram sizes used to measure repetition within a text.
REPEAT_LENGTHS = (1, 2, 4, 8)
N_FEATURES = 2 * (len(BYTE_CLASSES) + len(LENGTH_CLASSES) + len(REPEAT_LENGTHS) + 3) + 1

NEWTON_STEPS = 50
# Strengths are clamped to this limit and binned at this width, which bounds the size of their histogram.
STRENGTH_BIN_WIDTH = 1 / 256
STRENGTH_LIMIT = 128.0


@dataclass(frozen=True)
class Ranker:
    """Feature weights and a logistic calibration that maps strength to the probability of being preferred.

    A ranker fitted without preferences has all-zero weights: it scores all texts equally and rejects none.
    """

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    intercept: float = math.inf


def preferences_from_labels(
    labels: DataFrame, max_labels: int = MAX_LABELS, pairs_per_doc: int = 3
) -> DataFrame:
    """Build preference pairs of ``winner`` (1) and ``loser`` (0) from binary ``quality`` labels.

    Samples the ``max_labels`` ids with the lowest hashes and pairs each with ``pairs_per_doc`` documents of the
    opposite label. Null ids, null labels and ids with conflicting labels are dropped, and repeated labels are
    deduplicated. Returns no pairs unless both classes are present.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    sort_keys = (xxhash64("doc_id"), col("doc_id"))
    class_window = Window.partitionBy("quality")
    rank_in_class = row_number().over(class_window.orderBy(*sort_keys))
    sample = materialise(
        consistent_labels.orderBy(*sort_keys)
        .limit(max_labels)
        .withColumn("seat", rank_in_class)
    )
    class_counts = dict(sample.groupBy("quality").count().collect())
    opposite_count = when(col("quality") == 1, class_counts.get(0, 1)).otherwise(
        class_counts.get(1, 1)
    )
    sampled_ranks = array(
        *(
            pmod(xxhash64("doc_id", lit(seed)), opposite_count) + 1
            for seed in range(pairs_per_doc)
        )
    )
    pair_keys = sample.select(
        col("doc_id").alias("rival"),
        (1 - col("quality")).alias("quality"),
        explode(sampled_ranks).alias("seat"),
    )
    pair = when(col("quality") == 1, array("doc_id", "rival")).otherwise(
        array("rival", "doc_id")
    )
    matched = pair_keys.join(broadcast(sample), ["quality", "seat"])
    return matched.select(pair[0].alias("winner"), pair[1].alias("loser"))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-3,
) -> Ranker:
    """Minimise the mean logistic loss on the feature differences of ``winner`` and ``loser``, with a ridge penalty.

    Both columns reference a ``doc_id``; features come from ``text`` only. Uses at most ``max_pairs`` pairs, chosen by
    lowest hash. Pairs with a null or unknown id are ignored. For duplicate ids, the lexicographically smallest feature
    vector is kept.
    """
    configure_arrow_batch_size(docs.sparkSession)
    pairs = preferences.select("winner", "loser").filter(col("winner") != col("loser"))
    pairs = materialise(
        pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(max_pairs)
    )
    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id")).distinct()

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(), np.full(len(texts), N_FEATURES)
        )

    aliased = AliasedFrame(docs)
    texts = aliased.frame.select(
        aliased["doc_id"].alias("doc_id"), aliased["text"].alias("text")
    )
    features_df = texts.join(broadcast(ids), "doc_id", "semi").select(
        "doc_id", compute_features("text").alias("features")
    )
    sample = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    row_by_id = {doc_id: row for row, doc_id in enumerate(sample["doc_id"].to_pylist())}
    pair_indices = [
        (row_by_id[winner], row_by_id[loser])
        for winner, loser in pairs.collect()
        if {winner, loser} <= row_by_id.keys()
    ]
    if not pair_indices:
        return Ranker(np.zeros(N_FEATURES))
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return _fit(features, *np.array(sorted(pair_indices)).T, penalty)


def with_strength(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed from each row's full ``text``.

    Null is treated as empty, and identical texts get identical strengths. Other columns are preserved unless an output
    column has the same name.
    """

    @arrow_udf("double")
    def compute_strength(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_features(texts) * ranker.weights).sum(axis=1) + ranker.bias
        )

    configure_arrow_batch_size(docs.sparkSession)
    aliased = AliasedFrame(docs)
    return aliased.restore(
        aliased.frame.withColumn("strength", compute_strength(aliased["text"])),
        ["strength"],
    )


def with_verdict(
    ranked: DataFrame,
    ranker: Ranker,
    rejection_rate: float | None = None,
    passing_score: float = 0.7,
) -> DataFrame:
    """Add ``accepted`` and a ``score`` between 0 and 1, rejecting the bottom ``rejection_rate`` fraction of rows.

    The rate defaults to the ranker's estimate of the fraction of low-quality rows in this corpus. The score increases
    with ``strength`` and equals ``passing_score`` at the threshold. Tied rows are accepted or rejected together, so the
    threshold is chosen to match the rate as closely as possible. A null strength produces nulls, and empty input
    produces empty output. Other columns are preserved unless an output column has the same name.
    """
    if not 0 < passing_score < 1 or not 0 <= (rejection_rate or 0) <= 1:
        raise ValueError("the passing score and the rejected share lie between 0 and 1")
    aliased = AliasedFrame(ranked)
    strength = when(
        aliased["strength"].isNotNull(),
        least(greatest(aliased["strength"], lit(-STRENGTH_LIMIT)), lit(STRENGTH_LIMIT)),
    )
    bins = (
        aliased.frame.groupBy(F.round(strength / STRENGTH_BIN_WIDTH).alias("bin"))
        .count()
        .toArrow()
    )
    bins = bins.drop_null().sort_by("bin")
    threshold = _histogram_quantile(
        bins["bin"].to_numpy() * STRENGTH_BIN_WIDTH,
        bins["count"].to_numpy(),
        ranker,
        rejection_rate,
    )
    score = 1 / (1 + exp(threshold - strength) * (1 / passing_score - 1))
    scored_df = aliased.frame.withColumn("score", score).withColumn(
        "accepted", col("score") >= passing_score
    )
    return aliased.restore(scored_df, ["score", "accepted"])


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one row per text: byte-class, word-length and repetition ratios, their square roots, and log length."""
    return np.vstack(
        [
            np.empty((0, N_FEATURES)),
            *(
                _extract_features(Words(texts[rows]))
                for rows in iter_text_slices(texts)
            ),
        ]
    )


def _extract_features(words: Words) -> np.ndarray:
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)[:, None]
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for byte_class, members in enumerate(BYTE_CLASSES):
        byte_to_class[list(members)] = byte_class
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.bounds[1:-1])
        ]
    )
    byte_ratios = (
        byte_counts
        @ np.eye(len(BYTE_CLASSES) + 1)[byte_to_class]
        / np.maximum(np.diff(words.bounds), 1)[:, None]
    )

    num_bins = len(LENGTH_CLASSES) + 1
    length_bins = np.searchsorted(LENGTH_CLASSES, words.ends - words.starts, "right")
    length_counts = np.bincount(
        words.owners * num_bins + length_bins, minlength=num_texts * num_bins
    ).reshape(num_texts, num_bins)

    bigrams = words.window_starts(2)
    repeat_counts = [
        np.bincount(
            words.owners[bigrams[words.hashes[bigrams] == words.hashes[bigrams + 1]]],
            minlength=num_texts,
        )
    ]
    for length in REPEAT_LENGTHS:
        starts = words.window_starts(length)
        hashes = (window_hashes(words.hashes, length)[starts] >> np.uint64(16)).view(
            np.int64
        )
        packed_keys = np.sort(words.owners[starts] << 48 | hashes)
        repeat_counts.append(
            np.bincount(
                packed_keys[1:][np.diff(packed_keys) == 0] >> 48, minlength=num_texts
            )
        )

    ratios = np.hstack(
        [
            byte_ratios,
            length_counts / word_counts,
            np.column_stack(repeat_counts) / word_counts,
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios), np.log(word_counts) / 10])


def _fit(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> Ranker:
    # Floor the scale so that a feature that is nearly constant in the sample cannot dominate on texts where it varies.
    scale = np.maximum(features.std(axis=0), 0.05)
    weights = (
        _minimise_logistic_loss((features[winners] - features[losers]) / scale, penalty)
        / scale
    )
    bias = -float((features @ weights).mean())
    inputs = np.column_stack([features @ weights + bias, np.ones(len(features))])
    signed_inputs = np.vstack([inputs[np.unique(winners)], -inputs[np.unique(losers)]])
    slope, intercept = _minimise_logistic_loss(signed_inputs, 0.01 / len(signed_inputs))
    return Ranker(weights, bias, float(slope), float(intercept))


def _minimise_logistic_loss(margins: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the L2-regularised logistic loss of ``margins @ weights`` using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(margins @ weights)).mean()
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(margins.shape[1])
    for _ in range(NEWTON_STEPS):
        errors = _sigmoid(-(margins @ weights))
        gradient = penalty * weights - errors @ margins / len(margins)
        hessian = (margins.T * (errors * (1 - errors))) @ margins / len(
            margins
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _histogram_quantile(
    strengths: np.ndarray, counts: np.ndarray, ranker: Ranker, quantile: float | None
) -> float:
    """Return the strength midway between the two non-empty bins that split the rows closest to ``quantile``."""
    if not len(counts):
        return 0.0
    rejection_prob = (
        _sigmoid(-ranker.slope * strengths - ranker.intercept)
        if quantile is None
        else quantile
    )
    rejected_bins = np.abs(
        np.append(0, counts.cumsum()) - (counts * rejection_prob).sum()
    ).argmin()
    padded = np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
    return float(padded[rejected_bins : rejected_bins + 2].mean())
