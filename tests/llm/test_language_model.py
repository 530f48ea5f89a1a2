import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curul.llm import language_model
from curul.llm.arrays import mix, unpack_batches
from curul.llm.bloom import CountEncoding, build_shard, probe_levels
from curul.llm.jobs import language_model_scores
from curul.llm.language_model import (
    FREQUENT_TOKENS,
    MAX_BROADCAST_BYTES,
    Smoothing,
    score_texts,
    train_language_model,
)
from curul.llm.tables import materialise
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    collect_records,
    run_llm_sql_file,
    with_conflicting_columns,
    split_words,
)
from tests.plans.test_task_sizes import collect_stage_metrics
from tests.side_by_side import run_concurrently

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    words = [f"w{n}" for n in range(60)]
    weights = [1 / (n + 1) ** 2 for n in range(60)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 30)))
        for _ in range(count)
    ]


def reference_interpolated_scores(
    training_texts: list[str], texts: list[str], encoding: CountEncoding
) -> list[float]:
    def extract_trigrams(text: str) -> list[tuple]:
        tokens = ["<start>", "<start>", *split_words(text), "<end>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def estimate_count(ngram: tuple) -> float:
        if set(ngram) == {"<start>"}:
            return len(training_texts)
        quantised = encoding.count_of(
            encoding.level_of(np.array([ngram_counts[ngram]]))
        )[0]
        return (
            ngram_counts[ngram]
            if len(ngram) == 1
            else min(quantised, estimate_count(ngram[1:]), estimate_count(ngram[:-1]))
        )

    def compute_probability(trigram: tuple) -> float:
        probability = (ngram_counts[trigram[2:]] + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for weight, ngram in zip(Smoothing().weights, (trigram[1:], trigram)):
            if estimate_count(ngram[:-1]) >= encoding.min_count:
                probability = (
                    weight * estimate_count(ngram) / estimate_count(ngram[:-1])
                    + (1 - weight) * probability
                )
        return probability

    ngram_counts = Counter(
        trigram[start:]
        for text in training_texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    return [
        sum(
            math.log10(compute_probability(trigram))
            for trigram in extract_trigrams(text)
        )
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    encoding = CountEncoding(min_count=1)
    keys = mix(np.arange(40_000, dtype=np.uint64))
    counts = np.append(
        np.random.default_rng(0).zipf(1.8, 20_000), np.zeros(20_000, int)
    )
    bits = np.frombuffer(build_shard(keys, counts, encoding), np.uint8)
    levels = probe_levels(
        bits, np.array([0, len(bits)]), keys, np.full(len(keys), 64), encoding
    )
    errors = levels - encoding.level_of(counts)
    assert errors.min() == 0 and (errors > 0).mean() < 2 / 2**encoding.probes


def test_quantisation_levels_decode_to_bucket_midpoints():
    assert CountEncoding().count_of(
        CountEncoding().level_of(np.arange(9))
    ).tolist() == [0, 0, 2.5, 2.5, 5.5, 5.5, 5.5, 5.5, 11.5]


@run_concurrently
@pytest.mark.parametrize("min_count", [1, 2])
def test_scores_match_reference_model(frame, min_count):
    training_texts = generate_random_texts(150)
    texts = [*generate_random_texts(20), "never seen"]
    encoding = CountEncoding(min_count, probes=30)
    model = train_language_model(
        frame(DOCS_SCHEMA, enumerate(training_texts)),
        coding=encoding,
        ngrams_per_shard=40,
    )
    actual_df = score_texts(frame(DOCS_SCHEMA, enumerate(texts)), model).select(
        "doc_id", "score"
    )
    assert_rows(
        actual_df,
        enumerate(reference_interpolated_scores(training_texts, texts, encoding)),
    )


@run_concurrently
def test_scores_match_with_and_without_broadcast(frame):
    docs_df = frame(
        DOCS_SCHEMA, enumerate([*generate_random_texts(200), None])
    ).repartition(3)
    model = train_language_model(docs_df.filter("doc_id < 150"))
    expected_df = materialise(score_texts(docs_df, model, frequent_tokens=3))
    assert_rows(
        score_texts(docs_df, model, max_broadcast_bytes=0, frequent_tokens=3),
        collect_sorted_rows(expected_df),
    )
    assert_rows(score_texts(docs_df, model), collect_sorted_rows(expected_df))


@run_concurrently
@pytest.mark.parametrize("limit", [0, MAX_BROADCAST_BYTES], ids=["routed", "broadcast"])
@pytest.mark.parametrize("frequent_tokens", [0, 3, FREQUENT_TOKENS])
def test_rare_and_long_tokens_are_scored_with_exact_counts(
    frame, frequent_tokens, limit
):
    long_token = "x" * 99
    encoding = CountEncoding(min_count=2, probes=30)
    training_texts = [
        *generate_random_texts(150),
        "w0 once w1",
        *[f"w0 {long_token} w1"] * 4,
    ]
    texts = [
        *generate_random_texts(20),
        "once",
        f"w0 {long_token} w1 once",
        "never seen",
        "",
    ]
    model = train_language_model(
        frame(DOCS_SCHEMA, enumerate(training_texts)), coding=encoding
    )
    actual_df = score_texts(
        frame(DOCS_SCHEMA, enumerate(texts)).repartition(3),
        model,
        limit,
        frequent_tokens,
    )
    assert_rows(
        actual_df.select("doc_id", "score"),
        enumerate(reference_interpolated_scores(training_texts, texts, encoding)),
    )


def test_scoring_does_not_shuffle_one_row_per_text_or_rare_token(spark):
    docs_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS doc_id", "format_string('a%d b%d', id, id % 7) AS text"
    )
    model = train_language_model(docs_df)
    shuffle_record_counts = collect_stage_metrics(
        spark,
        lambda: score_texts(docs_df, model, frequent_tokens=3),
        "shuffleWriteRecords",
    )
    assert sum(shuffle_record_counts) < 2_000


def test_scores_are_unchanged_by_smaller_shard_limit(frame, monkeypatch):
    docs_df = frame(
        DOCS_SCHEMA, enumerate([*generate_random_texts(200), "never seen", None])
    ).repartition(6)
    model = train_language_model(docs_df.filter("doc_id < 150"))
    expected = collect_sorted_rows(score_texts(docs_df, model))
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 20)
    assert_rows(score_texts(docs_df, model, frequent_tokens=3), expected)


def test_key_batches_stay_large_with_thousands_of_shards():
    keys = np.sort(mix(np.arange(100_000, dtype=np.uint64)))
    packed_keys = language_model._pack_by_rack(4096, keys)
    assert len(packed_keys) == 256 and np.array_equal(
        np.concatenate([*unpack_batches([packed_keys])], axis=1)[0], keys
    )


@run_concurrently
def test_shards_grouped_for_shuffle_keep_separate_counts(frame):
    training_texts = generate_random_texts(150)
    texts = [*generate_random_texts(20), "never seen"]
    encoding = CountEncoding(1, probes=30)
    model = train_language_model(
        frame(DOCS_SCHEMA, enumerate(training_texts)).repartition(3),
        coding=encoding,
        ngrams_per_shard=20,
    )
    actual_df = score_texts(
        frame(DOCS_SCHEMA, enumerate(texts)).repartition(3),
        model,
        max_broadcast_bytes=0,
    )
    assert model.shard_count > 4 * language_model.MIN_SHARDS
    assert_rows(
        actual_df.select("doc_id", "score"),
        enumerate(reference_interpolated_scores(training_texts, texts, encoding)),
    )


@run_concurrently
def test_handles_edge_case_rows(frame):
    rows = [
        (1, None),
        (2, ""),
        (3, "The É"),
        (3, "The É"),
        (None, "the\tÉ"),
        (5, prose(1, 200_000)),
        (6, "x" * 99),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    actual = collect_checking_passthrough(
        score_texts(docs_df, train_language_model(docs_df))
    )
    assert Counter(row["n_tokens"] for row in actual) == Counter(
        [1, 1, 3, 3, 3, 200_001, 2]
    )
    assert all(
        row["n_known"] == row["n_tokens"] and -math.inf < row["score"] < 0
        for row in actual
    )
    assert (
        len({(row["n_tokens"], row["score"], row["base_score"]) for row in actual}) == 4
    )


@run_concurrently
def test_training_and_scoring_handle_empty_input(frame):
    model = train_language_model(frame(DOCS_SCHEMA, []))
    assert_rows(score_texts(frame(DOCS_SCHEMA, []), model), [])
    assert_rows(
        score_texts(frame(DOCS_SCHEMA, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )


@run_concurrently
def test_sample_base_scores_match_sql_and_context_improves_held_out_scores(
    spark, sample
):
    scored_df = language_model_scores(spark, sample)
    assert_rows(
        scored_df.drop("score"), run_llm_sql_file("language_model_scores_base", sample)
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in collect_records(scored_df.filter("held_out"))
        )
        > 0
    )


@run_concurrently
def test_singleton_training_ngrams_contribute_to_held_out_score(spark, tmp_path):
    passage = " ".join(f"p{n}" for n in range(30))
    training_texts = [passage, *generate_random_texts(40)]
    folds = {n: zlib.crc32(b"%d" % n) % 10 for n in range(100)}
    doc_ids = [min(folds, key=folds.get), *(n for n in folds if folds[n])][
        : 1 + len(training_texts)
    ]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": [passage, *training_texts]}),
        tmp_path / "documents.parquet",
    )
    expected = reference_interpolated_scores(
        training_texts, [passage], CountEncoding(min_count=1)
    )
    assert_rows(
        language_model_scores(spark, str(tmp_path)).filter("held_out").select("score"),
        zip(expected),
    )
