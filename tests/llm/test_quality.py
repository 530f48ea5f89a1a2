import zlib

import numpy as np
import pytest

from curul.llm.jobs import quality_scores
from curul.llm.quality import (
    N_FEATURES,
    Ranker,
    fit_ranker,
    preferences_from_labels,
    with_strength,
    with_verdict,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    collect_records,
    read_sample_records,
    with_conflicting_columns,
)
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labeled_texts(count: int) -> tuple[list, list]:
    texts = [(n, (prose if n % 3 else junk)(n, 40 + n)) for n in range(count)]
    return texts, [(n, int(n % 3 > 0)) for n in range(count)]


def test_held_out_predictions_match_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_records(sample, "labels")
    }
    results = collect_records(quality_scores(spark, sample))
    assert len(results) == len(read_sample_records(sample, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in results
    )
    held_out = [row for row in results if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )


def test_held_out_labels_do_not_affect_scores(spark, frame, tmp_path):
    texts, labels = make_labeled_texts(60)
    flipped = [
        (n, 1 - label if zlib.crc32(str(n).encode()) % 4 == 2 else label)
        for n, label in labels
    ]
    for name, rows in (("true", labels), ("flipped", flipped)):
        frame(DOCS, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        frame(LABELS, rows).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert_rows(
        quality_scores(spark, f"{tmp_path}/true"),
        collect_sorted_rows(quality_scores(spark, f"{tmp_path}/flipped")),
    )


def test_preference_pairs_use_bounded_sample_of_valid_labels(frame):
    labels_df = frame(
        LABELS,
        [
            *((n, n % 2) for n in range(100)),
            (1, 1),
            (None, 1),
            (200, None),
            (300, 0),
            (300, 1),
        ],
    )
    pairs = collect_sorted_rows(preferences_from_labels(labels_df, max_labels=30))
    assert len(pairs) == 90 and len({n for pair in pairs for n in pair}) == 30
    assert all(
        winner % 2 == 1 and loser % 2 == 0 and loser < 100 for winner, loser in pairs
    )


@pytest.mark.parametrize(
    "share, rejected", [(0, []), (0.2, [0, 1]), (0.55, [0, 1, 2, 2, 2, 2]), (None, [])]
)
def test_quantile_threshold_does_not_split_ties(frame, share, rejected):
    ranked_df = frame(
        "strength double", zip([0.0, 1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 1e9, None])
    )
    classified_df = with_verdict(ranked_df, Ranker(np.zeros(N_FEATURES)), share)
    assert_rows(
        classified_df.filter("NOT accepted").select("strength"),
        zip(map(float, rejected)),
    )


def test_scores_edge_case_documents(frame):
    texts, labels = make_labeled_texts(60)
    edge_cases = [
        (None, prose(70, 50)),
        (101, None),
        (102, ""),
        (103, f"{prose(71, 500)} {junk(72, 200_000)}"),
        texts[1],
    ]
    docs_df = with_conflicting_columns(frame(DOCS, texts + edge_cases))
    ranker = fit_ranker(
        docs_df, preferences_from_labels(frame(LABELS, [*labels, (999, 0)]))
    )
    results = collect_checking_passthrough(
        with_verdict(with_strength(docs_df, ranker), ranker)
    )
    scores = {row["doc_id"]: row["score"] for row in results}
    assert len(results) == 65 and all(
        0 <= row["score"] == scores[row["doc_id"]] <= 1 for row in results
    )
    assert scores[101] == scores[102] and scores[103] < 0.7 <= scores[None]
    assert [int(scores[n] >= 0.7) for n, _ in labels] == [label for _, label in labels]


@pytest.mark.parametrize("count", [0, 5])
def test_accepts_all_documents_without_preference_pairs(frame, count):
    docs_df = frame(DOCS, make_labeled_texts(count)[0])
    ranker = fit_ranker(
        docs_df, preferences_from_labels(frame(LABELS, [(n, 1) for n in range(count)]))
    )
    assert_rows(
        with_verdict(with_strength(docs_df, ranker), ranker).select("accepted"),
        [(True,)] * count,
    )
