import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curul.llm.near_duplicates import MatchConfig, with_duplicate_class
from curul.llm.shingles import Shingles
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.side_by_side import run_concurrently


def weighted_shingles(text: str, size: int = 5) -> Counter:
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    a, b = np.array([(x[shingle], y[shingle]) for shingle in x | y], float).T
    is_shared = (a > 0) & (b > 0)
    return (
        1 / np.maximum(a / a[is_shared, None], b / b[is_shared, None]).sum(axis=1)
    ).sum()


def assign_duplicate_classes(texts: list[str]) -> list[int]:
    shingle_counts, class_ids = [weighted_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = class_ids[a] != class_ids[b] and not shingle_counts[
            a
        ].keys().isdisjoint(shingle_counts[b])
        if (
            is_candidate
            and probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_similarity_signatures_and_upper_bounds_agree_with_exact_jaccard():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefg", [8, 4, 2, 1, 1, 1, 1], k=rng.randint(1, 30)))
        for _ in range(12)
    ]
    shingles = Shingles(pa.array(texts), 1)
    signatures = shingles.signatures(4096)
    upper_bounds = shingles.similarity_ceilings()
    for a, b in combinations(range(len(texts)), 2):
        exact_similarity = probability_jaccard(
            weighted_shingles(texts[a], 1), weighted_shingles(texts[b], 1)
        )
        assert shingles.similarity(a, b) == pytest.approx(exact_similarity)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            exact_similarity, abs=0.035
        )
        assert upper_bounds[a, b] >= exact_similarity - 1e-12


def test_signatures_are_independent_of_batching():
    texts = [prose(1, 3), prose(2, 40), prose(3, 3000)]
    batch_signatures = Shingles(pa.array(texts), 5).signatures(192)
    assert batch_signatures.tolist() == [
        Shingles(pa.array([text]), 5).signatures(192)[0].tolist() for text in texts
    ]


@run_concurrently
@pytest.mark.parametrize("cohort_seats", [3, 384])
def test_duplicate_classes_match_brute_force(frame, cohort_seats):
    rng = random.Random(1)
    chain_texts = [prose(1, 120)]
    for _ in range(15):
        chain_texts.append(apply_random_edits(chain_texts[-1], 2, rng))
    star_texts = [
        prose(2, 60),
        *(apply_random_edits(prose(2, 60), 1, rng) for _ in range(40)),
    ]
    borderline_texts = [apply_random_edits(prose(3, 44), 1, rng) for _ in range(50)]
    shared_prefix_texts = [f"{prose(4, 60)} {prose(100 + n, 3 + n)}" for n in range(25)]
    texts = [
        *chain_texts,
        *star_texts,
        *borderline_texts,
        *shared_prefix_texts,
        *(prose(200 + n, 50) for n in range(10)),
    ]
    rng.shuffle(texts)
    docs_df = frame("doc_id bigint, text string", enumerate(texts))
    actual_df = with_duplicate_class(
        docs_df, MatchConfig(cohort_seats=cohort_seats)
    ).select("doc_id", "class_id", "kept")
    assert_rows(
        actual_df,
        [
            (doc_id, class_id, doc_id == class_id)
            for doc_id, class_id in enumerate(assign_duplicate_classes(texts))
        ],
    )


@run_concurrently
def test_handles_edge_case_rows(frame):
    duplicate_text = prose(1, 30)
    long_text = prose(2, 60_000)
    rows = [
        (None, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "Two words"),
        (7, "two\tWORDS"),
        (8, "two other"),
        (9, f"{long_text} {prose(3, 100)}"),
        (10, f"{prose(4, 100)} {long_text}"),
        (11, f"{long_text} {prose(5, 40_000)}"),
        (12, "a b c d e f g h"),
        (13, "a b c d e f g h i"),
        (None, "alone"),
    ]
    actual = collect_checking_passthrough(
        with_duplicate_class(
            with_conflicting_columns(frame("doc_id bigint, text string", rows))
        )
    )
    class_ids = [2, 2, 2, 3, 3, 3, 6, 6, 8, 9, 9, 11, 12, 12, None]
    assert Counter(
        (row["doc_id"], row["class_id"], row["class_size"]) for row in actual
    ) == Counter(
        (doc_id, class_id, class_ids.count(class_id))
        for (doc_id, _), class_id in zip(rows, class_ids)
    )
    assert Counter(row["doc_id"] for row in actual if row["kept"]) == Counter(
        set(class_ids)
    )


@run_concurrently
def test_empty_input_returns_no_rows(frame):
    assert_rows(with_duplicate_class(frame("doc_id bigint, text string", [])), [])
