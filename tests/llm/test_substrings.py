import random
from collections import Counter

import pytest

from curul.llm.jobs import repeated_passages
from curul.llm.substrings import remove_repeated_passages, with_repeat_length
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    collect_records,
    run_llm_sql_file,
    with_conflicting_columns,
    split_words,
)
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def reference_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    texts = [split_words(text) for text in texts]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    covered = [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        for ngrams in doc_ngrams
    ]
    return [
        [word for i, word in enumerate(words) if i not in drop_indices]
        for words, drop_indices in zip(texts, covered)
    ]


@pytest.mark.parametrize("window, first_length", [(1, 1), (7, 1), (12, 3)])
def test_dense_repeats_match_brute_force(frame, window, first_length):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab" if window > 7 else "abc", k=rng.randint(0, 40)))
        + " z"
        for _ in range(60)
    ]
    docs_df = frame("doc_id bigint, text string", enumerate(texts)).repartition(3)
    results = collect_records(
        remove_repeated_passages(
            docs_df, window, first_length, windows_per_bucket=50
        ).orderBy("doc_id")
    )
    assert [
        split_words(row["text"]) for row in results
    ] == reference_deduplicated_words(texts, window)


def test_removes_repeated_passages_from_edge_case_documents(frame):
    shared = prose(1, 35)
    too_short = prose(2, 34)
    duplicate = prose(3, 50)
    long_text = prose(4, 250_000)
    rows = [
        (1, f" before\t{shared}\n\nafter  end "),
        (None, shared.replace(" ", "\r\n")),
        (3, f"x {too_short} y"),
        (4, f"v {too_short} w"),
        (5, duplicate),
        (5, duplicate),
        (6, None),
        (7, ""),
        (8, " \n"),
        (9, f"{long_text} {shared}"),
        (10, "la " * 36),
        (11, "lo " * 35),
    ]
    results = collect_checking_passthrough(
        remove_repeated_passages(
            with_conflicting_columns(frame("doc_id bigint, text string", rows))
        )
    )
    cleaned = {1: " before\tafter  end ", None: "", 5: "", 9: f"{long_text} ", 10: ""}
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(
        (n, cleaned.get(n, text)) for n, text in rows
    )
    removal_stats = {
        row["doc_id"]: (row["n_words"], row["n_removed"], row["removed_spans"])
        for row in results
    }
    assert removal_stats[1] == (38, 35, [{"start": 1, "end": 36}])
    assert removal_stats[9] == (250_035, 35, [{"start": 250_000, "end": 250_035}])
    assert removal_stats[6] == removal_stats[7] == removal_stats[8] == (0, 0, [])


def test_repeat_length_doubles_until_no_candidates_remain(frame):
    texts = [
        prose(1, 70),
        "a " + prose(1, 70),
        prose(2, 31),
        prose(2, 31) + " b",
        prose(3, 200),
        None,
    ]
    result_df = with_repeat_length(
        frame("doc_id bigint, text string", enumerate(texts)), first_length=16
    )
    assert_rows(result_df.drop("text"), enumerate([64, 64, 16, 16, 0, 0]))


def test_empty_input_returns_no_rows(frame):
    assert_rows(remove_repeated_passages(frame("text string", [])), [])


def test_sample_output_matches_reference_sql(spark, sample):
    assert_rows(
        repeated_passages(spark, sample), run_llm_sql_file("repeated_passages", sample)
    )
