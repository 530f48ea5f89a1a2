import random
from itertools import product

import pytest
from pyspark.sql.functions import split

from curul.operators.similarity import edit_distance_join, word_subset_join
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(frame, max_edits):
    rng = random.Random(1)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "ñ"])
                + text[index + rng.randrange(2) :]
            )
        return text

    targets = {
        "".join(rng.choices("abñ-", k=length)) for length in range(25) for _ in range(3)
    }
    queries = {add_typos(target) for target in sorted(targets) for _ in range(5)}
    candidates = (
        (left, right)
        for left, right in product(queries, targets)
        if abs(len(left) - len(right)) <= max_edits
    )
    expected = [
        (*pair, distance)
        for pair in candidates
        if (distance := edit_distance(*pair)) <= max_edits
    ]
    result = edit_distance_join(
        frame("q string", zip(queries)),
        "q",
        frame("t string", zip(targets)),
        "t",
        max_edits,
    )
    assert_rows(result, expected)


def test_word_subset_join_ignores_order_and_allows_one_extra_target_word(frame):
    queries = frame("q string", zip(["b a", "a z"]))
    targets = frame("t string", zip(["a b", "c a b", "a b c d", "a"]))
    result = word_subset_join(queries, split("q", " "), targets, split("t", " "))
    assert_rows(result, [("b a", "a b", None), ("b a", "c a b", "c")])
