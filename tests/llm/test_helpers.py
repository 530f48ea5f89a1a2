import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from curul.llm.arrays import pack_columns, sort_hashes, union_sets, unpack
from curul.llm.tables import AliasedFrame, with_position
from curul.llm.words import SLICE_BYTES, Words, iter_text_slices
from tests.llm.corpus import split_words
from tests.side_by_side import run_concurrently


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB É\t\n\x0b\x1c\xa0\x00")))
def test_word_splitting_matches_reference_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    decoded_words = [word.decode() for word in words.vocabulary[words.codes]]
    words_by_text = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [
        split_words(text and text.replace("B", "b")) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 2**64 - 1))))
def test_pack_and_unpack_round_trip(pairs):
    columns = np.array(pairs, np.uint64).reshape(-1, 2).T
    assert unpack(pack_columns(*columns)).tolist() == columns.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_sort_hashes_orders_by_all_64_bits(values):
    hashes, order = sort_hashes(np.array(values, np.uint64))
    assert hashes.tolist() == sorted(values) and order.tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_slices_are_bounded_but_never_split_a_text():
    half_slice = "x" * (SLICE_BYTES // 2)
    assert list(
        iter_text_slices(pa.array([half_slice, None, half_slice, half_slice * 5, "y"]))
    ) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_union_sets_uses_smallest_member_as_root():
    roots = np.arange(7)
    union_sets(roots, np.array([6, 5, 4]), np.array([5, 3, 1]))
    union_sets(roots, np.array([6]), np.array([4]))
    assert roots.tolist() == [0, 1, 2, 1, 1, 1, 1]


def test_restore_overwrites_matching_columns_and_preserves_duplicate_names(frame):
    aliased = AliasedFrame(
        frame("a int, b int, c int", [(1, 2, 3)]).toDF("Score", "twin", "twin")
    )
    restored_df = aliased.restore(
        aliased.frame.withColumn("score", aliased["score"] + 10), ["score"]
    )
    assert (restored_df.columns, tuple(restored_df.first())) == (
        ["twin", "twin", "score"],
        (2, 3, 11),
    )


@run_concurrently
def test_positions_follow_sort_order_across_partitions(spark):
    sorted_df = (
        spark.range(500)
        .repartitionByRange(7, desc("id"))
        .sortWithinPartitions(desc("id"))
    )
    assert dict(with_position(sorted_df).collect()) == {
        row_id: 499 - row_id for row_id in range(500)
    }
