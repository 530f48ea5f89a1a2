import hashlib
import os
from array import array
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curul.llm.bpe import decode_tokens, encode_texts
from curul.llm.chunks import Encoder, chunk_texts
from curul.llm.jobs import token_round_trip
from curul.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    read_sample_records,
    with_conflicting_columns,
)
from tests.side_by_side import run_concurrently

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\N{EM SPACE}'",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Vocabulary(spark).encoder()


def ids_of(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, " the", "word", "123", "?!"])
        | st.text(max_size=3),
        max_size=40,
    ),
    st.data(),
)
def test_stitch_matches_reference_for_any_chunk_boundaries(encoder, fragments, data):
    text = "".join(fragments)
    boundaries = sorted(
        {0, len(text), *data.draw(st.lists(st.integers(0, len(text)), max_size=4))}
    )
    chunks = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert array(
        "I", encoder.stitch((chunk, encoder.encode(chunk)) for chunk in chunks)
    ).tolist() == ids_of(text)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, *"\u1680\u205f\u3000é", " the"])
            | st.text(max_size=3)
        ).map("".join)
    )
)
def test_batch_encoding_matches_per_text_encoding(encoder, texts):
    assert [array("I", ids).tolist() for ids in encoder.encode_all(texts)] == list(
        map(ids_of, texts)
    )


def test_repeated_word_is_encoded_once_per_batch():
    encode_calls = []

    def encode_bytes(text: str) -> bytes:
        encode_calls.append(text)
        return array("I", list(text.encode())).tobytes()

    texts = [f"{number} again and again" for number in range(50)]
    actual = Encoder(encode_bytes, [1] * 256).encode_all(texts)
    assert "".join(encode_calls).count("again") == 1
    assert actual == list(map(encode_bytes, texts))


def test_chunk_boundaries_are_content_defined():
    texts = [prose(1, 2000), f"{prose(2, 33)} {prose(1, 2000)}", None]
    original_chunks, shifted_chunks, null_chunks = chunk_texts(pa.array(texts), 256)
    assert [
        b"".join(original_chunks).decode(),
        b"".join(shifted_chunks).decode(),
        null_chunks,
    ] == [*texts[:2], []]
    assert (
        len(original_chunks) > 20
        and original_chunks[2:] == shifted_chunks[-len(original_chunks) + 2 :]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_encoding_matches_reference_across_unicode_code_points(encoder):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 2000):
        text = "'s".join(characters[start : start + 2000])
        assert array("I", encoder.encode(text)).tolist() == ids_of(text)


@run_concurrently
@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_edge_case_rows_match_reference_and_round_trip(spark, frame, chunk_bytes):
    shared_text = prose(1, 600)
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_FRAGMENTS) * 9,
        "語言模型🙂" * 400,
        "a" * 50_000,
        prose(2, 30_000),
        f"x {shared_text}",
        shared_text,
    ]
    rows = [*enumerate(texts), (8, shared_text), (None, "no id")]
    vocabulary = Vocabulary(spark)
    docs_df = with_conflicting_columns(frame("doc_id bigint, text string", rows))
    actual = collect_checking_passthrough(
        decode_tokens(encode_texts(docs_df, vocabulary, chunk_bytes), vocabulary)
    )
    assert Counter(
        (row["doc_id"], row["text"], row["n_tokens"], *row["token_ids"])
        for row in actual
    ) == Counter(
        (doc_id, text or "", len(ids_of(text)), *ids_of(text)) for doc_id, text in rows
    )
    chunk_counts = {
        row["doc_id"]: (row["n_shared_chunks"], row["n_chunks"]) for row in actual
    }
    assert (
        chunk_counts[8][0] == chunk_counts[8][1] > 3
        and chunk_counts[7][0] >= chunk_counts[7][1] - 2
        and chunk_counts[None] == (0, 1)
    )


@run_concurrently
def test_decoding_malformed_sequences_matches_reference(spark, frame):
    sequences = [ids_of("語🙂")[:-1], ids_of("語🙂")[1:], [50256, 99_999, 64], []]
    encoded_df = frame(
        "n int, token_ids array<int>", enumerate([*sequences, None, [None, -3, 64]])
    )
    expected = [
        *(library().decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
    assert_rows(
        decode_tokens(encoded_df, Vocabulary(spark)).drop("token_ids"),
        enumerate(expected),
    )


@run_concurrently
def test_empty_input_returns_no_rows(spark, frame):
    assert_rows(encode_texts(frame("text string", []), Vocabulary(spark)), [])


@run_concurrently
def test_sample_round_trips_exactly(spark, sample):
    def build_expected_row(doc_id: int, text: str | None, **_) -> tuple:
        payloads = array("I", ids_of(text)), (text or "").encode()
        return (
            doc_id,
            len(payloads[0]),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual_df = token_round_trip(spark, sample).drop("n_chunks", "n_shared_chunks")
    assert_rows(
        actual_df,
        [build_expected_row(**row) for row in read_sample_records(sample, "documents")],
    )
