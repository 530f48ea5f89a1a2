"""Byte-level BPE encoding and decoding, with chunk deduplication so that shared text is encoded only once.

Texts are split into content-defined chunks. Spark counts chunk digests across the corpus, encodes each repeated chunk
from one representative text, and joins the token ids to every text containing that chunk. The remaining segments are
then encoded, once per distinct word in a batch, and tokens are corrected at segment boundaries. Only the tokenizer is
broadcast.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    md5,
    unhex,
    xxhash64,
)

from curul.llm.arrays import to_list_array
from curul.llm.chunks import ID_BYTES, Encoder, chunk_texts
from curul.llm.tables import (
    AliasedFrame,
    materialise,
    materialise_result,
    configure_arrow_batch_size,
)
from curul.llm.vocabulary import Vocabulary
from curul.operators.joins import aggregate_by_key

CHUNK_BYTES = 512


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, identical to tokenizing the whole text without adding special tokens.

    Also adds ``n_tokens``, ``n_chunks`` and ``n_shared_chunks``, the number of chunks that reused a shared encoding.
    ``chunk_bytes`` is the mean chunk size; it affects how much is deduplicated but never the token ids.

    Returns one row per input row, so empty input gives empty output. Null and empty texts have no tokens, duplicate
    rows get identical ids, and texts are never truncated. Other columns pass through unless an output column has the
    same name.
    """
    if chunk_bytes < 1:
        raise ValueError("chunks hold at least one byte")

    @arrow_udf(
        "token_ids array<int>, n_tokens bigint, n_chunks bigint, n_shared_chunks bigint"
    )
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for compressed, shared_chunks in batches:
            yield _encode_batch(
                encoder,
                chunk_texts(_decompress_text(compressed), chunk_bytes),
                shared_chunks,
            )

    aliased = AliasedFrame(docs_df)
    keyed_df = aliased.frame.withColumns(
        {
            "key": xxhash64(aliased["text"]),
            "compressed": _compress_text(aliased["text"]),
        }
    )
    texts_df = keyed_df.select("key", aliased["text"].alias("text"))
    shared_df = materialise_result(
        docs_df.sparkSession,
        lambda: _encode_shared_chunks(texts_df, vocabulary, chunk_bytes),
    )
    encoded_df = keyed_df.join(shared_df, "key", "left").withColumn(
        "encoded", encode("compressed", "shared")
    )
    output_cols = ["token_ids", "n_tokens", "n_chunks", "n_shared_chunks"]
    return aliased.restore(
        encoded_df.select(*aliased.aliases, "encoded.*"), output_cols, without=["text"]
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD. Other
    columns pass through unless an output column has the same name.
    """

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return vocabulary.decode(sequences)

    configure_arrow_batch_size(encoded_df.sparkSession)
    aliased = AliasedFrame(encoded_df)
    return aliased.restore(
        aliased.frame.withColumn("text", decode(aliased["token_ids"])), ["text"]
    )


def _encode_shared_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return, per text ``key``, the digests and token ids of its chunks that occur more than once in the corpus.

    Chunks are looked up by their 128-bit digest, so key collisions between texts are harmless.
    """

    @arrow_udf("array<binary>")
    def hash_chunks(batch: pa.Array) -> pa.Array:
        digests = [
            list(map(xxhash.xxh3_128_digest, chunks))
            for chunks in chunk_texts(batch, chunk_bytes)
        ]
        return pa.array(digests, pa.list_(pa.binary()))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            assigned_chunks = []
            for chunks, digests in zip(
                chunk_texts(_decompress_text(batch["compressed"]), chunk_bytes),
                batch["duties"],
            ):
                chunks_by_digest = {
                    xxhash.xxh3_128_digest(chunk): chunk for chunk in chunks
                }
                assigned_chunks += (
                    chunks_by_digest[digest].decode(errors="replace")
                    for digest in digests.as_py()
                )
            ids = pa.array(encoder.encode_all(assigned_chunks), pa.binary())
            yield pa.record_batch({"digest": batch["duties"].flatten(), "ids": ids})

    text_hash = unhex(md5("text")).alias("holder")
    chunks_df = texts_df.select("key", text_hash, hash_chunks("text").alias("digests"))
    chunks_df = chunks_df.select(
        "key", "holder", explode_outer("digests").alias("digest")
    )
    chunks_df = materialise(
        chunks_df.groupBy("key", "holder", "digest").count()
    ).filter("digest IS NOT NULL")
    counts_df = aggregate_by_key(
        chunks_df,
        ["digest"],
        F.sum("count").alias("count"),
        F.min("holder").alias("holder"),
    )
    assignments_df = (
        counts_df.filter("count > 1")
        .groupBy("holder")
        .agg(collect_list("digest").alias("duties"))
    )
    deduped_df = texts_df.select(
        text_hash, _compress_text(col("text")).alias("compressed")
    ).dropDuplicates(["holder"])
    encoded_df = materialise(
        deduped_df.join(assignments_df, "holder").mapInArrow(
            encode_chunks, "digest binary, ids binary"
        )
    )
    return (
        chunks_df.join(encoded_df, "digest")
        .groupBy("key")
        .agg(collect_list(array("digest", "ids")).alias("shared"))
    )


def _encode_batch(
    encoder: Encoder, chunked_texts: Iterator[list[bytes]], shared_chunks: pa.Array
) -> pa.StructArray:
    segmented_texts, counts = [], []
    for chunks, entries in zip(chunked_texts, shared_chunks):
        ids_by_digest = dict(entries.as_py() or ())
        shared_ids = [
            ids_by_digest.get(xxhash.xxh3_128_digest(chunk)) for chunk in chunks
        ]
        segmented_texts.append(list(_iter_segments(chunks, shared_ids)))
        counts.append((len(chunks), len(chunks) - shared_ids.count(None)))
    new_ids = iter(
        encoder.encode_all(
            [seg for text in segmented_texts for seg, ids in text if ids is None]
        )
    )
    packed = [
        encoder.stitch(
            (seg, next(new_ids) if ids is None else ids) for seg, ids in text
        )
        for text in segmented_texts
    ]
    n_tokens = np.array([len(ids) // ID_BYTES for ids in packed], np.int64)
    n_chunks, n_shared = np.array(counts, np.int64).reshape(-1, 2).T
    token_ids = to_list_array(np.frombuffer(b"".join(packed), np.int32), n_tokens)
    return pa.StructArray.from_arrays(
        [token_ids, n_tokens, n_chunks, n_shared],
        ["token_ids", "n_tokens", "n_chunks", "n_shared_chunks"],
    )


def _iter_segments(
    chunks: list[bytes], shared_ids: list[bytes | None]
) -> Iterator[tuple[str, bytes | None]]:
    """Yield shared chunks with their ids, and each run of unshared chunks as one segment to avoid boundary fix-ups."""
    for is_unshared, group in groupby(
        zip(chunks, shared_ids), lambda pair: pair[1] is None
    ):
        if is_unshared:
            yield b"".join(chunk for chunk, _ in group).decode(errors="replace"), None
        else:
            yield from ((chunk.decode(errors="replace"), ids) for chunk, ids in group)


def _compress_text(text: Column) -> Column:
    """Compress text with Zstandard, making it a third smaller in a shuffle than with Spark's default codec."""

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, text_bytes), pa.binary()
        )

    return compress(text)


def _decompress_text(compressed: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.large_binary(),
    )
