"""A byte-level BPE vocabulary for encoding and decoding individual chunks of text."""

import json
import os
import re
from array import array
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from curul.llm.arrays import lengths_to_offsets
from curul.llm.chunks import WHITESPACE_CHARS, Encoder
from curul.llm.words import texts_to_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The pre-tokenizer regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rank-based merging (tiktoken) gives the same ids four times as fast as the merge list, but is quadratic in word length.
MAX_CHARACTERS_BY_RANK = 10_000


class Vocabulary:
    """A tokenizer loaded from a ``tokenizers`` file and broadcast to the executors, without truncation or padding.

    The file is read on the driver. It defaults to the 50,000-token vocabulary in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, file: str | None = None):
        path = (
            Path(file) if file else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(path.read_bytes()) | {"truncation": None, "padding": None}
        hf_tokenizer = Tokenizer.from_str(json.dumps(config))
        if not (
            _splits_at_spaces(config) and _is_ranked_by_merges(config, hf_tokenizer)
        ):
            raise ValueError(
                "only plain byte-level BPE, with ids in the order of its merges, can be encoded in chunks"
            )

        unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bpe_vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in bpe_vocab.items()
        }
        id_to_token = {token_id: token for token, token_id in ranks.items()} | {
            added_tokens[token]: token.encode() for token in added_tokens
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]

        broadcast = spark.sparkContext.broadcast
        tiktoken_encoding = tiktoken.Encoding(
            path.stem,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._by_rank = broadcast(tiktoken_encoding)
        self._by_merges = broadcast(hf_tokenizer)
        self._tokens = broadcast(pa.array(tokens, pa.large_binary()))
        self._lengths = broadcast(list(map(len, tokens)))

    def encode(self, text: str) -> bytes:
        """Encode a text into token ids, packed as 32-bit integers."""
        if len(text) <= MAX_CHARACTERS_BY_RANK:
            return self._by_rank.value.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            ).tobytes()
        return array(
            "I", self._by_merges.value.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encoder(self) -> Encoder:
        """Create an encoder for chunked texts."""
        return Encoder(self.encode, self._lengths.value)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of token ids into text."""
        tokens = self._tokens.value
        ids = sequences.flatten().fill_null(-1).to_numpy()
        data, token_offsets = texts_to_buffer(
            tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        )
        text_offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
        ].tolist()
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def _splits_at_spaces(config: dict) -> bool:
    """Check whether a word and its leading whitespace encode to the same ids regardless of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    context_sensitive = (
        t["lstrip"]
        or t["rstrip"]
        or t["single_word"]
        or re.search(f"[{WHITESPACE_CHARS}]", t["content"])
        for t in added_tokens
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(context_sensitive)
    )


def _is_ranked_by_merges(config: dict, tokenizer: Tokenizer) -> bool:
    """Check whether rank-based merging matches the merge list: ids follow merge order and every token is reachable."""
    model = config["model"]
    added_tokens = {token["content"] for token in config["added_tokens"]}
    if model["type"] != "BPE" or model["dropout"]:
        return False
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    reachable = (
        len(tokenizer.model.tokenize(token)) == 1
        for token in model["vocab"].keys() - added_tokens
    )
    return ids == sorted(set(ids)) and all(reachable)
