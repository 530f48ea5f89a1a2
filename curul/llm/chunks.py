"""Content-defined text chunking, and boundary repair for chunks that were tokenized independently."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from curul.llm.arrays import mix, lengths_to_offsets, iter_key_runs
from curul.llm.words import (
    Texts,
    buffer_to_binary_array,
    texts_to_buffer,
    iter_text_slices,
)

# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A byte-level tokenizer always splits where whitespace follows non-whitespace, and tokenizes each side independently.
# A *unit* (a word with its leading whitespace) therefore has the same token ids in any context.
UNIT_PATTERN = re.compile(
    f"[{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+"
)
BEFORE_LAST_UNIT_PATTERN = re.compile(
    f".*[^{WHITESPACE_CHARS}](?=[{WHITESPACE_CHARS}])", re.DOTALL
)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

ID_BYTES = 4
# Distinct units are concatenated into batches of about this many bytes per tokenizer call.
BYTES_PER_CALL = 4096


def chunk_texts(texts: Texts, mean_bytes: int) -> Iterator[list[bytes]]:
    """Split each text at character boundaries where a rolling hash of the last 16 bytes falls below a threshold.

    Identical passages are therefore split the same way regardless of their offset. Split points too close to the
    previous one are skipped, so periodic text does not produce tiny chunks. Null and empty texts have no chunks.
    """
    gear_table = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
    for row_slice in iter_text_slices(texts):
        data, offsets = texts_to_buffer(texts[row_slice])
        hashes = gear_table.take(data)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        splits = np.flatnonzero(hashes <= 0xFFFF // mean_bytes)
        splits = splits[data[splits] & 0xC0 != 0x80]
        splits = splits[
            splits - offsets[np.searchsorted(offsets, splits, "right") - 1] >= 16
        ]
        splits = np.union1d(splits, offsets)
        splits = np.union1d(splits[1:][np.diff(splits) > mean_bytes // 8], offsets)
        content, chunk_offsets, row_offsets = (
            data.tobytes(),
            splits.tolist(),
            np.searchsorted(splits, offsets).tolist(),
        )
        chunks = [
            content[start:end] for start, end in zip(chunk_offsets, chunk_offsets[1:])
        ]
        for first_chunk, end_chunk in zip(row_offsets, row_offsets[1:]):
            yield chunks[first_chunk:end_chunk]


class Encoder:
    """Add chunk boundary repair to a function that encodes a single text as packed 32-bit token ids."""

    def __init__(self, encode: Callable[[str], bytes], token_lengths: Sequence[int]):
        self.encode = encode
        self._lengths = token_lengths
        self._length_table = np.array(token_lengths)

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text independently, deduplicating units so that each is tokenized only once."""
        data, offsets = texts_to_buffer(pa.array(texts, pa.large_string()))
        is_unit_start = np.append(_is_ascii_space(data), True)
        space_positions = np.flatnonzero(is_unit_start[:-1])
        is_unit_start[space_positions], is_unit_start[offsets] = (
            _follows_word(data, space_positions),
            True,
        )
        unit_offsets = np.flatnonzero(is_unit_start)
        units = buffer_to_binary_array(data, unit_offsets).dictionary_encode()
        ids, id_offsets = texts_to_buffer(
            self._encode_units(units.dictionary).take(units.indices)
        )
        return buffer_to_binary_array(
            ids, id_offsets[np.searchsorted(unit_offsets, offsets)]
        ).to_pylist()

    def stitch(self, chunks: Iterable[tuple[str, bytes]]) -> bytes:
        """Merge independently encoded chunks into the token ids of the full text.

        A chunk boundary may fall inside a unit, so each chunk's last unit is re-encoded with the text that follows, up
        to the first unit whose ids match the next chunk's. That chunk's ids are then reused up to its last unit.
        """
        encoded_parts, pending_text = [], []
        for chunk, packed_ids in chunks:
            ids = memoryview(packed_ids).cast("I")
            prefix_match = BEFORE_LAST_UNIT_PATTERN.match(chunk)
            sync_point = prefix_match and self._first_agreement(
                chunk, ids, prefix_match.end()
            )
            if not sync_point:
                pending_text.append(chunk)
                continue
            char_offset, token_offset = sync_point
            tail = chunk[prefix_match.end() :]
            encoded_parts.append(
                self.encode("".join(pending_text) + chunk[:char_offset])
            )
            encoded_parts.append(
                ids[
                    token_offset : len(ids) - self._tokens_covering(tail, reversed(ids))
                ]
            )
            pending_text = [tail]
        return b"".join([*encoded_parts, self.encode("".join(pending_text))])

    def _encode_units(self, units: pa.Array) -> pa.Array:
        """Encode each unit. Complete units can be batched in any order; partial ones at text edges are encoded singly."""
        data, offsets = texts_to_buffer(units)
        is_complete = _is_ascii_space(data[offsets[:-1]]) & _follows_word(
            data, offsets[1:]
        )
        data, offsets = texts_to_buffer(units.filter(is_complete))
        batches = (
            data[offsets[span.start] : offsets[span.stop]]
            for _, span in iter_key_runs(offsets[:-1] // BYTES_PER_CALL)
        )
        ids = np.frombuffer(
            b"".join(self.encode(batch.tobytes().decode()) for batch in batches),
            np.uint32,
        )
        batched = buffer_to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._length_table[ids]), offsets)
            * ID_BYTES,
        )
        unbatched = pa.array(
            [
                self.encode(unit.decode())
                for unit in units.filter(~is_complete).to_pylist()
            ],
            batched.type,
        )
        indices = (
            np.where(
                is_complete,
                np.cumsum(is_complete),
                len(batched) + np.cumsum(~is_complete),
            )
            - 1
        )
        return pa.concat_arrays([batched, unbatched]).take(indices)

    def _first_agreement(
        self, chunk: str, ids: memoryview, end: int
    ) -> tuple[int, int] | None:
        """Return the character and token offsets of the first full unit after the boundary that matches ``ids``."""
        for unit in UNIT_PATTERN.finditer(chunk, UNIT_PATTERN.match(chunk).end(), end):
            token_offset = self._tokens_covering(chunk[: unit.start()], ids)
            unit_ids = self.encode(unit[0])
            if (
                ids[token_offset : token_offset + len(unit_ids) // ID_BYTES].tobytes()
                == unit_ids
            ):
                return unit.start(), token_offset
        return None

    def _tokens_covering(self, text: str, ids: Iterable[int]) -> int:
        remaining_bytes, count = len(text.encode()), 0
        for token_id in ids:
            if remaining_bytes <= 0:
                break
            remaining_bytes -= self._lengths[token_id]
            count += 1
        return count


def _is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace."""
    previous_bytes = data.take(positions - 1, mode="clip")
    is_non_space = ~_is_ascii_space(previous_bytes)
    multibyte_indices = np.flatnonzero(previous_bytes >= 0x80)
    is_non_space[multibyte_indices] = ~np.isin(
        data.take(positions[multibyte_indices] - 2, mode="clip"), MULTIBYTE_SPACE_BYTES
    )
    return is_non_space
