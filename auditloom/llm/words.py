"""Vectorized word tokenization for batches of text, without allocating a Python object per word.

Words are dictionary-encoded, so expensive operations run once per distinct word in the batch.
Null texts produce no words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
NOT_LETTERS_OR_DIGITS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Pre-tokenization regex used to train byte-level BPE vocabularies. Each match is a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_WHITE_SPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"


class Words(NamedTuple):
    distinct: pa.Array
    codes: np.ndarray  # index of each word in `distinct`
    starts: np.ndarray  # byte offset of each word in the batch
    bounds: np.ndarray  # offsets delimiting each text's words


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def find_code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point, followed by the total byte length."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _allowed_byte_mask(data: np.ndarray, excluded: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte not in excluded for byte in range(256))),
        bool,
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of words delimited by `separators`. Spans never cross text boundaries."""
    is_word_byte = _allowed_byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte > continues_word[:-1]),
        np.flatnonzero(is_word_byte > continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on ASCII `separators`, lowercasing A-Z."""
    data, offsets = to_bytes(texts)
    starts, stops = find_word_spans(data, offsets, separators)
    word_bytes = data.tobytes().translate(bytes(range(256)).lower(), separators)
    words = from_bytes(
        word_bytes, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        np.searchsorted(starts, offsets),
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII characters other than letters and marks with spaces.

    Code point positions are preserved.
    """
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\x00-\x7F]", " "
    )


def leading_space_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are guaranteed to be followed by a non-whitespace character."""
    mask = data == ord(" ")
    mask[:-1] &= _allowed_byte_mask(data[1:], _WHITE_SPACE_LEAD_BYTES)
    mask[-1:] = False
    return mask


def split_before_spaces(texts: pa.Array) -> Words:
    """Split texts losslessly before each word's leading space.

    `SPLIT_PATTERN` always splits at these positions, and its splits within a chunk
    do not depend on the text that follows, so each chunk can be tokenized independently.
    """
    data, offsets = to_bytes(texts)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_chunk_start = leading_space_mask(data)
    is_chunk_start[text_starts - 1] = False
    is_chunk_start[text_starts] = True
    starts = np.flatnonzero(is_chunk_start)
    chunks = from_bytes(data, np.append(starts, len(data))).dictionary_encode()
    return Words(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        starts,
        np.searchsorted(starts, offsets),
    )
