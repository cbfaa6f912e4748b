"""Byte-level BPE encoding and decoding, using recursive DuckDB queries within each partition.

Each distinct word is expanded to one row per token position. The rows are joined to the
merge table and each word's leftmost lowest-rank pair is merged, repeating until no mergeable
pair remains. Decoding concatenates the tokens' bytes in order. No shuffle is required.

Null text is treated as empty and yields no tokens. Text is never truncated, and special
tokens are encoded as ordinary text. Rows are processed independently, so duplicates are
preserved and empty input produces empty output. Other columns pass through unchanged,
including nulls, except that output columns replace existing columns with the same names.
"""

from __future__ import annotations

import base64
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from auditloom.llm.arrays import concat_lists, from_lists, owners, to_lists, to_struct
from auditloom.llm.batches import (
    apply_kernel,
    chunk_slices,
    sanitized_text,
    with_struct_fields,
)
from auditloom.llm.words import (
    SPLIT_PATTERN,
    find_indices,
    split_before_spaces,
    to_bytes,
)

# Larger batches contain a higher share of duplicate words, which are encoded only once.
TEXT_BYTES = 8 * 2**20
QUERY_ROWS = 2**19
LONG_WORD_BYTES = 96

# Each row is a token spanning bytes `start` to `stop`. A token's id is its rank, so the minimum packed
# (rank, position) value identifies the leftmost lowest-rank pair. Its left row is merged into its right row.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM positions
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged) AS merged,
                (min((merged::BIGINT << 32) + start) & 4294967295)::INTEGER AS left_start,
                (min((merged::BIGINT << 32) + stop) & 4294967295)::INTEGER AS right_start
            FROM state JOIN merges USING (token, next_token) WHERE NOT done GROUP BY word
        )
        SELECT word, if(start = right_start, left_start, start), stop, if(start = right_start, merged, token),
            if(stop = left_start, merged, next_token), merged IS NULL
        FROM state LEFT JOIN best USING (word) WHERE NOT done AND start IS DISTINCT FROM left_start
    )
)
SELECT start, token FROM state WHERE done
"""

# Merging one pair per step is quadratic in word length. A trained vocabulary merges in ascending rank order, so long
# words apply all merges of one rank at once: every other pair, from the left, in each run of lowest-rank pairs.
MERGE_ALL_BEST_PAIRS_SQL = """
WITH RECURSIVE state(word, start, token, done) AS (
    SELECT word, start, token, false FROM positions
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, lead(token) OVER along AS next_token, row_number() OVER along AS place
            FROM state WHERE NOT done WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT *, min(merged) OVER (PARTITION BY word) AS best FROM pairs LEFT JOIN merges USING (token, next_token)
        )
        SELECT word, start, if(merged = best, merged, token), best IS NULL FROM ranked
        QUALIFY (place - coalesce(max(if(merged = best, NULL, place)) OVER (
            PARTITION BY word ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) % 2 = 1
    )
)
SELECT start, token FROM state WHERE done
"""

ORDERED_PIECES_SQL = """
SELECT owner, list(piece ORDER BY place) AS pieces FROM positions JOIN tokens USING (token) GROUP BY owner
"""


class Vocabulary(NamedTuple):
    tokens: pa.Table  # token, piece
    merges: pa.Table  # token, next_token, merged


def read_ranks(path: str) -> Vocabulary:
    """Read a `.tiktoken` file, with one base64 piece and its rank per line. Executors do not need the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    merges = [
        {
            "token": ranks[piece[:split_at]],
            "next_token": ranks[piece[split_at:]],
            "merged": rank,
        }
        for piece, rank in ranks.items()
        for split_at in range(1, len(piece))
        if piece[:split_at] in ranks and piece[split_at:] in ranks
    ]
    return Vocabulary(
        pa.table({"token": pa.array(ranks.values(), pa.int32()), "piece": list(ranks)}),
        pa.Table.from_pylist(
            merges,
            pa.schema(dict.fromkeys(["token", "next_token", "merged"], pa.int32())),
        ),
    )


def _pretokenize(chunks: pa.Array) -> pa.ListArray:
    """Split each chunk into words.

    The `regex` module may support a newer Unicode version than tokenizer libraries do, so the rare chunks
    with recently added characters fall back to the slower `tokenizers` engine.
    """
    fast_split = regex.compile(SPLIT_PATTERN).findall
    fallback_splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    fallback_mask = pc.match_substring_regex(
        chunks, r"[^\pL\pM\pN\pP\pS\pZ\pC]"
    ).to_numpy(zero_copy_only=False)
    words = (
        (
            [word for word, _ in fallback_splitter.pre_tokenize_str(chunk)]
            if needs_fallback
            else fast_split(chunk)
        )
        for chunk, needs_fallback in zip(
            chunks.to_numpy(zero_copy_only=False), fallback_mask.tolist()
        )
    )
    return pa.array(words, pa.list_(pa.string()))


class _Codec:
    """Per-partition BPE codec backed by an in-memory DuckDB database, limited to the task's single core."""

    def __init__(self, vocabulary: Vocabulary):
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(vocabulary.tokens).create("tokens")
        self.database.from_arrow(vocabulary.merges).create("merges")
        self.pieces = vocabulary.tokens["piece"].combine_chunks()
        self.ids = vocabulary.tokens["token"].to_numpy()
        self.byte_ids = self.ids[
            find_indices(pa.array([bytes([byte]) for byte in range(256)]), self.pieces)
        ]
        data, offsets = to_bytes(self.pieces)
        in_same_token = np.diff(owners(offsets)) == 0
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[:-1][in_same_token], data[1:][in_same_token]] = True

    def _query(self, statement: str, **positions) -> pa.Table:
        columns = {
            name: pa.array(values, pa.int32()) for name, values in positions.items()
        }
        self.database.register("positions", pa.table(columns))
        return self.database.sql(statement).to_arrow_table()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes(words)
        vocab_indices = find_indices(words.cast(pa.binary()), self.pieces)
        token_at = np.full(len(data), -1, np.int32)
        token_at[offsets[:-1][vocab_indices >= 0]] = self.ids[
            vocab_indices[vocab_indices >= 0]
        ]

        # Split words between bytes that are never adjacent in any token, since no merge can span them.
        is_last = ~self.joinable[data, np.roll(data, -1)]
        is_last[offsets[1:] - 1] = True
        word_ids = np.cumsum(is_last) - is_last
        tokens = self.byte_ids[data]
        next_tokens = np.where(is_last, -1, np.roll(tokens, -1))
        is_pending = np.repeat(vocab_indices < 0, np.diff(offsets))
        is_long = np.bincount(word_ids)[word_ids] > LONG_WORD_BYTES
        for statement, mask in (MERGE_LEFTMOST_PAIR_SQL, is_pending & ~is_long), (
            MERGE_ALL_BEST_PAIRS_SQL,
            is_pending & is_long,
        ):
            if len(indices := np.flatnonzero(mask)):
                merged = self._query(
                    statement,
                    word=word_ids[indices],
                    start=indices,
                    token=tokens[indices],
                    next_token=next_tokens[indices],
                )
                token_at[merged["start"].to_numpy()] = merged["token"].to_numpy()
        starts = np.flatnonzero(token_at >= 0)
        return to_lists(token_at[starts], np.searchsorted(starts, offsets))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_before_spaces(texts)
        if not len(chunks.codes):
            return to_lists(pa.array([], pa.int32()), chunks.bounds)
        words, word_offsets = from_lists(_pretokenize(chunks.distinct))
        words = words.dictionary_encode()
        encoded = [
            self._encode_words(words.dictionary[chunk_slice])
            for chunk_slice in chunk_slices(words.dictionary, QUERY_ROWS)
        ]
        chunk_token_ids = concat_lists(
            pa.concat_arrays(encoded), words.indices, word_offsets
        )
        return concat_lists(chunk_token_ids, chunks.codes, chunks.bounds)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        row_pieces = self._query(
            ORDERED_PIECES_SQL,
            owner=owners(offsets),
            place=np.arange(len(ids)),
            token=ids,
        )
        decoded = pc.binary_join(row_pieces["pieces"].combine_chunks(), b"")
        return decoded.take(
            pc.index_in(np.arange(len(id_lists), dtype=np.int32), row_pieces["owner"])
        ).fill_null(b"")

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        decoded = [
            self.decode(ids[chunk_slice])
            for chunk_slice in chunk_slices(ids, QUERY_ROWS)
        ]
        return to_struct(token_ids=ids, decoded=pa.concat_arrays(decoded))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column that matches tiktoken's output for the same ranks."""
    ids = apply_kernel(
        sanitized_text(text_column),
        lambda: _Codec(vocabulary).encode,
        "array<int>",
        TEXT_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_column: str = "token_ids"
) -> DataFrame:
    """Add the `decoded` bytes, which may be invalid UTF-8. Null lists, null ids and unknown ids produce no bytes."""
    ids = col(token_ids_column).try_cast("array<int>")
    return df.withColumn(
        "decoded",
        apply_kernel(ids, lambda: _Codec(vocabulary).decode, "binary", QUERY_ROWS),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run `encode` and then `decode` in one Python worker instead of two."""
    return_type = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        apply_kernel(
            sanitized_text(text_column),
            lambda: _Codec(vocabulary).round_trip,
            return_type,
            TEXT_BYTES,
        ),
    )
