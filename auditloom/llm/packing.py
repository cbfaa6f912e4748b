"""Pack documents into training sequences, grouping lexically related documents together.

The first pass computes corpus-wide term statistics. The second shards each document by a term sampled with
weighted MinHash, so documents with higher weighted overlap are more likely to land in the same shard.
Each shard builds a BM25 inverted index and fills each window with the top unpacked matches for a seed document.
Texts are shuffled only once, and each task holds a single shard of bounded size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, xxhash64
from tokenizers import Tokenizer

from auditloom.llm.arrays import (
    lengths_to_offsets,
    concat_lists,
    hash_to_exponential,
    from_lists,
    splitmix64,
    owners,
    concat_ranges,
    to_lists,
)
from auditloom.llm.batches import chunk_slices, sanitized_text, chunk_text_batches
from auditloom.llm.words import (
    NOT_LETTERS_OR_DIGITS,
    SPLIT_PATTERN,
    from_bytes,
    leading_space_mask,
    split_before_spaces,
    to_bytes,
    find_word_spans,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Terms are hashed into this many counters, which caps the statistics at 16 MB for any corpus.
NUM_COUNTERS = 2**20

# Counters are aggregated in slices. One extra counter after the term counters holds the corpus totals.
COUNTERS_PER_SLICE = 2**10
SLICES = NUM_COUNTERS // COUNTERS_PER_SLICE + 1
WHOLE_CORPUS = NUM_COUNTERS

# Per-document overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 256

# Maximum distinct chunks per tokenizer call, and the input length in characters that indicates a very long word.
CALL_CHUNKS, LONG_CALL = 256, 2**14

SEGMENT_SCHEMA = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class Postings(NamedTuple):
    """Term frequencies for each distinct (document, term) pair, sorted by document."""

    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray


class CorpusStatistics(NamedTuple):
    documents: int
    text_bytes: int
    holders: np.ndarray  # document frequency per counter
    holder_bytes: np.ndarray  # total size of those documents per counter

    def weights(self, postings: Postings, doc_sizes: np.ndarray) -> np.ndarray:
        """Return the BM25 weight of each posting, given `doc_sizes` in bytes."""
        doc_freq = np.minimum(
            self.holders[postings.term % NUM_COUNTERS], self.documents
        )
        idf = np.log((self.documents + 1) / (doc_freq + 0.5))
        length_norm = K1 * (
            1 - B + B * doc_sizes * (self.documents / max(self.text_bytes, 1))
        )
        return (
            idf
            * postings.count
            * (K1 + 1)
            / (postings.count + length_norm[postings.doc])
        ).astype(np.float32)


def _build_postings(texts: pa.Array) -> tuple[Postings, np.ndarray]:
    """Return postings and text sizes in bytes. A term is a hash of a word's length and its first and last 8 bytes."""
    data, offsets = to_bytes(texts)
    starts, stops = find_word_spans(data, offsets, NOT_LETTERS_OR_DIGITS)
    byte_windows = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )
    lengths = (stops - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefix = byte_windows[starts] << excess_bits
    suffix = byte_windows[np.maximum(stops - 8, starts)] << excess_bits
    terms = (splitmix64(splitmix64(prefix + lengths) ^ suffix) >> np.uint64(32)).view(
        np.int64
    )
    pairs, counts = np.unique(
        owners(np.searchsorted(starts, offsets)) << 32 | terms, return_counts=True
    )
    return Postings(pairs >> 32, pairs & 0xFFFFFFFF, counts), np.diff(offsets)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (counter index, document frequency, document bytes) triples for the nonzero counters of each slice."""
    doc_freq, doc_bytes = np.zeros((2, SLICES * COUNTERS_PER_SLICE), np.int64)
    for batch in chunk_text_batches(batches):
        postings, doc_sizes = _build_postings(batch["text"])
        counter_idx = postings.term % NUM_COUNTERS
        np.add.at(doc_freq, counter_idx, 1)
        np.add.at(doc_bytes, counter_idx, doc_sizes[postings.doc] + ROW_OVERHEAD_BYTES)
        doc_freq[WHOLE_CORPUS] += len(doc_sizes)
        doc_bytes[WHOLE_CORPUS] += (doc_sizes + ROW_OVERHEAD_BYTES).sum()
    nonzero_idx = np.flatnonzero(doc_freq)
    triples = np.column_stack(
        [nonzero_idx, doc_freq[nonzero_idx], doc_bytes[nonzero_idx]]
    )
    offsets = 3 * np.searchsorted(
        nonzero_idx, np.arange(SLICES + 1) * COUNTERS_PER_SLICE
    )
    yield pa.record_batch(
        {"slice": np.arange(SLICES), "triples": to_lists(triples.ravel(), offsets)}
    )


def _sum_counter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the slices in a partition. `sums` holds a slice's document frequencies, then its byte totals."""
    sums = np.zeros((2, SLICES, COUNTERS_PER_SLICE), np.int64)
    in_partition = np.zeros(SLICES, bool)
    for batch in batches:
        in_partition[batch["slice"].to_numpy()] = True
        counter_idx, *increments = (
            from_lists(batch["triples"])[0].to_numpy().reshape(-1, 3).T
        )
        for total, increment in zip(sums, increments):
            np.add.at(total.reshape(-1), counter_idx, increment)
    slice_ids = np.flatnonzero(in_partition)
    slice_sums = pa.array(
        [sums[:, slice_id].ravel() for slice_id in slice_ids], pa.list_(pa.int64())
    )
    yield pa.record_batch({"slice": slice_ids, "sums": slice_sums})


def _compute_corpus_statistics(texts_df: DataFrame) -> CorpusStatistics:
    counts_df = texts_df.select("text").mapInArrow(
        _count_terms, "slice long, triples array<long>"
    )
    totals = (
        counts_df.repartition("slice")
        .mapInArrow(_sum_counter_slices, "slice long, sums array<long>")
        .toArrow()
    )
    sums = np.zeros((SLICES, 2, COUNTERS_PER_SLICE), np.int64)
    sums[totals["slice"].to_numpy()] = (
        from_lists(totals["sums"])[0].to_numpy().reshape(-1, 2, COUNTERS_PER_SLICE)
    )
    doc_freq, doc_bytes = sums.swapaxes(0, 1).reshape(2, -1)
    num_docs = int(doc_freq[WHOLE_CORPUS])
    return CorpusStatistics(
        num_docs,
        int(doc_bytes[WHOLE_CORPUS]) - ROW_OVERHEAD_BYTES * num_docs,
        doc_freq,
        doc_bytes,
    )


def _offset_duplicate_salts(salts: np.ndarray) -> np.ndarray:
    """Add each salt's occurrence index to it, so rows with the same id and text still spread across shards."""
    order = np.argsort(salts, kind="stable")
    occurrence_idx = np.empty_like(salts)
    occurrence_idx[order] = np.arange(len(salts)) - np.searchsorted(
        salts[order], salts[order]
    )
    return salts + occurrence_idx


def _assign_shards(
    batch: pa.RecordBatch,
    statistics: CorpusStatistics,
    num_shards: int,
    shard_bytes: int,
) -> pa.RecordBatch:
    """Add a `shard` column based on a term sampled from each text by weighted MinHash.

    To limit skew, a term is salted over enough shards that all documents containing it would fill only a quarter of each.
    """
    postings, doc_sizes = _build_postings(batch["text"])
    weighted_hashes = hash_to_exponential(
        splitmix64(postings.term)
    ) / statistics.weights(postings, doc_sizes)
    min_hashes = np.full(len(batch), np.inf)
    np.minimum.at(min_hashes, postings.doc, weighted_hashes)
    is_min = weighted_hashes == min_hashes[postings.doc]
    doc_idx = postings.doc[is_min]
    terms = postings.term[is_min]
    shard_keys = _offset_duplicate_salts(batch["salt"].to_numpy())
    shard_keys[doc_idx] = terms + shard_keys[doc_idx] % (
        1 + 4 * statistics.holder_bytes[terms % NUM_COUNTERS] // shard_bytes
    )
    return batch.drop_columns("salt").append_column(
        "shard", pa.array(shard_keys % num_shards, pa.int32())
    )


class _InvertedIndex:
    """A shard's inverted index and per-document query terms. Terms that occur in only one document are not indexed."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics, query_terms: int):
        chunk_postings = []
        for chunk in chunk_slices(texts):
            postings, doc_sizes = _build_postings(texts[chunk])
            doc_idx = (postings.doc + chunk.start).astype(np.int32)
            chunk_postings.append(
                (
                    doc_idx,
                    postings.term.astype(np.uint32),
                    statistics.weights(postings, doc_sizes),
                )
            )
        doc_idx, terms, weights = map(np.concatenate, zip(*chunk_postings))
        terms = pa.array(terms).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(terms)[terms] > 1
        doc_idx = doc_idx[is_shared]
        self.own_terms = terms[is_shared]
        self.own_weights = weights[is_shared]
        self.own_bounds = np.searchsorted(doc_idx, np.arange(len(texts) + 1))

        term_order = (
            np.sort(self.own_terms.astype(np.int64) << 32 | np.arange(len(doc_idx)))
            & 0xFFFFFFFF
        )
        self.docs, self.weights = doc_idx[term_order], self.own_weights[term_order]
        self.list_lengths = np.bincount(self.own_terms)
        self.list_starts = lengths_to_offsets(self.list_lengths)
        self.query_terms = query_terms
        self.size = len(texts)

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's highest-weighted terms as the query."""
        seed_slice = slice(*self.own_bounds[seed_doc : seed_doc + 2])
        query = self.own_terms[seed_slice][
            np.argsort(-self.own_weights[seed_slice], kind="stable")[: self.query_terms]
        ]
        posting_idx = concat_ranges(self.list_starts[query], self.list_lengths[query])
        return np.bincount(self.docs[posting_idx], self.weights[posting_idx], self.size)


def _compute_packing_order(
    index: _InvertedIndex, doc_lengths: list[int], window: int
) -> list[int]:
    """Return document indices in greedy packing order.

    The document that reaches the end of a window seeds the next one, which starts with its overflow tokens.
    When a seed has no matches left, fall back to the first unpacked document.
    """
    is_available = np.ones(len(doc_lengths), bool)
    order, window_tokens, scores = [], 0, None
    for _ in doc_lengths:
        if scores is None:
            scores = np.where(is_available, index.scores(order[-1] if order else 0), -1)
        doc_idx = int(scores.argmax()) if order else 0
        order.append(doc_idx)
        is_available[doc_idx], scores[doc_idx] = False, -1
        window_tokens += doc_lengths[doc_idx]
        if window_tokens >= window:
            window_tokens = window_tokens % window
            scores = None
    return order


def _build_byte_decoder() -> dict[int, int]:
    """Map byte-level BPE characters back to bytes. Unprintable bytes are stored as code points 256 and above."""
    unprintable = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(enumerate(unprintable, 256))


class _Tokenizer:
    """Byte-level BPE tokenizer that matches the `tokenizers` library's ids and encodes each distinct chunk once.

    The file's token ids are in merge order, so they can be used as ranks by tiktoken, which is four times as fast.
    tiktoken handles very long words poorly, so those fall back to `tokenizers`.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_plain = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        has_added_words = any(not token["special"] for token in config["added_tokens"])
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or "merges" not in model
            or not is_plain
            or has_added_words
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"The ids of {path} are not in the order of its merges")

        byte_decoder = _build_byte_decoder()
        special_ids = {token["id"] for token in config["added_tokens"]}
        vocab = {
            token: rank
            for token, rank in model["vocab"].items()
            if rank not in special_ids
        }
        self.ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        self.definition = json.dumps(config | {"added_tokens": []})

    def _encode_each(self, texts: list[str]) -> Iterator[np.ndarray]:
        encoding = tiktoken.Encoding(
            "packing",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        fallback_tokenizer = None
        for text in texts:
            if len(text) <= LONG_CALL:
                yield encoding.encode_to_numpy(text)
            else:
                fallback_tokenizer = fallback_tokenizer or Tokenizer.from_str(
                    self.definition
                )
                yield np.array(
                    fallback_tokenizer.encode(text, add_special_tokens=False).ids,
                    np.uint32,
                )

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        chunks = split_before_spaces(texts)
        data, offsets = to_bytes(chunks.distinct)
        # A chunk with a leading space can safely follow any other chunk in the same tokenizer call.
        starts_call = ~leading_space_mask(data)[offsets[:-1]] | (np.diff(offsets) == 1)
        starts_call[::CALL_CHUNKS] = True
        call_inputs = from_bytes(
            data, np.append(offsets[:-1][starts_call], len(data))
        ).to_pylist()
        token_ids = np.concatenate(
            [*self._encode_each(call_inputs), np.array([eos_id], np.uint32)]
        )

        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[token_ids[:-1]]), offsets
        )
        codes_with_eos = np.insert(
            chunks.codes, chunks.bounds[1:], len(chunks.distinct)
        )
        offsets_with_eos = chunks.bounds + np.arange(len(texts) + 1)
        return concat_lists(
            to_lists(token_ids, np.append(token_offsets, len(token_ids))),
            codes_with_eos,
            offsets_with_eos,
        )


def _split_into_segments(
    doc_ids: pa.Array, token_lists: pa.ListArray, window: int, shard_id: int
) -> pa.Table:
    """Concatenate the documents' tokens and split them at every document and window boundary."""
    token_ids, offsets = from_lists(token_lists)
    segment_offsets = np.union1d(offsets, np.arange(0, len(token_ids), window))
    starts = segment_offsets[:-1]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "id": doc_ids.take(doc_idx),
            "start": starts - offsets[doc_idx],
            "length": np.diff(segment_offsets),
            "token_ids": from_bytes(
                token_ids.to_numpy(), 4 * segment_offsets, pa.binary()
            ),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": (shard_id << 32) + starts // window,
            "offset": starts % window,
        }
    )


def pack(
    docs_df: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    eos_id: int = 1,
    query_terms: int = 32,
    shard_bytes: int = 16 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack the tokens into sequences of length `window`.

    Returns one row per document segment: the document id, `start` and `length` within the document, `token_ids`
    as little-endian 32-bit integers, the document's token count `doc_tokens`, `sequence_id`, and the `offset`
    within that sequence. Only the last sequence of a shard can be partial. Each seed document is matched on its
    `query_terms` highest-weighted terms, with ties broken by the smaller id.

    Null text is treated as empty and produces only `eos_id`. Long texts span as many sequences as needed.
    Special tokens in a text are encoded as ordinary text. All rows are packed, including those with duplicate
    or null ids. Empty input produces no segments, and other columns are ignored.
    """
    tokenizer = _Tokenizer(tokenizer_file)
    texts_df = docs_df.select(
        col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    id_ddl = f"id {texts_df.schema['id'].dataType.simpleString()}"
    statistics = _compute_corpus_statistics(texts_df)
    num_shards = max(
        1,
        math.ceil(
            (statistics.text_bytes + ROW_OVERHEAD_BYTES * statistics.documents)
            / shard_bytes
        ),
    )

    def add_shard_column(batches):
        return (
            _assign_shards(batch, statistics, num_shards, shard_bytes)
            for batch in chunk_text_batches(batches)
        )

    def pack_shard(shard):
        shard = shard.sort_by(
            [("id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        shard_texts = shard["text"].chunk(0)
        token_lists = tokenizer.encode(shard_texts, eos_id)
        # Arrow's pool retains freed memory. Release it so it is available for building the index.
        pa.default_memory_pool().release_unused()
        order = _compute_packing_order(
            _InvertedIndex(shard_texts, statistics, query_terms),
            token_lists.value_lengths().to_pylist(),
            window,
        )
        return _split_into_segments(
            shard["id"].take(order),
            token_lists.take(order),
            window,
            shard["shard"][0].as_py(),
        )

    salted_df = texts_df.withColumn("salt", xxhash64("id", "text"))
    sharded_df = salted_df.mapInArrow(
        add_shard_column, f"{id_ddl}, text string, shard int"
    )
    by_shard = sharded_df.repartitionById(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        pack_shard, f"{id_ddl}, {SEGMENT_SCHEMA}"
    ).withColumnRenamed("id", id_col)


def with_checksums(segments_df: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 checksum of each packed segment's token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
