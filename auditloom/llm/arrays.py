"""Helpers for ragged arrays within a task, stored as flat values plus the `offsets` that delimit each list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with `operation`, returning 0 for empty lists."""
    is_non_empty = offsets[:-1] < offsets[1:]
    reduced = operation.reduceat(values, offsets[:-1][is_non_empty])
    result = np.zeros(len(is_non_empty), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and list offsets. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take `lists` at `indices` and concatenate them within each group delimited by `offsets`."""
    values, selected_offsets = from_lists(lists.take(indices))
    return to_lists(values, selected_offsets[offsets])


def to_struct(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each hash to a sample from the standard exponential distribution."""
    return -np.log(((hashes >> np.uint64(32)).view(np.int64) + 0.5) / 2**32)
