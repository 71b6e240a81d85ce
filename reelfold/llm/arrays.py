"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_TALLIED_KEYS = 2_000_000


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in the sorted `keys`, and a mask of the values found."""
    indices = np.searchsorted(keys, values)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == values[found]
    return indices, found


def partial_value_counts(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial `(key, count)` aggregates of 64-bit values, flushing to bound memory use."""
    keys = counts = np.empty(0, np.int64)
    for values in arrays:
        new_keys, new_counts = np.unique(values.view(np.int64), return_counts=True)
        indices, found = search_sorted_keys(keys, new_keys)
        counts[indices[found]] += new_counts[found]
        keys = np.insert(keys, indices[~found], new_keys[~found])
        counts = np.insert(counts, indices[~found], new_counts[~found])
        if len(keys) > _TALLIED_KEYS:
            yield pa.record_batch({"key": keys, "count": counts})
            keys = counts = np.empty(0, np.int64)
    yield pa.record_batch({"key": keys, "count": counts})


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrays_to_struct(**arrays: np.ndarray) -> pa.StructArray:
    """Pack the arrays into a single-row struct array, with one flattened list field per array."""
    lists = [
        to_list_array(array.ravel(), np.array([0, array.size]))
        for array in arrays.values()
    ]
    return pa.StructArray.from_arrays(lists, list(arrays))


def struct_to_arrays(row: pa.StructScalar) -> dict[str, np.ndarray]:
    """Unpack a row built by `arrays_to_struct`. The original array shapes are not restored."""
    return {
        name: field.values.to_numpy(zero_copy_only=False) for name, field in row.items()
    }
