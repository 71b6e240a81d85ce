"""Byte-level text processing and word tokenization in size-bounded batches.

Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    trim,
    zeroifnull,
)

from reelfold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    offsets_to_segment_ids,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Task memory usage scales with these limits, or with the longest text if that is larger.
MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 1 << 15

# Words longer than this many bytes are rare, so they are hashed individually.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Trim whitespace and collapse each run to a single space. Null becomes an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


def bounded_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows and roughly `max_bytes` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = run_offsets(
            lengths_to_offsets(sizes)[:-1] // max_bytes,
            np.arange(len(sizes)) // max_rows,
        )
        for start, stop in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, stop - start)


def map_texts(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
    return_type: str,
    **columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF to bounded batches of `columns`, which must include `text`."""

    def apply_to_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            bounded_batches(map(pa.RecordBatch.from_struct_array, struct_arrays))
        )

    fields = [column.alias(name) for name, column in columns.items()]
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on it.
    return arrow_udf(apply_to_batches, return_type).asNondeterministic()(
        struct(*fields)
    )


def texts_to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts, each wrapped in `before` and `after`.

    Nulls are treated as empty.
    """
    prefix, suffix, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(
        prefix, binary_texts, suffix, empty
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return pc.ascii_lower(texts)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class WordBatch:
    """A batch of texts tokenized into words.

    Word `i` is `data[starts[i]:stops[i]]`, and text `t` has the words `offsets[t]:offsets[t + 1]`.
    In `data`, text `t` begins at `text_offsets[t]` and is followed by one added space.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = texts_to_bytes(texts, after=b" ")
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.stops[index]]
            )
        return hashes

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each sliding window of `width` words, and each text's offset.

        With `keep_short`, a text with 1 to `width - 1` words gets a single window of all its words.
        """
        padding = width - 1
        padded = np.zeros(
            self.offsets[-1] + padding * (len(self.counts) + 1), np.uint64
        )
        padded[
            np.arange(self.offsets[-1]) + padding * offsets_to_segment_ids(self.offsets)
        ] = self.hashes()
        window_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(width):
            window_hashes *= np.uint64(0xD1342543DE82EF95)
            window_hashes += padded[shift : shift + len(window_hashes)]
        counts = np.maximum(
            self.counts - padding, np.minimum(self.counts, int(keep_short))
        )
        text_starts = self.offsets[:-1] + padding * np.arange(len(counts))
        return splitmix64(
            window_hashes[concat_ranges(text_starts, counts)]
        ), lengths_to_offsets(counts)
