"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Each pre-tokenized piece has a segment tree over its byte positions, whose root is the leftmost
lowest-ranked pair. A merge updates three leaves and their paths to the root, so an n-byte piece
takes O(n log n). Each task merges its uncached pieces in vectorized batches and caches the results.
There is no shuffle; only the vocabulary is broadcast.
"""

import base64
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reelfold.llm.arrays import to_list_array, lengths_to_offsets
from reelfold.llm.words import bounded_batches, map_texts

# The public GPT-2 pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers added after Unicode 16. The `regex` module recognizes them,
# but tiktoken treats them as unassigned, so they split words like any other symbol.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_RECENT_CHAR_CLASS = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in _RECENT_CODE_POINTS)
    + "]"
)
_NONCHARACTER = "\uffff"

_MAX_CACHED_PIECES = 400_000
_SPLIT_BATCH_BYTES = 1 << 20
_DECODE_BATCH_ROWS = 256
# One vectorized NumPy step costs as much as this many merges in pure Python.
_FEW_TREES_THRESHOLD = 12
# Nodes are packed as `rank << 32 | position`, so the minimum breaks rank ties by leftmost position.
_NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local `.tiktoken` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        fields = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in fields}


class BytePairCodec:
    """Column functions that encode text to token ids and decode them. There are no special tokens.

    Each value is processed independently and without truncation, so duplicate rows give identical
    results, other columns are unchanged, and an empty DataFrame stays empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must rank each of the 256 bytes.")
        self._pattern = pattern
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._pairs = spark.sparkContext.broadcast(_build_pair_table(ranks))

    def encode(self, text: Column) -> Column:
        """Encode the full text as `array<int>` token ids. Null or empty text gives an empty array."""
        ranks = self._ranks
        pairs = self._pairs
        pattern = self._pattern
        return map_texts(
            lambda batches: _encode(batches, ranks.value, pairs.value, pattern),
            "array<int>",
            text=text.cast("string"),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""
        ranks = self._ranks

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_table = _build_token_table(ranks.value)
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield _decode(batch.slice(start, _DECODE_BATCH_ROWS), token_table)

        return arrow_udf(decode_ids, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of `ids` and `decoded` bytes, using one Python worker instead of two."""
        ranks = self._ranks
        pairs = self._pairs
        pattern = self._pattern

        def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
            token_table = _build_token_table(ranks.value)
            for ids in _encode(batches, ranks.value, pairs.value, pattern):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(ids, token_table)], ["ids", "decoded"]
                )

        return map_texts(
            encode_and_decode,
            "ids array<int>, decoded binary",
            text=text.cast("string"),
        )


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null for unknown ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())


def _decode(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    unknown_id = len(token_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
    )


def _build_pair_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a two-row table of sorted `left id << 32 | right id` keys and merged-token ranks."""
    pairs = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array([*sorted(pairs), (_NO_PAIR, 0)]).T.copy()


def _pretokenize(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Split each text into pieces using Unicode 16 character classes."""
    splitter = regex.compile(pattern)
    masked_texts = pc.replace_substring_regex(texts, _RECENT_CHAR_CLASS, _NONCHARACTER)
    byte_columns = [
        column.cast(pa.binary()).fill_null(b"").to_pylist()
        for column in (texts, masked_texts)
    ]
    for raw, masked in zip(*byte_columns):
        text = raw.decode(errors="replace")
        if raw == masked:
            yield splitter.findall(text)
        else:
            matches = splitter.finditer(masked.decode(errors="replace"))
            yield [text[match.start() : match.end()] for match in matches]


def _encode(
    batches: Iterator[pa.RecordBatch],
    ranks: dict[bytes, int],
    pairs: np.ndarray,
    pattern: str,
) -> Iterator[pa.Array]:
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    cache: dict[str, bytes] = {}
    for batch in bounded_batches(batches, _SPLIT_BATCH_BYTES):
        if len(cache) > _MAX_CACHED_PIECES:
            cache.clear()
        pretokenized = list(_pretokenize(batch["text"], pattern))
        pieces_by_depth = defaultdict(list)
        for piece in set(chain.from_iterable(pretokenized)).difference(cache):
            if (raw := piece.encode()) in ranks:
                cache[piece] = np.int32(ranks[raw]).tobytes()
            else:
                pieces_by_depth[len(raw).bit_length()].append(raw)
        for depth, pieces in pieces_by_depth.items():
            merged = _MergeTrees(pieces, depth, byte_ids, pairs).merge()
            cache.update(zip(map(bytes.decode, pieces), merged))
        encoded = [b"".join(map(cache.__getitem__, pieces)) for pieces in pretokenized]
        offsets = lengths_to_offsets(np.array([len(ids) // 4 for ids in encoded]))
        yield to_list_array(np.frombuffer(b"".join(encoded), np.int32), offsets)


class _MergeTrees:
    """A batch of segment trees, one per piece, for pieces shorter than `2 ** depth` bytes.

    A position holds a token id if a token starts there. Other positions and the padding hold -1.
    """

    def __init__(
        self, pieces: list[bytes], depth: int, byte_ids: np.ndarray, pairs: np.ndarray
    ):
        self.width, self.pairs = 1 << depth, pairs
        self.heights = np.arange(depth + 1)[:, None]
        positions = np.arange(self.width)
        self.tokens = np.full((len(pieces), self.width), -1)
        in_bounds = positions < np.array([len(piece) for piece in pieces])[:, None]
        self.tokens[in_bounds] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        self.before = np.tile(np.roll(positions, 1), (len(pieces), 1))
        self.after = np.tile(np.roll(positions, -1), (len(pieces), 1))

        self.nodes = np.empty((len(pieces), 2 * self.width), np.int64)
        level = self._leaves(self.tokens, np.roll(self.tokens, -1, axis=1), positions)
        for height in range(depth + 1):
            self.nodes[:, self.width >> height : 2 * self.width >> height] = level
            level = np.minimum(level[:, 0::2], level[:, 1::2])

    def merge(self) -> list[bytes]:
        """Merge until no pair has a rank, and return each piece's ids as packed 32-bit integers."""
        rows = np.arange(len(self.tokens))
        while len(rows := rows[self.nodes[rows, 1] != _NO_PAIR]) > _FEW_TREES_THRESHOLD:
            root = self.nodes[rows, 1]
            token, merge_pos = root >> 32, root & 0xFFFFFFFF
            removed_pos = self.after[rows, merge_pos]
            left = self.before[rows, merge_pos]
            right = self.after[rows, removed_pos]
            self.tokens[rows, merge_pos], self.tokens[rows, removed_pos] = token, -1
            self.after[rows, merge_pos], self.before[rows, right] = right, merge_pos
            self._update(rows, removed_pos, _NO_PAIR)
            self._update(
                rows,
                merge_pos,
                self._leaves(token, self.tokens[rows, right], merge_pos),
            )
            self._update(rows, left, self._leaves(self.tokens[rows, left], token, left))
        for row in rows:
            self._finish_alone(row)
        is_token = self.tokens >= 0
        packed = self.tokens[is_token].astype(np.int32).tobytes()
        offsets = lengths_to_offsets(4 * is_token.sum(axis=1)).tolist()
        return [packed[start:stop] for start, stop in zip(offsets, offsets[1:])]

    def _finish_alone(self, row: int) -> None:
        """Apply one tree's remaining merges in pure Python, e.g. for a very long piece."""
        tokens, prev_pos, next_pos, nodes = (
            memoryview(table[row])
            for table in (self.tokens, self.before, self.after, self.nodes)
        )
        keys, ranks = map(memoryview, self.pairs)
        while (root := nodes[1]) != _NO_PAIR:
            merge_pos = root & 0xFFFFFFFF
            removed_pos = next_pos[merge_pos]
            right = next_pos[removed_pos]
            tokens[merge_pos], tokens[removed_pos] = root >> 32, -1
            next_pos[merge_pos], prev_pos[right] = right, merge_pos
            for position in (removed_pos, prev_pos[merge_pos], merge_pos):
                pair_key = tokens[position] << 32 | tokens[next_pos[position]]
                index = bisect_left(keys, pair_key)
                min_value = (
                    ranks[index] << 32 | position
                    if keys[index] == pair_key
                    else _NO_PAIR
                )
                node = self.width + position
                while node and nodes[node] != min_value:
                    nodes[node] = min_value
                    node, min_value = node >> 1, min(min_value, nodes[node ^ 1])

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        keys, ranks = self.pairs
        pair_keys = left << 32 | right
        indices = keys.searchsorted(pair_keys)
        return np.where(
            keys[indices] == pair_keys, ranks[indices] << 32 | positions, _NO_PAIR
        )

    def _update(
        self, rows: np.ndarray, positions: np.ndarray, leaves: np.ndarray | int
    ) -> None:
        """Set one leaf per row and update its ancestors with a running minimum over the siblings."""
        path = rows * 2 * self.width + ((self.width + positions) >> self.heights)
        nodes = self.nodes.ravel()
        values = np.empty_like(path)
        values[0], values[1:] = leaves, nodes[path[:-1] ^ 1]
        nodes[path] = np.minimum.accumulate(values)
