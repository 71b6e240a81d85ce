"""Exact top-k search by integer inner product, using pivot tables.

Based on Mico, Oncina and Vidal (1994). Each block of vectors stores their distances to a set of
pivots. By the triangle inequality, the largest difference between a vector's and a query's pivot
distances is a lower bound on their distance d, which gives an upper bound on the inner product,
(|q|^2 + |x|^2 - d^2) / 2. Vectors are scored in descending order of that bound until no remaining
candidate can enter the top k. Neither side is broadcast: query blocks are joined to vector blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelfold.llm.arrays import arrays_to_struct, flatten_lists, struct_to_arrays
from reelfold.llm.layout import checkpoint_and_release_shuffles
from reelfold.plans.ordering import top_k

_BLOCK_SCHEMA = """
    block long,
    index struct<ids: array<long>, vectors: array<long>, pivots: array<long>, table: array<float>>
"""
_INT64_INFO = np.iinfo(np.int64)
# Relative tolerance for rounding error in the bounds. May add evaluations, but never drops results.
_TOLERANCE = 1e-5


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    pivots: int = 32,
    block_rows: int = 4096,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the top `k` rows of `vectors` for each query, as `(query_id, rank, vec_id, score)`.

    Both inputs need a `vec_id` and an integer array `embedding`; other columns are ignored. A query
    never matches its own id, ties are broken by the smaller id, and if there are fewer than `k`
    candidates all are returned. The block sizes bound task memory and do not affect the result.

    Rows with a null id, vector or component are dropped, and duplicate rows count once. Shorter
    vectors are zero-padded. Scores that overflow a long are clamped to its range. If either input
    is empty, the result is empty.
    """
    blocked_vectors, num_vector_blocks = _assign_blocks(vectors, "block", block_rows)
    blocked_queries, num_query_blocks = _assign_blocks(queries, "round", block_queries)
    index = blocked_vectors.groupBy("block").applyInArrow(
        lambda rows: _index(rows, pivots), _BLOCK_SCHEMA
    )
    query_blocks = blocked_queries.groupBy("round").agg(
        collect_list(struct("vec_id", "embedding")).alias("queries")
    )

    def replicate(df: DataFrame, col_name: str, num_copies: int) -> DataFrame:
        return df.withColumn(col_name, expr(f"explode(sequence(0L, {num_copies - 1}))"))

    block_pairs = replicate(
        checkpoint_and_release_shuffles(index), "round", num_query_blocks
    ).join(
        replicate(query_blocks, "block", num_vector_blocks).hint("merge"),
        ["block", "round"],
    )
    candidates = block_pairs.mapInArrow(
        lambda batches: _search_blocks(batches, k),
        "query_id long, vec_id long, score long",
    )
    top_matches = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """Index over one block of vectors. `table` holds the distance from each pivot to each vector."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        table: np.ndarray,
    ):
        self.ids = ids
        self.vectors = vectors.reshape(len(ids), vectors.size // len(ids))
        self.pivots = pivots
        self.table = table.reshape(len(pivots), len(ids))
        self.singles = self.vectors.astype(np.float32)
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)
        #: Number of inner products computed across all searches so far.
        self.evaluated = 0

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, pivots: int) -> "PivotTable":
        """Build the index, selecting pivots by farthest-first traversal."""
        float_vectors = vectors.astype(float)
        min_distances = np.full(len(ids), np.inf)
        pivot_indices = []
        table = []
        for _ in range(min(pivots, len(ids))):
            pivot_indices.append(min_distances.argmax())
            table.append(
                np.linalg.norm(float_vectors - float_vectors[pivot_indices[-1]], axis=1)
            )
            min_distances = np.minimum(min_distances, table[-1])
        return cls(ids, vectors, np.array(pivot_indices), np.array(table, np.float32))

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores, best first. `query` must match the index dimension."""
        float_query = query.astype(float)
        query_sq_norm = float_query @ float_query
        max_sq_norm = self.squares.max()
        pivot_distances = np.linalg.norm(
            self.vectors[self.pivots] - float_query, axis=1
        )
        diffs = self.table - pivot_distances.astype(np.float32)[:, None]
        min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        upper_bounds = (
            query_sq_norm + self.squares - min_distances**2
        ) / 2 + _TOLERANCE * (query_sq_norm + max_sq_norm)
        upper_bounds = np.maximum(upper_bounds, float(_INT64_INFO.min))
        candidates = np.argsort(-upper_bounds)
        candidates = candidates[self.ids[candidates] != query_id]

        top_rows = candidates[:0]
        top_scores = np.empty(0, np.int64)
        batch_size = 2 * k
        while len(candidates):
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            scores = self._scores(
                rows, query, at_most=np.sqrt(query_sq_norm * max_sq_norm)
            )
            if len(top_rows) == k:
                rows = rows[scores >= top_scores[-1]]
                scores = scores[scores >= top_scores[-1]]
            top_rows = np.concatenate([top_rows, rows])
            top_scores = np.concatenate([top_scores, scores])
            order = np.lexsort((self.ids[top_rows], ~top_scores))[:k]
            top_rows = top_rows[order]
            top_scores = top_scores[order]
            if len(top_rows) == k:
                candidates = candidates[upper_bounds[candidates] >= top_scores[-1]]
        return self.ids[top_rows], top_scores

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, at_most: float
    ) -> np.ndarray:
        """Compute inner products in the fastest dtype that represents every partial sum exactly."""
        self.evaluated += len(rows)
        if at_most < 2**23:
            return (self.singles.take(rows, axis=0) @ query.astype(np.float32)).astype(
                np.int64
            )
        if at_most < 2**62:
            return self.vectors.take(rows, axis=0) @ query
        exact_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a block number in `block_col`, and the block count."""
    num_blocks = max(1, -(-vectors.count() // block_rows))
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), col("embedding").cast("array<long>"))
        .filter("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)")
        .distinct()
    )
    return (
        valid_vectors.withColumn(
            block_col, pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
        ),
        num_blocks,
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    values, offsets = flatten_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _index(rows: pa.Table, pivots: int) -> pa.Table:
    pivot_table = PivotTable.of(
        rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), pivots
    )
    index = arrays_to_struct(
        ids=pivot_table.ids,
        vectors=pivot_table.vectors,
        pivots=pivot_table.pivots,
        table=pivot_table.table,
    )
    return pa.table({"block": rows["block"][:1], "index": index})


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, query_block in zip(batch["index"], batch["queries"]):
            pivot_table = PivotTable(**struct_to_arrays(index))
            dim = pivot_table.vectors.shape[1]
            query_ids = query_block.values.field("vec_id").to_numpy()
            queries = _to_matrix(query_block.values.field("embedding"), dim)[:, :dim]
            ids, scores = zip(
                *(pivot_table.search(*pair, k) for pair in zip(queries, query_ids))
            )
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        query_ids, [len(match_ids) for match_ids in ids]
                    ),
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )
