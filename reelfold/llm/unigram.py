"""Unigram model with additive smoothing, used as a baseline for stronger language models."""

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from reelfold.llm.arrays import (
    to_list_array,
    search_sorted_keys,
    lengths_to_offsets,
    offsets_to_segment_ids,
    partial_value_counts,
)
from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap
from reelfold.llm.words import WordBatch, bounded_batches, lower_ascii, map_texts
from reelfold.plans.joins import skew_join

_END_TOKEN = 0
_FIXED_POINT_UNIT = 2.0**-34


def unigram_scores(
    docs: DataFrame,
    training: DataFrame,
    smoothing: float = 0.1,
    common_words: int = 1 << 22,
) -> DataFrame:
    """Replace each row's `text` with its score under a unigram model of `text` in `training`.

    Tokens are the ASCII-lowercased words, identified by 64-bit hashes, plus one end token. A null
    text has only the end token. The added columns overwrite existing ones of the same name:
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and `base_score`, the log10
    probability with `smoothing` added to the count of every known token and of one unknown token.

    Tokens with a relative frequency of at least `1 / common_words` in the training text are
    broadcast, so the broadcast holds at most `common_words` tokens. The remaining tokens are looked
    up with a join, and none of them is a hot key.
    """
    counts = checkpoint_and_release_shuffles(
        training.select(col("text").cast("string"))
        .mapInArrow(
            lambda batches: partial_value_counts(
                _hash_tokens(batch)[0] for batch in bounded_batches(batches)
            ),
            "key long, count long",
        )
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    common_counts = (
        counts.filter(col("count") >= total_tokens / common_words)
        .toArrow()
        .sort_by("key")
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_counts]
    )

    def score_common_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.StructArray]:
        keys, frequencies = common_broadcast.value
        log_counts = np.append(np.log10(frequencies + smoothing), 0)
        for batch in batches:
            tokens, offsets = _hash_tokens(batch)
            unique_tokens, inverse = np.unique(tokens, return_inverse=True)
            positions, found = search_sorted_keys(keys, unique_tokens)
            row_ids = offsets_to_segment_ids(offsets)
            is_rare = ~found[inverse]
            columns = {
                "n_tokens": np.diff(offsets),
                "common_sum": np.bincount(
                    row_ids, np.where(found, log_counts[positions], 0)[inverse]
                ),
                "rare": to_list_array(
                    tokens[is_rare], lengths_to_offsets(is_rare)[offsets]
                ),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    partial_score = map_texts(
        score_common_tokens,
        "n_tokens long, common_sum double, rare array<long>",
        text=col("row.text").cast("string"),
    )
    scored = checkpoint_and_release_shuffles(
        docs.select(struct("*").alias("row"))
        .select(
            # A struct cannot be empty, so add a placeholder in case `text` is the only column.
            col("row").withField("n_tokens", lit(0)).dropFields("text").alias("row"),
            partial_score.alias("partial"),
        )
        .select("row", "partial.*", monotonically_increasing_id().alias("row_id"))
    )
    # Sum fixed-point integers so that the result does not depend on row order.
    fixed_point_log = (
        F.log10(col("count") + smoothing) / _FIXED_POINT_UNIT + 0.5
    ).cast("long")
    rare_scores = (
        skew_join(scored.select("row_id", explode("rare").alias("key")), counts, "key")
        .groupBy("row_id")
        .agg(
            count("*").alias("rare_known"),
            (F.sum(fixed_point_log) * _FIXED_POINT_UNIT).alias("rare_sum"),
        )
    )
    n_unknown = col("rare") - zeroifnull("rare_known")
    return unwrap(
        scored.withColumn("rare", size("rare")).join(rare_scores, "row_id", "left"),
        n_tokens=col("n_tokens"),
        n_known=col("n_tokens") - n_unknown,
        train_tokens=lit(total_tokens).cast("long"),
        base_score=col("common_sum")
        + zeroifnull("rare_sum")
        + n_unknown * log10(smoothing)
        - col("n_tokens") * log10(total_tokens + smoothing * (vocab_size + 1)),
    )


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, including end tokens, and the offset of each text."""
    words = WordBatch(lower_ascii(batch["text"]))
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(batch) + 1)
