"""Text scoring with a byte-level context-mixing language model trained on a full corpus.

Spark counts every event (a byte and its context) in the training texts, then aggregates those
counts for every shorter context. The exact counts stay in a DataFrame that grows with the corpus.
Distinct events are hash-partitioned into bounded streams, each cogrouped with the counts of only
its own contexts. Each stream trains the mixer online, and the resulting parameters are averaged
(McDonald, Hall and Mann, 2010). Weighting distinct events by count gives the same sums as reading
every byte at a fraction of the cost, and makes the model independent of the input partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from reelfold.llm import bit_mixer
from reelfold.llm.arrays import (
    to_list_array,
    search_sorted_keys,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    partial_value_counts,
)
from reelfold.llm.bit_mixer import NGRAM_MASKS_AND_TAGS, ORDER, NgramCounts
from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap
from reelfold.llm.words import (
    bounded_batches,
    is_space,
    lower_ascii,
    map_texts,
    texts_to_bytes,
)
from reelfold.plans.joins import skew_join

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
_BOUNDARY_BYTE = 0xFF
# Parameters are summed in fixed point and code lengths as decimals, so sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-24
_BITS_DECIMAL_TYPE = "decimal(18, 14)"


@dataclass(frozen=True)
class ContextMixingModel:
    """N-gram counts for all contexts, and the parameters that mix and refine their predictions."""

    #: `(gram, count)`: how often each byte followed each context of every length.
    grams: DataFrame
    parameters: np.ndarray
    #: The most frequent events, sorted by key, and their code lengths in bits.
    common: Broadcast
    stream_events: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the log10 probability of the full `text`), `n_bytes` and `bits_per_byte`.

        Text is normalized to words with A-Z lowercased, each followed by one space, and then an
        end marker; null or blank text is just that marker. Scoring does not update the model, so
        identical texts get the same score regardless of row position. Existing columns with the
        same names are overwritten, and an empty DataFrame stays empty.
        """
        common = self.common
        common_scores = map_texts(
            lambda batches: (
                _score_common_events(batch, *common.value) for batch in batches
            ),
            "bits double, bytes long, rare array<long>",
            text=col("row.text").cast("string"),
        )
        scored = checkpoint_and_release_shuffles(
            docs.select(struct("*").alias("row"))
            .withColumn("coded", common_scores)
            .select("row", "coded.*", monotonically_increasing_id().alias("row_id"))
        )
        rare_events = scored.select("row_id", explode("rare").alias("key"))
        rare_keys = checkpoint_and_release_shuffles(
            rare_events.select("key").distinct()
        )
        code_lengths = _compute_code_lengths(
            _cogroup_streams(rare_keys, self.grams, self.stream_events), self.parameters
        )
        rare_sums = checkpoint_and_release_shuffles(
            skew_join(
                rare_events,
                code_lengths.select("key", col("bits").cast(_BITS_DECIMAL_TYPE)),
                "key",
            )
            .groupBy("row_id")
            .agg(F.sum("bits").cast("double").alias("rare_bits"))
        )
        total_bits = col("bits") + zeroifnull("rare_bits")
        return unwrap(
            scored.join(rare_sums, "row_id", "left"),
            score=total_bits * -log10(2),
            n_bytes=col("bytes"),
            bits_per_byte=total_bits / col("bytes"),
        )


def fit_context_mixing(
    training_df: DataFrame,
    *,
    common_events: int = 1 << 21,
    stream_events: int = 400_000,
) -> ContextMixingModel:
    """Fit a model on every byte of `training_df (text)`, including duplicate rows.

    Contexts never share counts. Code lengths for up to `common_events` of the most frequent events
    are broadcast, at 16 bytes each. The rest are joined, which affects scores only by rounding.
    Each task processes about `stream_events` distinct events. With empty input, the model assigns
    8 bits to every byte.
    """
    events = checkpoint_and_release_shuffles(
        training_df.select(col("text").cast("string"))
        .mapInArrow(
            lambda batches: partial_value_counts(
                _extract_events(batch)[0] for batch in bounded_batches(batches)
            ),
            "key long, count long",
        )
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    ngrams = checkpoint_and_release_shuffles(
        _explode_ngrams(events).groupBy("gram").agg(F.sum("count").alias("count"))
    )
    parameters = _fit_parameters(_cogroup_streams(events, ngrams, stream_events))
    common_streams = _cogroup_streams(
        _most_frequent_events(events, common_events), ngrams, stream_events
    )
    code_lengths = (
        _compute_code_lengths(common_streams, parameters).toArrow().sort_by("key")
    )
    common = training_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in code_lengths]
    )
    return ContextMixingModel(ngrams, parameters, common, stream_events)


def _extract_events(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the number of events per text."""
    boundary = bytes([_BOUNDARY_BYTE])
    data, offsets = texts_to_bytes(
        lower_ascii(batch["text"]), boundary * ORDER, b" " + boundary
    )
    space_mask = is_space(data)
    extra_spaces = (
        np.flatnonzero(
            space_mask[1:] & (space_mask[:-1] | (data[:-1] == _BOUNDARY_BYTE))
        )
        + 1
    )
    data = np.delete(np.where(space_mask, np.uint8(0x20), data), extra_spaces)
    offsets = offsets - np.searchsorted(extra_spaces, offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    within_text = np.ones(len(data), bool)
    within_text[concat_ranges(offsets[1:] - ORDER, np.full(len(batch), ORDER))] = False
    events = windows[within_text].astype(np.uint64) >> np.uint64(8 * (7 - ORDER))
    return events.view(np.int64), np.diff(offsets) - ORDER


def _score_common_events(
    batch: pa.RecordBatch, keys: np.ndarray, code_lengths: np.ndarray
) -> pa.StructArray:
    """Return each text's total code length for events in `keys`, byte count and unmatched events."""
    events, byte_counts = _extract_events(batch)
    # Tag events with their row index so one sort finds both the distinct events and their rows.
    tagged = events.view(np.uint64)
    tagged <<= np.uint64(16)
    tagged |= np.repeat(np.arange(len(batch), dtype=np.uint16), byte_counts)
    tagged.sort()
    rows = tagged.astype(np.uint16)
    tagged >>= np.uint64(16)
    offsets = run_offsets(events)
    run_starts = offsets[:-1]
    run_lengths = np.diff(offsets)

    indices, found = search_sorted_keys(keys, events[run_starts])
    event_bits = np.zeros(len(run_starts))
    text_bits = np.zeros(len(batch))
    event_bits[found] = code_lengths[indices[found]]
    np.add.at(text_bits, rows, np.repeat(event_bits, run_lengths))
    unmatched = concat_ranges(run_starts[~found], run_lengths[~found])
    unmatched = unmatched[np.argsort(rows[unmatched], kind="stable")]
    rare_events = to_list_array(
        events[unmatched],
        lengths_to_offsets(np.bincount(rows[unmatched], minlength=len(batch))),
    )
    return pa.StructArray.from_arrays(
        [text_bits, byte_counts, rare_events], ["bits", "bytes", "rare"]
    )


def _explode_ngrams(events: DataFrame) -> DataFrame:
    """Explode each event into one row per context length, with the n-gram in `gram`."""
    ngrams = [
        col("key").bitwiseAND(mask).bitwiseOR(tag) for mask, tag in NGRAM_MASKS_AND_TAGS
    ]
    return events.withColumn("gram", explode(array(*ngrams)))


def _most_frequent_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the keys that meet the lowest power-of-two count threshold selecting at most `limit`."""
    log2_count = floor(log2("count"))
    for bucket, bucket_size in sorted(
        events.groupBy(log2_count).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return events.where(log2_count > bucket).select("key")
    return events.select("key")


def _cogroup_streams(
    events: DataFrame, ngrams: DataFrame, stream_events: int
) -> PandasCogroupedOps:
    """Partition distinct events into bounded streams, cogrouped with their contexts' n-grams."""
    # Keep all outcomes of a context in the same stream, since their errors largely cancel out.
    num_streams = max(1, -(-events.count() // stream_events))
    stream = pmod(xxhash64(shiftright("key", 8)), lit(num_streams)).alias("stream")
    context = shiftright("gram", 8).alias("context")
    # No join key is hot: each stream requests a context once and matches at most 256 n-grams.
    stream_contexts = _explode_ngrams(events).select(stream, context).distinct()
    stream_ngrams = (
        ngrams.select("*", context).join(stream_contexts, "context").drop("context")
    )
    # Assign fresh column ids to avoid ambiguous references between the two sides.
    left, right = (
        df.toDF(*df.columns) for df in (events.select("*", stream), stream_ngrams)
    )
    return left.groupBy("stream").cogroup(right.groupBy("stream"))


def _to_ngram_counts(ngrams: pa.Table) -> NgramCounts:
    return NgramCounts(ngrams["gram"].to_numpy(), ngrams["count"].to_numpy())


def _compute_code_lengths(
    streams: PandasCogroupedOps, parameters: np.ndarray
) -> DataFrame:
    """Return the code length of every event in the streams as `(key, bits)`."""

    def score_stream(stream: pa.Table, ngrams: pa.Table) -> pa.Table:
        events = np.sort(stream["key"].to_numpy())
        code_lengths = bit_mixer.event_code_lengths(
            events, _to_ngram_counts(ngrams), parameters
        )
        return pa.table({"key": events, "bits": code_lengths})

    return checkpoint_and_release_shuffles(
        streams.applyInArrow(score_stream, "key long, bits double")
    )


def _fit_parameters(streams: PandasCogroupedOps) -> np.ndarray:
    def fit_stream(stream: pa.Table, ngrams: pa.Table) -> pa.Table:
        events = stream["key"].to_numpy()
        counts = stream["count"].to_numpy()
        order = np.lexsort((events, splitmix64((events >> 8).view(np.uint64))))
        fitted = bit_mixer.train_online(
            events[order], counts[order], _to_ngram_counts(ngrams)
        )
        return pa.table(
            {
                "place": np.arange(len(fitted)),
                "units": (fitted / _FIXED_POINT_UNIT).astype("i8"),
            }
        )

    means = (
        streams.applyInArrow(fit_stream, "place long, units long")
        .groupBy("place")
        .agg((F.sum("units") / count("*") * _FIXED_POINT_UNIT).alias("mean"))
        .toArrow()
    )
    parameters = bit_mixer.initial_parameters()
    parameters[means["place"].to_numpy()] = means["mean"].to_numpy()
    return parameters
