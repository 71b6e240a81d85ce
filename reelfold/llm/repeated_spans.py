"""Exact substring deduplication: remove passages that appear in an earlier document.

Documents are streamed through suffix automata built on reference shards, and the maximal spans
whose matching statistics reach the threshold are removed. Matching every document against every
shard would be quadratic, so window fingerprints first select candidate ranges: reference ranges,
which other documents may repeat and so are indexed in a shard, and probe ranges, which are routed
to a shard for matching. The automata compare the actual words, so a fingerprint collision cannot
cause a false removal.
"""

import pickle
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelfold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    offsets_to_segment_ids,
)
from reelfold.llm.fingerprints import FingerprintExchange
from reelfold.llm.layout import (
    checkpoint_and_release_shuffles,
    estimate_group_count,
    salted_cogroup,
    leaves_only_its_result,
    unwrap,
)
from reelfold.llm.suffix_automaton import SuffixAutomaton
from reelfold.llm.words import WordBatch, to_binary_array, bounded_batches, map_texts

_SPAN_SCHEMA = "doc_id long, text_hash long, start long, stop long"
# Matching is much cheaper than indexing, so each salted group probes this many shards' worth.
_SHARDS_PER_GROUP = 8


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 100_000,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Remove spans of `min_words` or more words that also appear in a document with a smaller id.

    Returns every row of `docs (doc_id, text)` with `text` deduplicated, plus `n_words` (before
    removal), `n_removed` and `spans`, the matched word ranges, which may overlap. These replace
    existing columns of the same names. Each removed word's trailing whitespace is removed too; the
    rest of the text is unchanged.

    Matching uses the original input. A text does not match itself or a row with the same id, so
    duplicate rows get identical results. Null and empty texts are unchanged, and rows with a null
    id are excluded from matching. Long texts are never truncated; empty input gives empty output.

    Each automaton indexes about `shard_words` words, or the repeated part of one longer document.
    The automata are broadcast to all executors if they index at most `broadcast_words` in total.
    Otherwise, each shard is replicated only to the tasks that match text against it.
    """
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text")).dropna()
    spans = (
        _find_matching_spans(texts, min_words, shard_words, broadcast_words)
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("spans"))
    )
    keyed_docs = docs.select(
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        struct("*").alias("row"),
    )
    dedup_result = map_texts(
        lambda batches: map(_remove_spans, batches),
        "text string, n_words long, n_removed long",
        text=col("row.text").cast("string"),
        spans=col("spans"),
    )
    return unwrap(
        keyed_docs.join(spans, ["doc_id", "text_hash"], "left").withColumn(
            "cut", dedup_result
        ),
        text=col("cut.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        spans=coalesce("spans", array()),
    )


@leaves_only_its_result
def _find_matching_spans(
    texts: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    candidate_ranges = checkpoint_and_release_shuffles(
        _CandidateRanges(min_words).run(texts)
    )
    is_reference = expr("source_id = doc_id")
    length = expr("stop - start")
    reference_words = (
        candidate_ranges.filter(is_reference).agg(F.sum(length)).first()[0] or 0
    )
    num_shards = estimate_group_count(texts, reference_words, shard_words)
    ranges_by_doc = candidate_ranges.groupBy("doc_id").agg(
        collect_set(struct("source_id", "start", "stop")).alias("routes")
    )
    excerpts = checkpoint_and_release_shuffles(
        texts.join(ranges_by_doc, "doc_id")
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(
            _extract_excerpts, f"{_SPAN_SCHEMA}, source_id long, excerpt binary"
        )
        .withColumn("shard", pmod(xxhash64("source_id"), lit(num_shards)))
    )
    references = excerpts.filter(is_reference)
    probes = excerpts.filter(~is_reference)

    if reference_words <= broadcast_words:
        automata = texts.sparkSession.sparkContext.broadcast(
            _collect_automata(references)
        )
        return probes.mapInArrow(
            lambda batches: (
                _match_excerpts(automata.value, batch, min_words) for batch in batches
            ),
            _SPAN_SCHEMA,
        )

    def match_group(reference_group: pa.Table, probe_group: pa.Table) -> pa.Table:
        automaton = _index(reference_group)
        automata_by_shard = dict.fromkeys(
            probe_group["shard"].unique().to_pylist(), automaton
        )
        return pa.table(_match_excerpts(automata_by_shard, probe_group, min_words))

    cogrouped = salted_cogroup(
        references, probes, "shard", length, _SHARDS_PER_GROUP * shard_words
    )
    return cogrouped.applyInArrow(match_group, _SPAN_SCHEMA)


class _CandidateRanges(FingerprintExchange):
    """Finds word ranges whose fingerprints match an earlier document, identified by `source_id`.

    A range whose source is its own document is a reference that later documents are matched against.
    """

    record = np.dtype([("key", "u8"), ("doc_id", "i8"), ("window", "i4")])
    reply = np.dtype([("source_id", "i8"), ("window", "i4")])
    schema = "doc_id long, source_id long, start long, stop long"

    def __init__(self, width: int):
        self.width = width

    def describe(self, batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        doc_ids = batch["doc_id"].to_numpy()
        keys, offsets = WordBatch(batch["text"]).windows(self.width)
        order = np.argsort(keys)
        key_runs = run_offsets(keys[order])
        first_windows = np.minimum.reduceat(order, key_runs[:-1])
        distance_back = np.empty(len(keys), np.int32)
        distance_back[order] = order - np.repeat(first_windows, np.diff(key_runs))
        distance_runs = run_offsets(distance_back)
        state = {
            "ids": doc_ids,
            "offsets": offsets,
            "distance_back": (
                distance_back[distance_runs[:-1]],
                np.diff(distance_runs),
            ),
        }
        first_doc_ids = np.repeat(doc_ids, np.diff(offsets))[first_windows]
        return (
            np.rec.fromarrays(
                [keys[first_windows], first_doc_ids, first_windows], self.record
            ),
            state,
        )

    def answer(self, records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        min_doc_ids = np.repeat(
            np.minimum.reduceat(records["doc_id"], offsets[:-1]), np.diff(offsets)
        )
        return np.rec.fromarrays([min_doc_ids, records["window"]], self.reply)

    def conclude(self, state: dict, replies: np.ndarray) -> pa.Table:
        rows = offsets_to_segment_ids(state["offsets"])
        doc_ids = state["ids"][rows]
        source_ids = doc_ids.copy()
        is_reference = np.zeros(len(doc_ids), bool)
        source_ids[replies["window"]] = replies["source_id"]
        is_reference[replies["window"]] = (
            replies["source_id"] == doc_ids[replies["window"]]
        )
        # Any earlier document is a valid source. An in-batch one reduces skew on common passages.
        first_windows = np.arange(len(doc_ids)) - np.repeat(*state["distance_back"])
        has_local_source = doc_ids[first_windows] < doc_ids
        source_ids = np.where(
            has_local_source, doc_ids[first_windows], source_ids[first_windows]
        )
        is_reference[first_windows[has_local_source]] = True

        def merge_windows(mask: np.ndarray, window_source_ids: np.ndarray) -> pa.Table:
            runs = run_offsets(rows, mask, window_source_ids)
            is_selected = mask[runs[:-1]]
            run_starts = runs[:-1][is_selected]
            run_lengths = np.diff(runs)[is_selected]
            start = run_starts - state["offsets"][rows[run_starts]]
            columns = [
                doc_ids[run_starts],
                window_source_ids[run_starts],
                start,
                start + run_lengths + self.width - 1,
            ]
            return pa.table(columns, ["doc_id", "source_id", "start", "stop"])

        probe_ranges = merge_windows(source_ids < doc_ids, source_ids)
        return pa.concat_tables([merge_windows(is_reference, doc_ids), probe_ranges])


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of each range. Ranges are clipped, since rows that share an id may differ."""
    for batch in bounded_batches(batches):
        words = WordBatch(batch["text"])
        ranges = batch["routes"].flatten()
        rows = offsets_to_segment_ids(
            lengths_to_offsets(batch["routes"].value_lengths().to_numpy())
        )
        start = ranges.field("start").to_numpy()
        stop = np.minimum(ranges.field("stop").to_numpy(), words.counts[rows])
        in_bounds = start < stop
        rows = rows[in_bounds]
        start = start[in_bounds]
        stop = stop[in_bounds]
        byte_starts = words.starts[words.offsets[rows] + start]
        byte_lengths = words.stops[words.offsets[rows] + stop - 1] - byte_starts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": start,
                "stop": stop,
                "source_id": ranges.field("source_id").filter(in_bounds),
                "excerpt": to_binary_array(
                    words.data[concat_ranges(byte_starts, byte_lengths)],
                    lengths_to_offsets(byte_lengths),
                ),
            }
        )


def _index(references: pa.Table) -> tuple:
    """Build one shard's automaton, as plain lists that any Python process can unpickle."""
    doc_ids = references["doc_id"].to_pylist()
    excerpts = references["excerpt"].to_pylist()
    return tuple(SuffixAutomaton.of(zip(doc_ids, excerpts)))


def _collect_automata(references: DataFrame) -> dict[int, tuple]:
    def build_automaton(group: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": group["shard"][:1], "built": [pickle.dumps(_index(group))]}
        )

    pickled_automata = references.groupBy("shard").applyInArrow(
        build_automaton, "shard long, built binary"
    )
    return {
        shard: pickle.loads(automaton)
        for shard, automaton in pickled_automata.collect()
    }


def _match_excerpts(
    automata: Mapping[int, tuple], probes: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Return the maximal spans of each probe excerpt that match its shard's automaton."""
    columns = probes.select(
        ["shard", "doc_id", "text_hash", "start", "excerpt"]
    ).to_pydict()
    spans = []
    for shard, doc_id, text_hash, offset, excerpt in zip(*columns.values()):
        matches = SuffixAutomaton(*automata[shard]).maximal_spans(
            excerpt, doc_id, min_words
        )
        spans += [
            (doc_id, text_hash, offset + start, offset + stop)
            for start, stop in matches
        ]
    span_columns = list(np.array(spans, np.int64).reshape(-1, 4).T)
    return pa.record_batch(span_columns, ["doc_id", "text_hash", "start", "stop"])


def _remove_spans(batch: pa.RecordBatch) -> pa.StructArray:
    words = WordBatch(batch["text"])
    spans = batch["spans"].flatten()
    rows = offsets_to_segment_ids(
        lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
    )
    start = spans.field("start").to_numpy()
    stop = spans.field("stop").to_numpy()
    is_removed = np.zeros(words.offsets[-1], bool)
    is_removed[concat_ranges(words.offsets[rows] + start, stop - start)] = True
    removed_words = np.flatnonzero(is_removed)
    removed_offsets = np.searchsorted(removed_words, words.offsets)

    text_ends = words.text_offsets[1:] - 1
    next_word_starts = np.append(words.starts[1:], len(words.data))[removed_words]
    whitespace_ends = np.minimum(
        next_word_starts, text_ends[offsets_to_segment_ids(removed_offsets)]
    )
    byte_lengths = whitespace_ends - words.starts[removed_words]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[removed_words], byte_lengths)] = keep_mask[
        text_ends
    ] = False
    offset_shifts = lengths_to_offsets(byte_lengths)[removed_offsets] + np.arange(
        len(batch) + 1
    )
    deduped_texts = to_binary_array(
        words.data[keep_mask], words.text_offsets - offset_shifts
    ).view(pa.string())
    texts = pc.if_else(batch["text"].is_valid(), deduped_texts, None)
    return pa.StructArray.from_arrays(
        [texts, words.counts, np.diff(removed_offsets)],
        ["text", "n_words", "n_removed"],
    )
