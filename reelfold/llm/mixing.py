"""Weighted source mixing, using only built-in DataFrame functions.

The words of each source are packed into fixed-length blocks. Each output shard samples how many of
its slots each source fills, a source's draws are mapped through a pseudorandom permutation of its
block indices, and the blocks are joined on that index. These steps shuffle only positions; the
text is shuffled once, and only when it is requested.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap
from reelfold.llm.words import WORD_PATTERN, word_count
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import preceding_sum

_SHUFFLE_ROUNDS = 40
_TICKETS_PER_ROW = 64
_PACKED_POSITION_COLUMNS = ["source_no", "position", "size"]


@dataclass(frozen=True)
class SourceMix:
    """A sampled mixture of `docs`.

    `spans` has one row per document span in a block: words `start` to `start + length` of the
    document are placed at `offset` in block `slot` of `shard`, during the source's `epoch`.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's `size` and words `taken`, with its source's size and `target`."""
        taken_counts = self.spans.groupBy(_PACKED_POSITION_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        return self.packed.join(
            taken_counts, _PACKED_POSITION_COLUMNS, "left"
        ).selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every `epoch` that samples words from it.

        A fully sampled text is unchanged. Otherwise the sampled words are joined by single spaces.
        """
        is_fully_sampled = expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.length) = size"
        )
        text = when(is_fully_sampled, col("row.text")).otherwise(
            array_join(_extract_span_texts(), " ")
        )
        return unwrap(self._spans_with_rows(), text=text, epoch=col("epoch"))

    def blocks(self) -> DataFrame:
        """Return training blocks: `shard`, `slot`, `source`, `doc_ids` and single-spaced `text`."""
        span_texts = self._spans_with_rows().select(
            "row.doc_id",
            "row.source",
            inline(arrays_zip("spans", _extract_span_texts().alias("piece"))),
        )
        sorted_spans = sort_array(
            collect_list(struct("spans.offset", "doc_id", "piece"))
        )
        return (
            span_texts.groupBy("spans.shard", "spans.slot", "source")
            .agg(sorted_spans.alias("pieces"))
            .selectExpr(
                "shard",
                "slot",
                "source",
                "pieces.doc_id AS doc_ids",
                "array_join(pieces.piece, ' ') AS text",
            )
        )

    def _spans_with_rows(self) -> DataFrame:
        span = struct("start", "length", "shard", "slot", "offset")
        spans_by_epoch = self.spans.groupBy(
            "doc", *_PACKED_POSITION_COLUMNS, "epoch"
        ).agg(sort_array(collect_list(span)).alias("spans"))
        distinct_docs = self.docs.select(
            _row_identity(), struct("*").alias("row")
        ).dropDuplicates(["doc"])
        return skew_join(
            spans_by_epoch,
            distinct_docs,
            "doc",
            sample_from=self.packed,
            salt_by=_PACKED_POSITION_COLUMNS,
        )


def mix_sources(
    docs: DataFrame,
    weight: Callable[[Column, Column], Column],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
    max_sources: int = 1_000_000,
) -> SourceMix:
    """Sample `share` times the total word count of `docs (doc_id, source, text)`, by source weight.

    `weight` receives the source and its zero-based index, in code point order with nulls last. Each
    source is capped at `max_epochs` times its size; the excess is redistributed to the others by
    weight. Each source meets its target word count exactly, and all its blocks are sampled before
    any is repeated. Only a source's last block, and the last one sampled from it, may be partial.

    A null source is treated as its own source. Null and blank texts have size 0 and are never
    sampled. Duplicate rows and rows with a null id are treated like any others. The result depends
    only on the rows and `seed`. Long texts span multiple blocks, other columns are passed through,
    and empty input gives an empty mix. Targets are computed in a single task, so having more than
    `max_sources` sources raises a `ValueError`.
    """
    doc_sizes = checkpoint_and_release_shuffles(
        docs.select(
            _row_identity(),
            "source",
            expr("coalesce('0' || source, '1') AS source_key"),
            word_count(col("text")).alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    if source_sizes.count() > max_sources:
        raise ValueError(
            f"There are more than {max_sources} sources; raise max_sources."
        )
    source_quotas = checkpoint_and_release_shuffles(
        _compute_block_quotas(
            _compute_source_targets(source_sizes, weight, share, max_epochs),
            block_words,
        )
    )

    with_sort_key = doc_sizes.withColumn("lot", xxhash64(lit(seed), "doc"))
    doc_positions = preceding_sum(
        with_sort_key, ["source_key"], ["lot", "doc"], position=col("size")
    )
    targets = source_quotas.select("source_key", "source_no", "source_size", "target")
    packed = checkpoint_and_release_shuffles(
        skew_join(doc_positions, targets, "source_key", sample_from=doc_sizes)
    )

    slot_counts = checkpoint_and_release_shuffles(
        _sample_slot_counts(source_quotas, shard_blocks, seed)
    )
    slots = checkpoint_and_release_shuffles(_fill_slots(slot_counts, block_words, seed))
    return SourceMix(docs, packed, _join_blocks(packed, slots, block_words))


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a keyed permutation of `0 .. count - 1`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), count) - position, count)
        should_swap = xxhash64(key, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _row_identity() -> Column:
    """Build a row key from `doc_id` and a content hash, so that exact duplicates share a key."""
    non_text_json = to_json(struct("*").dropFields("text"))
    return struct("doc_id", xxhash64("text", non_text_json).alias("digest")).alias(
        "doc"
    )


def _extract_span_texts() -> Column:
    def slice_spans(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: array_join(F.slice(words, span.start + 1, span.length), " "),
        )

    # The single-element array makes Spark tokenize the text once rather than once per span.
    return transform(
        array(regexp_extract_all("row.text", lit(WORD_PATTERN), 0)), slice_spans
    )[0]


def _compute_source_targets(
    source_sizes: DataFrame,
    weight: Callable[[Column, Column], Column],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute targets by water-filling: each source gets `level` times its weight, up to its cap.

    With sources sorted by the level at which they saturate, assuming each prefix is saturated gives
    a candidate level for the remaining words and sources. The true level is the highest candidate.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide("room", "weight"), "source_no")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = share * F.sum("source_size").over(global_window) - zeroifnull(
        F.sum("room").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(global_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    raw_weight = weight(col("source"), col("source_no")).cast("double")
    return (
        source_sizes.withColumn(
            "source_no", row_number().over(Window.orderBy("source_key")) - 1
        )
        .withColumn("weight", greatest(raw_weight, lit(0.0)))
        .withColumn("room", expr(f"if(weight > 0, {max_epochs} * source_size, 0)"))
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", least("room", col("weight") * F.max("level").over(global_window))
        )
    )


def _compute_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a contiguous range of draw indices (`tickets`), one per block to supply."""
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("source_size") / block_words))
        .withColumn(
            "tickets",
            expr(
                "if(quota = 0, 0, (quota DIV source_size) * blocks"
                f" + ceil(quota % source_size / {block_words}))"
            ),
        )
        .withColumn(
            "first_ticket", expr("sum(tickets) OVER (ORDER BY source_no) - tickets")
        )
        .withColumn("all_tickets", expr("sum(tickets) OVER ()"))
    )


def _sample_slot_counts(
    source_quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the number of slots that each source fills in each shard.

    Splitting the permuted draw indices into shards gives multinomial counts, conditioned on every
    source meeting its quota. Independent draws would miss the targets and could exceed the epoch
    cap.
    """
    step = _TICKETS_PER_ROW
    permuted_index = permute(
        expr("first_ticket + ticket"), col("all_tickets"), lit(seed)
    )
    return (
        source_quotas.filter("tickets > 0")
        .withColumn("run", expr(f"explode(sequence(0, tickets - 1, {step**3}))"))
        .withColumn(
            "run",
            expr(
                f"explode(sequence(run, least(run + {step**3}, tickets) - 1, {step}))"
            ),
        )
        .repartition(_num_partitions(source_quotas), "source_no", "run")
        .withColumn(
            "ticket", expr(f"explode(sequence(run, least(run + {step}, tickets) - 1))")
        )
        .withColumn("shard", floor(permuted_index / shard_blocks))
        .groupBy("shard", "source_no", "source_size", "blocks", "quota")
        .count()
    )


def _fill_slots(slot_counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a `block` of its source and the number of `words` to take from it."""
    source_offset_sql = (
        "sum(count) OVER (PARTITION BY shard ORDER BY source_no) - count"
    )
    num_full_blocks = expr(f"source_size DIV {block_words}")
    sampled_block = permute(
        col("turn"), num_full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    slot = permute(expr("first_seat + nth"), col("seats"), xxhash64(lit(seed), "shard"))
    return (
        preceding_sum(slot_counts, ["source_no"], ["shard"], first_draw=col("count"))
        .repartition(_num_partitions(slot_counts), "shard")
        .selectExpr(
            "*",
            f"{source_offset_sql} AS first_seat",
            "sum(count) OVER (PARTITION BY shard) AS seats",
        )
        .selectExpr("*", "explode(sequence(0, count - 1)) AS nth")
        .selectExpr(
            "*",
            "(first_draw + nth) DIV blocks AS epoch",
            "(first_draw + nth) % blocks AS turn",
        )
        .select(
            "shard",
            slot.alias("slot"),
            "source_no",
            "epoch",
            # Keep the partial block last in each epoch so the cumulative word count is known.
            when(col("turn") < num_full_blocks, sampled_block)
            .otherwise(col("turn"))
            .alias("block"),
            expr(
                f"least({block_words}, quota - epoch * source_size - turn * {block_words}) AS words"
            ),
        )
    )


def _join_blocks(packed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    block_range_sql = (
        f"sequence(position DIV {block_words}, (position + size - 1) DIV {block_words})"
    )
    return (
        packed.filter("size > 0")
        .selectExpr(
            "doc", *_PACKED_POSITION_COLUMNS, f"explode({block_range_sql}) AS block"
        )
        # Force a sort-merge join: `slots` grows with the corpus, but compresses so well that Spark
        # would underestimate its size and broadcast it.
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("block_start", col("block") * block_words)
        .withColumn("first", greatest("position", "block_start"))
        .selectExpr(
            *["shard", "slot", "epoch", "doc", *_PACKED_POSITION_COLUMNS],
            "INT(first - block_start) AS offset",
            "INT(first - position) AS start",
            "INT(least(position + size, block_start + words) - first) AS length",
        )
        .filter("length > 0")
    )


def _num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count, for small DataFrames whose rows are expensive to process."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
