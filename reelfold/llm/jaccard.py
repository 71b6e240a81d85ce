"""Near-duplicate text detection via an exact Jaccard join on word shingles with adaptive prefixes.

Based on Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012). With shingles sorted
by ascending frequency, two similar sets must share one shingle in their minimal prefixes, two in
prefixes that are one longer, and so on. Each set uses the level that minimizes its estimated probe
and verification cost, and a pair is verified only if its prefix overlap meets that level.

Pairs are never materialized as rows. Identical sets are deduplicated, likely matches are assigned
to the same block, and each task returns only a spanning forest of its block's links. A set then
probes the other blocks that contain one of its prefix shingles, unless it is in that shingle's main
cluster. The cost of a large group of near duplicates is therefore linear in its size, and no
connectivity is lost. Only sets that are similar to a whole group without linking to it must be
compared with all of its members, one bounded block at a time.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    struct,
)

from reelfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    offsets_to_segment_ids,
)
from reelfold.llm.fingerprints import FingerprintExchange
from reelfold.llm.layout import (
    checkpoint_and_release_shuffles,
    estimate_group_count,
    salted_cogroup,
    leaves_only_its_result,
    assign_connected_components,
)
from reelfold.llm.prefix_index import PrefixIndex, ceil_fraction, choose_prefixes
from reelfold.llm.words import WordBatch, to_binary_array, lower_ascii
from reelfold.plans.components import connected_components
from reelfold.plans.joins import skew_join

# Load per set: its shingle count, plus a fixed overhead that bounds the number of sets per block.
_LOAD_EXPR = "size(shingles) + 64"
_MULTIPLE_ROWS_MARKER = 0xFFFF
# Up to this many blocks per shingle, probing all of them is cheaper than an extra pruning pass.
_FEW_BLOCKS_THRESHOLD = 16


@leaves_only_its_result
def near_duplicate_classes(
    docs: DataFrame,
    /,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_level: int = 8,
    block_shingles: int = 1 << 17,
    count_links: bool = False,
) -> DataFrame:
    """Return `n_shingles` and the cluster's `component_id` for each row of `docs (doc_id, text)`.

    Each text is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased.
    A shorter text forms a single shingle. Shingles are compared by 64-bit fingerprint. Two texts
    are linked if their Jaccard similarity is at least `threshold`, and each connected component is
    identified by its smallest id. `max_level` caps the prefix overlap that a set can require, and
    `block_shingles` controls the task size. Neither affects the result.

    `count_links` adds `n_links`, the exact number of other rows linked to each row. Identical sets
    are counted by multiplicity, but every other link must be verified, so the cost is quadratic in
    the size of a near-duplicate group. Task size remains bounded.

    Texts are never truncated. Null or blank texts have no links. Duplicate input rows produce
    duplicate output rows, and empty input produces empty output. A row with a null id can belong to
    a component but cannot supply its id. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    profiles = checkpoint_and_release_shuffles(
        _ShingleProfiles(shingle_words, min_similarity, max_level).run(texts)
    )

    sets = checkpoint_and_release_shuffles(
        profiles.filter("prefix > 0").drop("doc_id").dropDuplicates(["node"])
    )
    blocked_sets = _link_within_blocks(sets, min_similarity, block_shingles)
    cross_block_edges = _link_across_blocks(
        blocked_sets.filter("is_home"), min_similarity, block_shingles
    )
    edges = (
        blocked_sets.select("node", "cluster").union(cross_block_edges).toDF("a", "b")
    )

    nodes = (
        profiles.filter("size > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"))
    )
    components = checkpoint_and_release_shuffles(
        assign_connected_components(nodes, edges)
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    ]
    if count_links:
        copy_counts = (
            profiles.filter("prefix > 0")
            .groupBy("node")
            .agg(count("*").alias("copies"))
        )
        members = checkpoint_and_release_shuffles(
            blocked_sets.filter("is_home").join(copy_counts, "node")
        )
        link_counts = _count_links(members, min_similarity, block_shingles)
        components = checkpoint_and_release_shuffles(
            components.join(link_counts, "node", "left")
        )
        columns.append("zeroifnull(n_links) AS n_links")
    doc_nodes = profiles.select("doc_id", "size", "node")
    return skew_join(doc_nodes, components, "node", "left").selectExpr(*columns)


class _ShingleProfiles(FingerprintExchange):
    """Compute each text's shingle set, keeping only the shingles shared with other texts.

    `node` is a 128-bit digest of the full set, and `shingles` lists the shared shingles by
    ascending frequency. The first `prefix` of them complete the prefix for the set's `level`. A set
    whose minimal prefix holds only unshared shingles cannot match any other, so it gets no shingles
    and a prefix of 0.
    """

    record = np.dtype([("key", "u8"), ("row", "u2"), ("texts", "u2")])
    reply = np.dtype([("key", "u8"), ("row", "u2"), ("texts", "i8")])
    schema = (
        "doc_id long, node binary, size long, shingles array<long>,"
        " prefix long, level long, candidates double"
    )

    def __init__(self, width: int, threshold: Fraction, max_level: int):
        self.width = width
        self.threshold = threshold
        self.max_level = max_level

    def describe(self, batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        keys, offsets = WordBatch(lower_ascii(batch["text"])).windows(
            self.width, keep_short=True
        )
        unique_keys, codes = np.unique(keys, return_inverse=True)
        postings = np.sort(codes << 16 | offsets_to_segment_ids(offsets))
        postings = postings[run_offsets(postings)[:-1]]
        codes, rows = postings >> 16, postings & 0xFFFF
        key_offsets = run_offsets(codes)
        doc_freqs = np.diff(key_offsets)

        digests = np.zeros((2, len(batch)), np.uint64)
        np.add.at(digests[0], rows, unique_keys[codes])
        np.add.at(digests[1], rows, splitmix64(unique_keys)[codes])
        state = {
            "ids": batch["doc_id"].to_pylist(),
            "digests": digests.T.ravel().view(np.uint8),
            "sizes": np.bincount(rows, minlength=len(batch)),
            "keys": unique_keys[doc_freqs > 1],
            "holders": doc_freqs[doc_freqs > 1],
            "rows": rows[np.repeat(doc_freqs > 1, doc_freqs)].astype(np.uint16),
        }
        row_or_marker = np.where(
            doc_freqs > 1, _MULTIPLE_ROWS_MARKER, rows[key_offsets[:-1]]
        )
        return (
            np.rec.fromarrays([unique_keys, row_or_marker, doc_freqs], self.record),
            state,
        )

    def answer(self, records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        totals = np.repeat(
            np.diff(lengths_to_offsets(records["texts"])[offsets]), np.diff(offsets)
        )
        return np.rec.fromarrays([records["key"], records["row"], totals], self.reply)

    def conclude(self, state: dict, replies: np.ndarray) -> pa.Table:
        is_multi_row = replies["row"] == _MULTIPLE_ROWS_MARKER
        single_row = replies[~is_multi_row]
        multi_row = replies[is_multi_row]
        totals = state["holders"].copy()
        totals[np.searchsorted(state["keys"], multi_row["key"])] = multi_row["texts"]
        keys = np.concatenate(
            [single_row["key"], np.repeat(state["keys"], state["holders"])]
        )
        doc_freqs = np.concatenate(
            [single_row["texts"], np.repeat(totals, state["holders"])]
        )
        rows = np.concatenate([single_row["row"], state["rows"]])

        sizes = state["sizes"]
        min_overlap = ceil_fraction(sizes, self.threshold)
        shared_counts = np.bincount(rows, minlength=len(sizes))
        shared_counts[shared_counts < min_overlap] = 0
        order = np.flatnonzero(shared_counts[rows])
        order = order[np.lexsort((keys[order], doc_freqs[order], rows[order]))]
        offsets = lengths_to_offsets(shared_counts)
        return pa.table(
            {
                "doc_id": pa.array(state["ids"], pa.int64()),
                "node": to_binary_array(
                    state["digests"], 16 * np.arange(len(sizes) + 1)
                ),
                "size": sizes,
                "shingles": to_list_array(keys[order].view(np.int64), offsets),
                **choose_prefixes(
                    doc_freqs[order], offsets, min_overlap, self.max_level
                ),
            }
        )


def _link_within_blocks(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Assign each set a `block` and a `cluster`, its component's representative in that block.

    The blocking key (`family`) is the minimum fingerprint, since sets that share it are likely to
    be similar. A family too large for one block is split, and its most central set is replicated
    to every part to keep the parts connected.
    """
    sets = sets.withColumn("family", array_min("shingles"))
    family_stats = checkpoint_and_release_shuffles(
        sets.groupBy("family").agg(
            expr(f"sum({_LOAD_EXPR}) AS load"),
            expr("max((candidates, node)).node AS centre"),
        )
    )
    num_blocks = estimate_group_count(
        sets, family_stats.agg(F.sum("load")).first()[0] or 0, block_shingles
    )
    blocked_sets = (
        skew_join(sets, family_stats, "family", salt_by=["node"])
        .selectExpr("*", f"ceil(load / {block_shingles}) AS parts")
        .selectExpr("*", "pmod(xxhash64(node), parts) AS home")
        .selectExpr(
            "*",
            "explode(if(node = centre, sequence(0, parts - 1), array(home))) AS part",
        )
        .selectExpr(
            *["node", "size", "shingles", "prefix", "level"],
            f"pmod(xxhash64(family, part), {num_blocks}) AS block",
            "part = home AS is_home",
            "if(node = centre, load, 0) AS standing",
            "node AS cluster",
        )
    )

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("standing", "descending"), ("node", "ascending")])
        clusters = _merge_clusters(block, len(block), range(len(block)), threshold)
        return block.drop_columns("cluster").append_column("cluster", clusters)

    return checkpoint_and_release_shuffles(
        blocked_sets.groupBy("block").applyInArrow(
            cluster_block, blocked_sets.schema.toNullable()
        )
    )


def _link_across_blocks(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return the edges between clusters that are linked across blocks.

    Linked sets share a shingle in their minimal prefixes. If their clusters differ, at least one
    set is outside that shingle's main cluster and therefore probes the other's block. If any
    shingle spans many blocks, a first pass probes only the main blocks, which resolves most links.
    """
    postings = _cross_block_postings(members)
    first_pass_edges = members.selectExpr("node AS a", "node AS b").limit(0)
    if not postings.filter(col("blocks") > _FEW_BLOCKS_THRESHOLD).isEmpty():
        main_block_probes = postings.withColumn("host", col("main.block"))
        first_pass_edges = checkpoint_and_release_shuffles(
            _probe_host_blocks(members, main_block_probes, threshold, block_shingles)
        )
        cluster_labels = checkpoint_and_release_shuffles(
            connected_components(first_pass_edges).toDF("cluster", "label")
        )
        labelled = skew_join(
            members, cluster_labels, "cluster", "left", salt_by=["node"]
        )
        members = checkpoint_and_release_shuffles(
            labelled.withColumn("cluster", coalesce("label", "cluster")).select(
                members.columns
            )
        )
        postings = _cross_block_postings(members)
    shingle_blocks = postings.selectExpr("shingle", "block AS host").distinct()
    all_probes = skew_join(postings, shingle_blocks, "shingle")
    return first_pass_edges.union(
        _probe_host_blocks(members, all_probes, threshold, block_shingles)
    )


def _postings(members: DataFrame) -> DataFrame:
    """Explode each set's minimal prefix into one row per shingle."""
    return members.selectExpr(
        "node",
        "block",
        "cluster",
        "explode(slice(shingles, 1, prefix - level + 1)) AS shingle",
    )


def _cross_block_postings(members: DataFrame) -> DataFrame:
    """Return the minimal-prefix postings whose shingle spans multiple blocks and clusters."""
    postings = _postings(members)
    cross_block_shingles = (
        postings.groupBy("shingle", "block", "cluster")
        .count()
        .groupBy("shingle")
        .agg(
            count_distinct("block").alias("blocks"),
            expr("min(cluster) < max(cluster) AS is_divided"),
            F.max(struct("count", "cluster", "block")).alias("main"),
        )
        .filter("blocks > 1 AND is_divided")
    )
    return checkpoint_and_release_shuffles(
        postings.join(cross_block_shingles, "shingle")
    )


def _probe_host_blocks(
    members: DataFrame, postings: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Probe each `host` block with the sets outside a shingle's main cluster, returning edges."""
    probe_targets = (
        postings.filter("cluster != main.cluster AND host != block")
        .selectExpr("node", "host AS block")
        .distinct()
    )
    probe_sets = checkpoint_and_release_shuffles(
        probe_targets.join(members.drop("block"), "node").select(*members.columns)
    )

    def find_edges(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        combined = pa.concat_tables([build_side, probe_side], promote_options="default")
        merged = _merge_clusters(
            combined, len(build_side), range(len(build_side), len(combined)), threshold
        )
        return (
            pa.table({"a": combined["cluster"], "b": merged})
            .group_by(["a", "b"])
            .aggregate([])
        )

    cogrouped = salted_cogroup(
        members, probe_sets, "block", expr(_LOAD_EXPR), block_shingles
    )
    return cogrouped.applyInArrow(find_edges, "a binary, b binary")


def _count_links(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Compute each set's `n_links`, summed over all blocks that share a prefix shingle with it."""
    postings = checkpoint_and_release_shuffles(_postings(members).drop("cluster"))
    shingle_blocks = postings.select("shingle", "block").distinct()
    probe_targets = (
        skew_join(postings.drop("block"), shingle_blocks, "shingle")
        .select("node", "block")
        .distinct()
    )
    probe_sets = checkpoint_and_release_shuffles(
        probe_targets.join(members.drop("block"), "node").select(*members.columns)
    )

    def count_matches(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        combined = pa.concat_tables([build_side, probe_side], promote_options="default")
        index = PrefixIndex(combined, len(build_side), threshold)
        copies = combined["copies"].to_numpy()
        self_rows = (
            pc.index_in(probe_side["node"], build_side["node"]).fill_null(-1).to_numpy()
        )
        match_counts = []
        for probe, self_row in enumerate(self_rows, len(build_side)):
            candidates = index.candidates(probe)
            match_counts.append(
                copies[index.linked(probe, candidates[candidates != self_row])].sum()
            )
        return probe_side.select(["node", "copies"]).append_column(
            "reached", pa.array(match_counts, "int64")
        )

    return (
        salted_cogroup(members, probe_sets, "block", expr(_LOAD_EXPR), block_shingles)
        .applyInArrow(count_matches, "node binary, copies long, reached long")
        .groupBy("node")
        .agg(expr("sum(reached) + max(copies) - 1 AS n_links"))
    )


def _merge_clusters(
    sets: pa.Table, num_indexed: int, probes: range, threshold: Fraction
) -> pa.Array:
    """Return cluster labels after linking the `probes` rows with the first `num_indexed` rows.

    Merged clusters take the label that appears first in the table.
    """
    index = PrefixIndex(sets, num_indexed, threshold)
    labels = sets["cluster"].combine_chunks().dictionary_encode()
    clusters = labels.indices.to_numpy().copy()
    for probe in probes:
        pending, batch_size = index.candidates(probe), 1
        # A single link merges a whole cluster, so verify candidates in small, growing batches.
        while len(pending := pending[clusters[pending] != clusters[probe]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            linked_clusters = clusters[np.append(index.linked(probe, batch), probe)]
            clusters[np.isin(clusters, linked_clusters)] = linked_clusters.min()
    return labels.dictionary.take(clusters)
