import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, sequence, transform

from reelfold.llm.jobs import rotating_weight
from reelfold.llm.mixing import mix_sources, permute
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, words

RNG = random.Random(1)
SOURCES = ["hot"] * 12 + ["Z", "a", "b", "é", "𝒳", "ｚ", "", None]
# Every word is unique so it can be traced from input to output.
ROWS = [
    (doc_id, "\n".join(f"{doc_id}.{i}" for i in range(RNG.randrange(60))), None, source)
    for doc_id, source in enumerate(SOURCES * 6)
] + [
    (200, " ".join(f"long.{i}" for i in range(5000)), None, "hot"),
    (201, None, None, "blank"),
    (None, "no id", None, "tiny"),
]


def compute_water_filling_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if level * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def mixed(spark, rows: list[tuple], partitions: int = 3):
    docs_df = documents(spark, rows, partitions)
    return mix_sources(docs_df, rotating_weight, block_words=16, shard_blocks=64)


@pytest.fixture(scope="module")
def mix(spark):
    return mixed(spark, ROWS)


def test_sources_meet_targets_within_epoch_cap(mix):
    report = mix.report().collect()
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(words(text))
    targets = compute_water_filling_targets(source_sizes)
    assert len(report) == len(ROWS) and targets["tiny"] == 6
    for row in report:
        sampled_by_source[row.source] += row.taken
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.size * (row.target // max(row.source_size, 1))
            <= row.taken
            <= 3 * row.size
        )
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_blocks_and_documents_match_reported_word_counts(mix):
    blocks = mix.blocks().collect()
    docs = mix.documents().collect()
    block_word_counts = Counter(word for block in blocks for word in words(block.text))
    assert block_word_counts == Counter(
        word for row in docs for word in words(row.text)
    )
    assert max(block_word_counts.values()) == 3
    sampled_by_doc = Counter({row.doc_id: row.taken for row in mix.report().collect()})
    assert (
        Counter(row.doc_id for row in docs for _ in words(row.text)) == sampled_by_doc
    )
    assert any("\n" in row.text for row in docs) and {row.size for row in docs} == {
        "extra"
    }

    partial_block_counts = Counter(
        block.source for block in blocks if len(words(block.text)) != 16
    )
    assert max(partial_block_counts.values()) <= 3
    shards = defaultdict(list)
    for block in sorted(blocks, key=lambda block: block[:2]):
        shards[block.shard].append(block)
    for shard in shards.values():
        assert [block.slot for block in shard] == list(range(len(shard)))
    *full_shards, _ = shards.values()
    assert all(
        len(shard) == 64 and len({block.source for block in shard}) > 6
        for shard in full_shards
    )


def test_mix_is_invariant_to_partitioning_and_plan_and_uses_no_python_udfs(
    spark, mix, as_if_large, written_plans, plan_of
):
    repartitioned_mix = mixed(spark, ROWS[::-1], partitions=2)
    assert_same_rows(repartitioned_mix.spans, mix.spans)
    plans = "".join([*written_plans, plan_of(repartitioned_mix.documents())])
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_duplicate_rows_are_counted_separately(spark):
    result = mixed(spark, [(1, "a b", None, "s")] * 3 + [(1, None, None, "s")] * 2)
    assert sorted(row.taken for row in result.report().collect()) == [0, 0, 2, 2, 2]
    assert [row.text for row in result.documents().collect()] == ["a b"] * 3


def test_empty_input_returns_empty_mix(spark):
    empty_mix = mixed(spark, [])
    assert empty_mix.report().collect() == empty_mix.blocks().collect() == []


def test_permute_is_bijective_and_depends_on_key(spark):
    def permute_range(count: int, key: int):
        indexes = sequence(lit(0), lit(count - 1))
        return transform(indexes, lambda index: permute(index, lit(count), lit(key)))

    singleton, first, second = (
        spark.range(1)
        .select(permute_range(1, 0), permute_range(97, 0), permute_range(97, 1))
        .first()
    )
    assert singleton == [0] and sorted(first) == sorted(second) == list(range(97))
    assert sorted(first) != first != second
