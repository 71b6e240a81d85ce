import random
from itertools import groupby

from pyspark.sql.functions import col, when

from reelfold.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def size(row) -> int:
    return len((row.text or "").encode()) + 1


def test_written_shards_are_contiguous_gapless_and_balanced(
    spark, as_if_large, tmp_path, plan_of
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(200), "xx") for _ in range(300)),
    ]
    rows = [*enumerate(texts), *[(7, "repeated")] * 150, (None, "no id")]
    sharded_df = assign_shards(documents(spark, rows), 8)
    assert "Python" not in plan_of(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).sort("shard", "slot").collect()
    )
    assert [row.doc_id for row in written_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(written_rows, lambda row: row.shard)
    ]
    assert len(shards) == 8
    for shard_rows in shards:
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(
            sum(map(size, shard_rows)) - sum(map(size, written_rows)) / 8
        ) <= max(map(size, written_rows))


def test_oversized_row_is_assigned_by_midpoint_without_overflow(spark):
    size_col = when(col("doc_id") == 2, 10**18).otherwise(1)
    sharded_df = assign_shards(
        documents(spark, [(1,), (2,), (3,)]), 101, size=size_col
    ).sort("doc_id")
    assert sharded_df.select("shard", "slot").collect() == [(0, 0), (50, 0), (100, 0)]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
