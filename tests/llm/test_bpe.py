import hashlib
import os
import random
import sys

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from reelfold.llm import jobs
from reelfold.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from tests.compare import assert_same_rows, read_table_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.made_up import make_dataframe

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, library):
    rng = random.Random(1)
    fragments = [
        *"ab '!1٣字ё🎬\n\t\x1c\x85\u00a0\u2028\ufeff\u0301",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["".join(rng.choices(fragments, k=40)) for _ in range(300)],
        *["a" * length for length in range(1, 70)],
        generate_text(rng, 200_000, "fr"),
        generate_text(rng, 20_000).replace(" ", ""),
        "=" * 100_000,
    ]
    codec = jobs.load_codec(spark)
    encoded_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", codec.encode(col("text"))
    )
    rows = encoded_df.select("text", "ids", codec.decode(col("ids"))).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            library.encode_ordinary(text or ""),
            (text or "").encode(),
        )
    assert encoded_df.limit(0).collect() == []


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_numbers(
    spark, library
):
    chars = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # After a letter or number, `'s` is one token. Any other character is grouped with the apostrophe.
    texts = [
        "'s".join(chars[start : start + 500]) + "'s"
        for start in range(0, len(chars), 500)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    ids_by_doc = dict(
        docs_df.select("doc_id", jobs.load_codec(spark).encode(col("text"))).collect()
    )
    assert [
        i
        for i, text in enumerate(texts)
        if ids_by_doc[i] != library.encode_ordinary(text)
    ] == []


def test_equal_rank_pairs_merge_leftmost_first(spark):
    codec = BytePairCodec(spark, BYTE_VOCAB | {b"aa": 256, b"ba": 257})
    (ids,) = documents(spark, [(1, "baaa")]).select(codec.encode(col("text"))).first()
    assert ids == [ord("b"), 256, ord("a")]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = ([97], [], None, [None], [-1], [999])
    ids_df = make_dataframe(spark, "ids array<int>", [(ids,) for ids in id_lists])
    decoded = ids_df.select(
        BytePairCodec(spark, BYTE_VOCAB).decode(col("ids"))
    ).collect()
    assert [value for (value,) in decoded] == [b"a", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, data_dir, library):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := library.encode_ordinary(row["text"])),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in read_table_records(data_dir("sf0.001"), "documents")
    ]
    assert_same_rows(jobs.token_round_trip(spark, data_dir("sf0.001")), expected)
