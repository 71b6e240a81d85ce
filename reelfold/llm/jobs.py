"""Jobs that run each corpus operator on a full table in a data directory and return a report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, zeroifnull

from reelfold.llm.bpe import BytePairCodec, read_ranks
from reelfold.llm.context_mixing import fit_context_mixing
from reelfold.llm.jaccard import near_duplicate_classes
from reelfold.llm.language import fit_language_identifier
from reelfold.llm.layout import checkpoint_and_release_shuffles
from reelfold.llm.mixing import mix_sources
from reelfold.llm.pivot_search import search_top_k
from reelfold.llm.repeated_spans import remove_repeated_spans
from reelfold.llm.sharding import assign_shards, stored_size
from reelfold.llm.similar_vectors import is_finite, find_near_duplicate_vectors
from reelfold.llm.unigram import unigram_scores
from reelfold.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, looks_like_junk
from reelfold.llm.words import normalize_whitespace
from reelfold.sources.tables import resolve_table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table from a data directory."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table_name))


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(spark, read_ranks(os.path.join(vocab_dir, RANKS_FILE)))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of `num_folds` hash-based folds."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        0
    )


def rotating_weight(source: Column, number: Column) -> Column:
    """Assign the weights 1, 2, 3 cyclically to the sources in name order."""
    return number % 3 + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(docs, rotating_weight, share=1.0, max_epochs=3).report()


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's links and cluster, linking same-label vectors with cosine >= 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, min_cosine=0.93, within=col("label"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its URL template's junk rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = pages.select(
        "page_id", "url", looks_like_junk(col("html")).alias("is_junk")
    )
    return classify_urls(
        checkpoint_and_release_shuffles(labelled), col("is_junk"), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 8
) -> DataFrame:
    """Assign documents to equal-sized shards in id order, with a checksum of each text."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size(col("text")).alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
    )
    return assign_shards(
        checkpoint_and_release_shuffles(manifest), shards, size=col("size")
    ).selectExpr(
        *manifest.columns, "'bytes' AS law", "shard", "slot", "INT(NULL) AS grown_shard"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with context-mixing and unigram models, both trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(10).alias("held_out"), "text"
    )
    train_df = docs.filter(~col("held_out"))
    return unigram_scores(fit_context_mixing(train_df).score(docs), train_df).select(
        *["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"],
        *["base_score", "score", "bits_per_byte"],
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every 20th vector, with components quantized in steps of 1/64."""
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(is_finite(col("embedding")))
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(64 * DOUBLE(x))) AS embedding"
        )
    )
    return search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every text with a classifier trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    identifier = fit_language_identifier(docs.filter(~held_out(5)))
    return identifier.identify(docs.select("doc_id", "text")).select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 4-word shingles have Jaccard similarity >= 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, shingle_words=4, threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; report word counts and a text digest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text_digest = sha2(normalize_whitespace(col("text")), 256)
    return remove_repeated_spans(docs, min_words=13).select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    round_trip = load_codec(spark, tokenizer_dir).round_trip(col("text")).alias("coded")
    joined_ids = array_join(col("coded.ids").cast("array<string>"), ",")
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
