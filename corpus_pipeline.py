"""Corpus pipeline from raw documents to token ids: filter, deduplicate twice, mix and tokenize.

Each stage is a function of `(spark, docs, sf_dir)`. Every stage except the last preserves its
input columns, and each result is checkpointed to Parquet before the next stage reads it. All
stages return an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, xxhash64

from reelfold.llm.jaccard import near_duplicate_classes
from reelfold.llm.jobs import held_out, load_codec, read_corpus_table, rotating_weight
from reelfold.llm.language import fit_language_identifier, has_letter
from reelfold.llm.language_fit import fit_language_profiles
from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap
from reelfold.llm.mixing import mix_sources
from reelfold.llm.repeated_spans import remove_repeated_spans
from reelfold.plans.ordering import top_k

# A text whose language family and language are both completely ambiguous scores 0.25.
MIN_LANGUAGE_SCORE = 0.35


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    The identifier is trained on the labels in `docs`. Without labelled training data, every text
    that contains a letter is kept. The score only ranks languages against each other, so a text
    must also fit the predicted language's profile, calibrated on that language's held-out texts.
    """
    training_df = docs.filter(~held_out(5))
    identifier = fit_language_identifier(training_df)
    if not identifier.families:
        return docs.filter(has_letter(col("text")))
    languages = [lang for family in identifier.families for lang in family]
    profiles = fit_language_profiles(training_df, docs.filter(held_out(5)), languages)
    return docs.filter(
        profiles.fits_prediction(col("text"), identifier, MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts that share 80% of their 5-word shingles.

    Rows are also deduplicated by `doc_id`, and rows with a null id are dropped.
    """
    canonical_ids = (
        near_duplicate_classes(docs).filter("doc_id = component_id").select("doc_id")
    )
    content_hash = xxhash64(col("row").cast("string"))
    deduplicated_df = top_k(
        _wrap_columns(docs, "doc_id"), ["doc_id"], [content_hash], 1
    )
    return unwrap(deduplicated_df.join(canonical_ids.distinct(), "doc_id", "left_semi"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans found in a document with a smaller id, and drop texts this empties."""
    trimmed_df = remove_repeated_spans(
        _wrap_columns(docs, "doc_id", "text"), min_words=13
    )
    return _unwrap_with_updated_text(
        trimmed_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus using rotating source weights (1, 2, 3 and so on).

    A document appears up to three times under its original id, each time with the sampled words.
    """
    mix = mix_sources(_wrap_columns(docs, "doc_id", "source", "text"), rotating_weight)
    return _unwrap_with_updated_text(mix.documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` (empty for null text) and flag whether it round-trips."""
    text = coalesce(col("text").cast("string"), lit(""))
    encoded = load_codec(spark).round_trip(text).alias("coded")
    return docs.select("doc_id", "lang", "source", "text", encoded).select(
        *["doc_id", "lang", "source"],
        size("coded.ids").cast("long").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == text.cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _wrap_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and pack the row into a `row` struct to avoid column name collisions."""
    row = struct("*")
    if "text" in input_cols:
        row = row.withField("text", lit(""))
    return docs.select(*input_cols, row.alias("row"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    return unwrap(wrapped_df, text=col("text"), n_chars=length("text").cast("long"))
