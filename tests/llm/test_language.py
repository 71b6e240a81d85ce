import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, xxhash64

from reelfold.llm import jobs
from reelfold.llm.language import fit_language_identifier
from reelfold.llm.language_fit import fit_language_profiles
from reelfold.plans.ordering import top_k
from tests.compare import read_table_records
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


def generate_examples(seed: int, count: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (None, generate_text(rng, length, lang), lang)
        for lang in SYLLABLES
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        documents(spark, generate_examples(1, 30, 60)), examples_per_language=20
    )


def test_related_languages_share_a_family_and_are_classified_correctly(
    spark, identifier
):
    assert identifier.families == [["de", "en"], ["es", "fr"], ["xx"]]
    assert len(identifier.weights.value) == 3 + 1 + 1
    unseen_df = documents(
        spark, [*generate_examples(2, 20, 12), *generate_examples(3, 1, 60_000)]
    )
    predictions = identifier.identify(unseen_df).drop("text").collect()
    assert len(predictions) == 105
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_handles_edge_cases(spark, identifier):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 2000, 'fr')} {generate_text(rng, 30_000, 'de')}",
    ]
    predictions = (
        identifier.identify(documents(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    assert [
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    ] == [0, 1, 2, 4]
    assert predictions[-1].lang_pred == "de" and predictions[-1].guess == "extra"


def test_fused_prediction_and_profile_check_matches_separate_steps(spark, identifier):
    train_df, held_out_df = (
        documents(spark, generate_examples(seed, 20, 60)) for seed in (1, 2)
    )
    profiles = fit_language_profiles(train_df, held_out_df, ["de", "en", "fr"])
    docs_df = documents(
        spark,
        [*generate_examples(3, 150, 3), *[(0, text, None) for text in EDGE_CASE_TEXTS]],
        1,
    )
    confident_df = identifier.identify(docs_df).filter("score >= 0.8")
    expected = confident_df.filter(
        profiles.fits(col("text"), col("lang_pred"))
    ).collect()
    actual = docs_df.filter(
        profiles.fits_prediction(col("text"), identifier, 0.8)
    ).collect()
    assert 0 < len(actual) < 450
    assert sorted(row.text for row in actual) == sorted(row.text for row in expected)


def test_model_is_invariant_to_duplicates_invalid_rows_and_partitioning(
    spark, identifier
):
    rows = [
        *generate_examples(1, 30, 60) * 2,
        (1, None, "it"),
        (2, "123", "pt"),
        (3, "words", None),
    ]
    refitted = fit_language_identifier(
        documents(spark, rows, 5), examples_per_language=20
    )
    assert (refitted.weights.value == identifier.weights.value).all()


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0)), ([(1, "only", "en")], ("en", 1))]
)
def test_fit_supports_zero_or_one_language(spark, rows, answer):
    identifier = fit_language_identifier(documents(spark, rows))
    predictions_df = identifier.identify(documents(spark, [(1, "text")]))
    assert predictions_df.select("lang_pred", "score").collect() == [answer]
    assert identifier.identify(documents(spark, [])).collect() == []


def test_fit_samples_texts_with_lowest_hashes(spark):
    full_df = documents(spark, generate_examples(1, 400, 8)).filter(
        "lang IN ('de', 'en')"
    )
    lowest_hash_df = top_k(full_df, ["lang"], [xxhash64("text")], 10)
    actual, expected = (
        fit_language_identifier(df, 10) for df in (full_df, lowest_hash_df)
    )
    assert (actual.weights.value == expected.weights.value).all()


def test_fit_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_identifier(
            documents(spark, generate_examples(1, 1, 3)), max_languages=4
        )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(data_dir("sf0.01"), "documents")
    }
    held_out = (
        jobs.predicted_languages(spark, data_dir("sf0.01")).filter("held_out").collect()
    )
    assert 150 < len(held_out) < 250
    assert fmean(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98
