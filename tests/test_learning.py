"""Test the models for held-out accuracy, label leakage and recovery of planted structure."""

import math
import random
from collections import Counter
from statistics import fmean, mode

import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from reelfold.jobs.insights import models
from reelfold.jobs.insights.collaboration import collaboration_communities
from reelfold.learning.allocation import fit_dominant_topics
from reelfold.schemas import CATALOG_TABLES, ROLES
from tests.compare import read_table_records
from tests.made_up import credits, film, genre, genre_links, person, uid, write_tables

PREDICTORS = [
    models.suggest_genres,
    models.predict_ratings,
    models.predict_credit_roles,
]


def held_out(film_id: str) -> bool:
    return film_id[-1] in "012"


def guesses(predictions_df) -> set:
    return {prediction for _, _, prediction in predictions_df.collect()}


@pytest.fixture(scope="module")
def catalog(data_dir) -> dict[str, list[dict]]:
    return {
        name: read_table_records(data_dir("sf0.01"), name) for name in CATALOG_TABLES
    }


def test_models_handle_empty_and_single_film_training_sets(spark, tmp_path):
    tables = {
        "film_work": [film(1, rating=3.0), film(3, "", rating=math.nan)],
        "genre": [genre(1, "War")],
        "genre_film_work": genre_links((1, 1), (4, 1)),
        "person_film_work": credits((3, 1, None)),
    }
    no_training_dir = write_tables(tmp_path / "none", **tables)
    genres, ratings, roles = (
        guesses(job(spark, no_training_dir)) for job in PREDICTORS
    )
    assert genres == ratings == {None} and roles < set(ROLES)
    assert {
        row.topic for row in models.description_topics(spark, no_training_dir).collect()
    } == {None}

    tables["film_work"].append(film(4, rating=7.0))
    single_training_dir = write_tables(tmp_path / "one", **tables)
    assert [guesses(job(spark, single_training_dir)) for job in PREDICTORS[:2]] == [
        {"War"},
        {7.0},
    ]


def test_rare_term_is_retained_in_large_vocabulary(spark, tmp_path):
    filler_texts = [
        " ".join(f"w{text_no}x{i}" for i in range(700)) for text_no in range(100)
    ]
    war_texts = {16 * i + 3: text for i, text in enumerate(filler_texts * 2)}
    texts = war_texts | {16 * 300 + 3: "zebra", 16 * 400: "zebra"}
    input_dir = write_tables(
        tmp_path,
        film_work=[
            film(number, "", description=text) for number, text in texts.items()
        ],
        genre=[genre(1, "War"), genre(2, "Nature")],
        genre_film_work=genre_links(
            *[(number, 1 if number in war_texts else 2) for number in texts]
        ),
    )
    assert (
        models.suggest_genres(spark, input_dir).sort("id").collect()[-1].genre
        == "Nature"
    )
    topics_df = models.description_topics(spark, input_dir, themes=3, passes=2)
    *_, rare_term_row, same_text_row = topics_df.sort("id").collect()
    assert (
        rare_term_row.topic is not None and rare_term_row.topic == same_text_row.topic
    )


def test_rare_film_type_is_retained_at_high_cardinality(spark, tmp_path):
    common_films = [
        film(16 * i + 3, type=f"t{i % 1100}", rating=5.0) for i in range(3300)
    ]
    rare_films = [
        film(number, type="rare", rating=rating)
        for number, rating in ((4, 9.0), (5, 9.0), (6, None))
    ]
    predictions_df = models.predict_ratings(
        spark, write_tables(tmp_path, film_work=common_films + rare_films)
    )
    assert predictions_df.filter("split = 'unlabelled'").first().predicted > 6


def test_films_with_same_vocabulary_share_topic(spark, tmp_path):
    rng = random.Random(1)
    # Twelve synthetic vocabularies, half of them Cyrillic.
    stems = [
        *[f"{letter}ol" for letter in "bcdfgh"],
        *[f"{letter}ор" for letter in "бвгджз"],
    ]
    texts = [
        " ".join(f"{stems[i % 12]}{rng.randrange(8)}" for _ in range(20))
        for i in range(360)
    ]
    films = [
        film(i, description=text) for i, text in enumerate([*texts, None, "the и"])
    ]
    input_dir = write_tables(tmp_path, film_work=films)
    *topic_rows, null_text_row, stop_words_row = (
        models.description_topics(spark, input_dir).sort("id").collect()
    )
    assert null_text_row.topic is None and stop_words_row.topic is None
    modal_topics = [
        mode(row.topic for row in topic_rows[offset::12]) for offset in range(12)
    ]
    assert len(set(modal_topics)) >= 9
    assert (
        fmean(row.topic == modal_topics[i % 12] for i, row in enumerate(topic_rows))
        > 0.9
    )
    assert fmean(stems[i % 12] in row.words for i, row in enumerate(topic_rows)) > 0.8


def test_batched_topic_inference_matches_spark_lda(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(1)
    lengths = [0, 1, 900, *[rng.randrange(1, 30) for _ in range(300)]]
    bags_of_words = [
        {term_id: rng.uniform(0.05, 3) for term_id in rng.sample(range(1000), n)}
        for n in lengths
    ]
    rows = [
        (i % 290 or None, Vectors.sparse(1000, bag))
        for i, bag in enumerate(bags_of_words)
    ]
    features_df = spark.createDataFrame(rows, ["id", "features"])
    reference_lda = LDA(
        k=7,
        maxIter=3,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.01,
        optimizeDocConcentration=False,
        seed=1,
    )
    _, *expected_rows = reference_lda.fit(features_df).transform(features_df).collect()
    result_df = fit_dominant_topics(features_df, columns=1000, topics=7, passes=3)
    empty_doc_row, *topic_rows = result_df.sort("weight").collect()
    assert tuple(empty_doc_row) == (None, None, None)
    assert Counter((row.id, row.topic) for row in topic_rows) == Counter(
        (row.id, row.topicDistribution.argmax()) for row in expected_rows
    )
    expected_weights = sorted(row.topicDistribution.max() for row in expected_rows)
    assert [row.weight for row in topic_rows] == pytest.approx(
        expected_weights, abs=1e-8
    )


def test_topic_inference_uses_arrow_batches(spark, rough_dir, written_plans):
    models.description_topics(spark, rough_dir, themes=3, passes=1)
    assert "MapInArrow" in "".join(written_plans)


def test_detects_communities_despite_hub_person_in_every_film(spark, tmp_path):
    rng = random.Random(1)
    hub_no = 100
    isolated_no = 101
    cast = [
        (number, member, "actor")
        for number in range(120)
        for guest in [rng.randrange(60)]
        for member in [*rng.sample(range(number % 4, 60, 4), 5), hub_no, guest]
    ]
    input_dir = write_tables(
        tmp_path,
        film_work=[film(number) for number in range(120)],
        person=[person(number) for number in (*range(60), hub_no, isolated_no)],
        person_film_work=credits(*cast, (999, 0, "actor"), (0, 999, None)),
    )
    *member_rows, hub_row, isolated_row = (
        collaboration_communities(spark, input_dir).sort("id").collect()
    )
    assert [row.community for row in member_rows] == [
        uid(number % 4) for number in range(60)
    ]
    assert Counter(row.people for row in member_rows) == {15: 45, 16: 15}
    assert hub_row.films == 120 and hub_row.films_inside == 30
    assert tuple(isolated_row) == (uid(isolated_no), uid(isolated_no), 1, 0, 0)
