"""Check the exact jobs against their reference SQL and test the corpus pipeline end to end."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

import corpus_pipeline
from reelfold.llm import jobs, statements
from reelfold.plans.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, replace_random_words, generate_text, words


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.embedding_near_duplicates, statements.EMBEDDING_NEAR_DUPLICATES),
        (jobs.text_near_duplicates, statements.TEXT_NEAR_DUPLICATES),
        (jobs.byte_balanced_shards, statements.BYTE_BALANCED_SHARDS),
        (jobs.nearest_by_inner_product, statements.NEAREST_BY_INNER_PRODUCT),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_same_rows(
        job(spark, data_dir("sf0.001")), run_sql(statement, data_dir("sf0.001"))
    )


def test_stages_handle_dirty_documents_and_preserve_clean_ones(spark):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_text(rng, 200, ("en", "de", "fr")[doc_id % 3])
        for doc_id in range(45)
    }
    prefix = generate_text(rng, 150)
    passage = " ".join(clean_texts[3].split()[40:100])
    dirty_texts = {
        50: None,
        51: "1234 !!!",
        52: clean_texts[0].upper(),
        53: replace_random_words(rng, clean_texts[0], 2),
        54: f"{prefix} {passage}",
        55: passage,
        None: generate_text(rng, 50),
    }
    rows = [
        (doc_id, text, ("en", "de", "fr")[doc_id % 3], "ab"[doc_id % 2])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[1],
        *[(doc_id, text, None, None) for doc_id, text in dirty_texts.items()],
    ]
    docs_df = input_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs[name] = docs_df.collect()

    identified_ids = Counter(row.doc_id for row in stage_outputs["language_id"])
    assert identified_ids == Counter([*clean_texts, 1, 52, 53, 54, 55, None])
    assert sorted(row.doc_id for row in stage_outputs["near_duplicates"]) == [
        *clean_texts,
        54,
        55,
    ]
    assert {
        row.doc_id: row.text for row in stage_outputs["substring_dedup"]
    } == clean_texts | {54: f"{prefix} "}
    words_per_source = Counter(
        row.source for row in stage_outputs["source_mixing"] for _ in words(row.text)
    )
    assert words_per_source == {"a": 2900, "b": 5800, None: 450}
    for row in stage_outputs["source_mixing"]:
        assert (row.n_chars, row.epoch) == (len(row.text), "extra")
    assert len(stage_outputs["byte_bpe"]) == len(stage_outputs["source_mixing"])
    assert all(row.round_trip and row.n_tokens > 0 for row in stage_outputs["byte_bpe"])


@pytest.mark.parametrize(
    "known", [["en"], ["en", "de", "fr", "xx"]], ids=["one", "four"]
)
def test_language_filter_drops_unseen_languages_and_gibberish(spark, known):
    rng = random.Random(2)
    clean_docs = [
        (generate_text(rng, 200, lang), lang) for lang in known for _ in range(30)
    ]
    clean_docs += [
        (generate_text(rng, size, lang).upper(), None)
        for lang in known[:2]
        for size in (12, 900)
    ]
    outlier_texts = [
        generate_text(rng, 200, lang)
        for lang in ("de", "es", "xx") * 5
        if lang not in known
    ]
    # Synthetic gibberish: random letters and spaces.
    outlier_texts += [
        "".join(rng.choices(ascii_lowercase + "    ", k=600)) for _ in range(5)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*clean_docs, *((text, None) for text in outlier_texts)]
        )
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, rows), "unused"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_docs))
    )


def test_language_filter_uses_one_python_worker_per_task(spark, plan_of):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 50, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 15)
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, rows), "unused"
    )
    assert plan_of(filtered_df).count("ArrowEvalPython") == 1


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
