import random
import zlib
from collections import Counter
from math import log10
from string import printable

import numpy as np
import pytest

from reelfold.llm import bit_mixer, jobs
from reelfold.llm.context_mixing import fit_context_mixing
from reelfold.llm.unigram import unigram_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lowercase_words, generate_text

RNG = random.Random(1)
TRAINING_ROWS = [
    (None, text)
    for text in (*EDGE_CASE_TEXTS * 2, *(generate_text(RNG, 300) for _ in range(40)))
]


def extract_events(text: str | None) -> np.ndarray:
    normalized = "".join(f"{word} " for word in lowercase_words(text)).encode()
    padded = b"\xff" * bit_mixer.ORDER + normalized + b"\xff"
    ngrams = [padded[i : i + bit_mixer.ORDER + 1] for i in range(len(normalized) + 1)]
    return np.array([int.from_bytes(ngram, "big") for ngram in ngrams])


def build_bit_contexts(events: np.ndarray) -> list[tuple]:
    """Return ((preceding bytes, preceding bits), bit) for each predictor, bit position and event."""
    ngrams = [int(event).to_bytes(bit_mixer.ORDER + 1, "big") for event in events]
    return [
        (
            (ngram[-1 - order : -1], f"{ngram[-1]:08b}"[:bit_pos]),
            f"{ngram[-1]:08b}"[bit_pos],
        )
        for order in range(bit_mixer.ORDER + 1)
        for bit_pos in range(8)
        for ngram in ngrams
    ]


def compute_reference_counts(
    training_texts: list[str | None], events: np.ndarray
) -> np.ndarray:
    bit_counts = Counter()
    for text in training_texts:
        bit_counts.update(build_bit_contexts(extract_events(text)))
    counts = [
        (bit_counts[context, "0"], bit_counts[context, "1"])
        for context, _ in build_bit_contexts(events)
    ]
    return np.array(counts).reshape(bit_mixer.ORDER + 1, -1, 2)


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(documents(spark, TRAINING_ROWS), stream_events=1500)


@pytest.fixture(scope="module")
def table(model):
    return bit_mixer.NgramCounts(
        *(column.to_numpy() for column in model.grams.toArrow())
    )


def test_ngram_table_matches_reference_bit_counts(table):
    texts = [text for _, text in TRAINING_ROWS]
    events = np.concatenate([extract_events(text) for text in texts])
    query_events = np.union1d(
        events, extract_events(generate_text(random.Random(4), 50, "de"))
    )
    assert (
        table.of_bits(query_events) == compute_reference_counts(texts, query_events)
    ).all()
    assert table.sums[-1] == (bit_mixer.ORDER + 1) * len(events)


def test_high_cardinality_contexts_do_not_collide(spark):
    # Random noise, so nearly every high-order context is unique.
    rng = random.Random(5)
    seen, unseen = ("".join(rng.choices(printable, k=size)) for size in (30_000, 1000))
    text = seen[:1000] + unseen
    model = fit_context_mixing(documents(spark, [(1, seen)]))
    contexts = build_bit_contexts(extract_events(text))[: 8 * len(extract_events(text))]
    partial_bytes, bits = np.array(
        [(int(f"1{prefix}", 2), int(bit)) for (_, prefix), bit in contexts]
    ).T
    reference = bit_mixer.BitPrediction(
        compute_reference_counts([seen], extract_events(text)),
        partial_bytes,
        model.parameters,
    )
    actual = model.score(documents(spark, [(1, text)])).first()
    assert actual.score == pytest.approx(
        -reference.cost(bits).sum() * log10(2), rel=1e-7
    )


@pytest.mark.parametrize("common_events", [0, 500], ids=["all joined", "mostly joined"])
def test_scores_are_invariant_to_broadcast_size(
    spark, model, as_if_large, common_events
):
    train_df = documents(spark, TRAINING_ROWS)
    small_broadcast_model = fit_context_mixing(
        train_df, common_events=common_events, stream_events=1500
    )
    assert (
        common_events / 10
        <= len(small_broadcast_model.common.value[0])
        <= common_events
    )
    docs_df = documents(
        spark,
        [*TRAINING_ROWS[:25], *[(7, generate_text(random.Random(6), 50, "de"))] * 2],
    )
    actual, expected = (
        scorer.score(docs_df).sort("text").collect()
        for scorer in (small_broadcast_model, model)
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-10
    )


@pytest.mark.parametrize("context", [b" thin", b"\xff" * 5, b"qzqzq"])
def test_next_byte_probabilities_sum_to_one(model, table, context):
    events = int.from_bytes(context, "big") << 8 | np.arange(256)
    code_lengths = bit_mixer.event_code_lengths(events, table, model.parameters)
    assert np.exp2(-code_lengths).sum() == pytest.approx(1, abs=1e-4)


def test_online_learning_reduces_code_length_of_unseen_text(model, table):
    events = extract_events(generate_text(random.Random(2), 2000))
    initial_bpb, trained_bpb = (
        bit_mixer.event_code_lengths(events, table, parameters).mean()
        for parameters in (bit_mixer.initial_parameters(), model.parameters)
    )
    assert trained_bpb < initial_bpb and trained_bpb < 2


def test_score_sums_byte_log_probabilities_and_favors_in_domain_text(
    spark, model, table
):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 30_000),
        generate_text(rng, 50, "de"),
        *EDGE_CASE_TEXTS * 2,
    ]
    scored_rows = (
        model.score(documents(spark, list(enumerate(texts)))).sort("doc_id").collect()
    )
    for text, row in zip(texts, scored_rows, strict=True):
        code_lengths = bit_mixer.event_code_lengths(
            extract_events(text), table, model.parameters
        )
        assert (row.score, row.n_bytes) == pytest.approx(
            (-code_lengths.sum() * log10(2), len(code_lengths))
        )
    assert 2 * scored_rows[0].bits_per_byte < scored_rows[1].bits_per_byte


def test_model_is_invariant_to_partitioning(spark, model):
    refitted = fit_context_mixing(
        documents(spark, TRAINING_ROWS[::-1], 1), stream_events=1500
    )
    assert (refitted.parameters == model.parameters).all()


def test_empty_training_set_yields_uniform_model_and_no_known_tokens(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a b")])
    model = fit_context_mixing(empty_df)
    row = unigram_scores(model.score(docs_df), empty_df).first()
    assert (row.bits_per_byte, row.n_tokens, row.n_known) == pytest.approx((8, 3, 0))
    assert unigram_scores(model.score(empty_df), docs_df).collect() == []


@pytest.mark.parametrize(
    "common_words", [200, 1 << 22], ids=["mostly joined", "all broadcast"]
)
def test_unigram_scores_match_reference_counts(spark, common_words):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*lowercase_words(text), None]
    )
    rows = [
        *TRAINING_ROWS[:25],
        (7, generate_text(RNG, 500).upper()),
        (7, generate_text(RNG, 20, "de")),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "text AS original")
    scored_rows = unigram_scores(
        docs_df, documents(spark, TRAINING_ROWS), common_words=common_words
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        token_counts = [
            counts[token] for token in [*lowercase_words(row.original), None]
        ]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        assert row.base_score == pytest.approx(
            sum(log10((c + 0.1) / smoothed_total) for c in token_counts), 1e-9
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()


def test_job_trains_on_90_percent_and_compresses_held_out_documents(spark, data_dir):
    scored_rows = jobs.language_model_scores(spark, data_dir("sf0.001")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0)
        for row in scored_rows
    )
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    assert np.median([row.bits_per_byte for row in scored_rows if row.held_out]) < 2.5
