import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfold.llm.repeated_spans import remove_repeated_spans
from reelfold.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    words,
)

TEXT_STRATEGY = st.text("abc", max_size=14)


@given(
    st.lists(st.tuples(st.integers(0, 5), TEXT_STRATEGY), max_size=6),
    TEXT_STRATEGY,
    st.integers(0, 6),
)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_count_only_earlier_documents(passages, text, doc_id):
    automaton = SuffixAutomaton.of(
        (passage_doc_id, " ".join(letters).encode())
        for passage_doc_id, letters in passages
    )
    earlier_text = "|".join(
        letters for passage_doc_id, letters in passages if passage_doc_id < doc_id
    )
    expected = [
        max(
            length
            for length in range(stop + 1)
            if text[stop - length : stop] in earlier_text
        )
        for stop in range(1, len(text) + 1)
    ]
    assert (
        automaton.matching_statistics([letter.encode() for letter in text], doc_id)
        == expected
    )


@pytest.mark.parametrize("width, broadcast_words", [(13, 10**6), (13, 0), (3, 0)])
def test_removes_ngrams_that_occur_in_a_lower_doc_id(spark, width, broadcast_words):
    rng = random.Random(width)
    passage = generate_text(rng, 55)
    long_text = generate_text(rng, 70_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            f" {generate_text(rng, n)}\n{replace_random_words(rng, passage, n % 3)}\t{passage}"
            for n in range(40)
        ],
        *[" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)],
        *[long_text, replace_random_words(rng, long_text, 500), passage.upper()],
        *[" ".join(passage.split()[:count]) for count in (width - 1, width)],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[20], (None, passage), (600, passage), (600, f"other {passage[:200]}")]

    def extract_ngrams(tokens: list[str]) -> list[tuple]:
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    rows_by_id_desc = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_id_by_ngram = {
        ngram: doc_id
        for doc_id, text in rows_by_id_desc
        for ngram in extract_ngrams(words(text))
    }
    docs_df = documents(spark, rows).selectExpr("*", "text AS original")
    result = remove_repeated_spans(docs_df, width, 50, broadcast_words).collect()
    assert len(result) == len(rows)
    for row in result:
        tokens = words(row.original)
        candidates = [] if row.doc_id is None else enumerate(extract_ngrams(tokens))
        duplicate_starts = [
            i for i, ngram in candidates if min_id_by_ngram[ngram] < row.doc_id
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + width)
        }
        assert words(row.text) == [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        assert (row.n_words, row.n_removed, row.row) == (
            len(tokens),
            len(removed_positions),
            "extra",
        )
        assert {
            i for start, stop in row.spans for i in range(start, stop)
        } == removed_positions
        assert removed_positions or row.text == row.original


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "Title\n\na  b\nc\n\tnext  line\n")])
    _, deduplicated_row = remove_repeated_spans(docs_df, 3).sort("doc_id").collect()
    assert deduplicated_row.text == "Title\n\nnext  line\n"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
