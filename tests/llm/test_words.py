import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfold.llm import arrays
from reelfold.llm.words import WordBatch, bounded_batches
from tests.llm.corpus import EDGE_CASE_TEXTS, words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab\x00é \n", max_size=90)
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert batch.counts.tolist() == [len(words(text)) for text in texts]
    hashes = batch.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_differing_in_last_byte_have_distinct_hashes():
    texts = ["x" * length + suffix for length in (7, 8, 63, 64, 500) for suffix in "ab"]
    assert len(set(WordBatch(pa.array(texts)).hashes())) == len(texts)


def test_bounded_batches_split_on_row_boundaries_and_preserve_all_rows():
    texts = ["a" * 60, None, "b" * 60, "c" * 500, "d", "e", "f", "g"]
    batches = bounded_batches(
        [pa.record_batch({"text": texts})], max_bytes=100, max_rows=3
    )
    actual = [batch["text"].to_pylist() for batch in batches]
    assert actual == [texts[:3], texts[3:4], texts[4:6], texts[6:]]


def test_partial_value_counts_preserve_totals_when_buffer_fills(monkeypatch):
    monkeypatch.setattr(arrays, "_TALLIED_KEYS", 12)
    values = np.random.default_rng(1).integers(30, size=(20, 8))
    partial_counts = pa.Table.from_batches(arrays.partial_value_counts(values))
    assert (
        np.bincount(partial_counts["key"], partial_counts["count"])
        == np.bincount(values.ravel())
    ).all()
