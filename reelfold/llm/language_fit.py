"""An absolute goodness-of-fit test of whether a text is in a given language.

A classifier only returns the closest language it knows, however poor the match. This module tests
a text against a single language by comparing its coverage, the fraction of its byte 4-grams in that
language's vocabulary, with a baseline measured on held-out texts of the language.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    percentile,
    shiftright,
    zeroifnull,
)

from reelfold.llm.arrays import (
    search_sorted_keys,
    offsets_to_segment_ids,
    partial_value_counts,
)
from reelfold.llm.language import LanguageIdentifier, has_letter
from reelfold.llm.layout import checkpoint_and_release_shuffles
from reelfold.llm.words import bounded_batches, map_texts, texts_to_bytes

_NGRAM_LENGTH = 4
_ALLOWED_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-gram vocabulary (`familiar`) and baseline coverage (`usual`) of each language."""

    languages: list[str]
    familiar: Broadcast
    usual: list[float]

    def fits(
        self, text: Column, lang: Column, min_coverage_ratio: float = 0.5
    ) -> Column:
        """Return whether the full `text` reaches `min_coverage_ratio` of the baseline for `lang`.

        Coverage has a tolerance of two standard errors, so a few unusual words do not cause a
        rejection. Always false for a language that is not in `languages`.
        """
        lang_index = _language_index(lang, self.languages)
        coverage = _ngram_coverage(
            self.familiar, text, lang_index, _ALLOWED_STANDARD_ERRORS
        )
        baseline = get(lit(self.usual).cast("array<double>"), lang_index)
        return coalesce(coverage >= min_coverage_ratio * baseline, lit(False))

    def fits_prediction(
        self,
        text: Column,
        identifier: LanguageIdentifier,
        min_score: float,
        min_coverage_ratio: float = 0.5,
    ) -> Column:
        """Return whether `text` `fits` its predicted language and scores at least `min_score`.

        Both steps run in one Python worker. Calling `fits` on the output of `identify` would need
        two per task, and an executor retains all its workers, and their memory, for later stages.
        """

        def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
            languages = pa.array(self.languages, pa.string())
            # The trailing infinite threshold rejects languages without a profile (index -1).
            thresholds = np.append(min_coverage_ratio * np.array(self.usual), np.inf)
            for batch in batches:
                langs, scores = pa.concat_arrays(
                    list(identifier.guesses([batch]))
                ).flatten()
                lang_indices = pc.index_in(langs, languages).fill_null(-1).to_numpy()
                indexed_batch = pa.record_batch(
                    {"text": batch["text"], "number": lang_indices}
                )
                coverages = _compute_batch_coverage(
                    self.familiar.value, [indexed_batch], _ALLOWED_STANDARD_ERRORS
                )
                meets_coverage = (
                    np.concatenate(list(coverages)) >= thresholds[lang_indices]
                )
                yield pa.array(meets_coverage & (scores.to_numpy() >= min_score))

        is_match = map_texts(check_batches, "boolean", text=text.cast("string"))
        return is_match & has_letter(text).eqNullSafe(True)


def fit_language_profiles(
    train_df: DataFrame,
    held_out_df: DataFrame,
    languages: Sequence[str],
    min_frequency: float = 1e-5,
) -> LanguageProfiles:
    """Fit `languages` on all of `train_df (text, lang)`, and calibrate on all of `held_out_df`.

    An n-gram enters a language's vocabulary if its relative frequency is at least `min_frequency`,
    which filters out noise. The baseline is the lower quartile of held-out coverage, which is
    robust to some junk and to duplicates of training texts. A language without held-out texts
    accepts every text.
    """
    languages = list(languages)
    lang_index = _language_index(col("lang"), languages)
    is_valid = (lang_index >= 0) & has_letter(col("text"))
    counts = checkpoint_and_release_shuffles(
        train_df.filter(is_valid)
        .select(col("text").cast("string"), lang_index.alias("number"))
        .mapInArrow(
            lambda batches: partial_value_counts(
                keys for keys, _, _ in _extract_ngrams(batches)
            ),
            "key long, count long",
        )
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .withColumn("number", shiftright("key", 8 * _NGRAM_LENGTH))
    )
    totals = counts.groupBy("number").agg(F.sum("count").alias("total"))
    keys = (
        counts.join(broadcast(totals), "number")
        .filter(col("count") >= min_frequency * col("total"))
        .select("key")
        .toArrow()
    )
    vocabulary = train_df.sparkSession.sparkContext.broadcast(
        np.sort(keys["key"].to_numpy())
    )
    # Round so that the exact percentile has at most 101 distinct values to count.
    coverage = F.round(
        _ngram_coverage(vocabulary, col("text"), lang_index, standard_errors=0), 2
    )
    baselines = dict(
        held_out_df.filter(is_valid)
        .select(lang_index.alias("number"), coverage.alias("share"))
        .groupBy("number")
        .agg(percentile("share", 0.25))
        .collect()
    )
    return LanguageProfiles(
        languages, vocabulary, [baselines.get(i, 0.0) for i in range(len(languages))]
    )


def _language_index(lang: Column, languages: list[str]) -> Column:
    """Return the zero-based index of `lang` in `languages`, or -1 if it is absent."""
    position = array_position(lit(languages).cast("array<string>"), lang.cast("string"))
    return zeroifnull(position).cast("int") - 1


def _lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase the texts. Doing this in the worker avoids sending each text to it twice."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        [text.decode(errors="replace").lower() for text in encoded], pa.large_string()
    )


def _ngram_coverage(
    vocabulary: Broadcast, text: Column, lang_index: Column, standard_errors: int
) -> Column:
    def compute_coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        return map(
            pa.array,
            _compute_batch_coverage(vocabulary.value, batches, standard_errors),
        )

    return map_texts(
        compute_coverage, "double", text=text.cast("string"), number=lang_index
    )


def _compute_batch_coverage(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch], standard_errors: int
) -> Iterator[np.ndarray]:
    """Yield each text's n-gram coverage in its language, plus `standard_errors` standard errors."""
    for keys, rows, num_rows in _extract_ngrams(batches):
        ngram_counts = np.maximum(np.bincount(rows, minlength=num_rows), 1)
        in_vocab_counts = np.bincount(
            rows[search_sorted_keys(vocabulary, keys)[1]], minlength=num_rows
        )
        # N-grams overlap, so only one in every `_NGRAM_LENGTH` counts as an independent trial.
        yield in_vocab_counts / ngram_counts + standard_errors * np.sqrt(
            0.25 * _NGRAM_LENGTH / ngram_counts
        )


def _extract_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (n-gram keys prefixed with the language index, row indices, row count) per batch."""
    for batch in bounded_batches(batches, max_bytes=1 << 19):
        data, offsets = texts_to_bytes(
            _lowercase(batch["text"]), before=b" " * _NGRAM_LENGTH, after=b" "
        )
        is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
        normalized = np.where(is_letter, data, np.uint8(0x20))
        positions = np.flatnonzero(is_letter[1:] | is_letter[:-1]) + 1
        rows = offsets_to_segment_ids(np.searchsorted(positions, offsets))
        keys = batch["number"].to_numpy().astype(np.int64)[rows]
        for lag in range(_NGRAM_LENGTH):
            keys <<= 8
            keys |= normalized[positions - lag]
        yield keys, rows, len(batch)
