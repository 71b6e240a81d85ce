"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. A
classifier trained on just two related languages can focus on the few features that distinguish
them, whereas a single global classifier would be dominated by the differences between families.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    struct,
    when,
    xxhash64,
)

from reelfold.llm.arrays import flatten_lists, to_list_array, offsets_to_segment_ids
from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap
from reelfold.llm.words import bounded_batches, map_texts, texts_to_bytes
from reelfold.plans.ordering import top_k

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# Sigmoid slope that gives 98% confidence to a text lying on the SVM margin.
_CONFIDENCE_SLOPE = 4.0
# Lowercase ASCII letters and map all other ASCII characters to a space.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(b).lower() if chr(b).isalpha() else " ") for b in range(128)]
    + list(range(128, 256)),
    np.uint32,
)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.cast("string").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages grouped by family, and one row of `weights` per binary classifier.

    Classifiers for pairs of families come first, followed by those for pairs within each family.
    """

    families: list[list[str]]
    weights: Broadcast

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its confidence `score` (0 to 1), based only on the full `text`.

        Existing columns with these names are replaced. Null texts and texts without letters get
        `und` and 0, as do all texts if the model has no languages. Ties are broken alphabetically.
        Duplicate rows get identical predictions, and empty input produces empty output.
        """
        text = col("row.text").cast("string")
        prediction = map_texts(self.guesses, "lang string, score double", text=text)
        is_text = has_letter(col("row.text"))
        return unwrap(
            docs.select(struct("*").alias("row")).withColumn("guess", prediction),
            lang_pred=when(is_text, col("guess.lang")).otherwise(UNDETERMINED),
            score=when(is_text, col("guess.score")).otherwise(0.0),
        )

    def guesses(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        """Yield the predicted `lang` and `score` of each `text` in batches. Runs inside a task."""
        return map(self._guess, _extract_features(batches))

    def _guess(self, features: np.ndarray) -> pa.StructArray:
        langs = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if self.families:
            classifier_counts = [
                comb(len(classes), 2) for classes in (self.families, *self.families)
            ]
            margins = features.astype(float) @ self.weights.value.T
            between_families, *within_families = np.split(
                margins, np.cumsum(classifier_counts)[:-1], axis=1
            )
            family_preds, scores = _one_vs_one_vote(
                between_families, len(self.families)
            )
            for family_index, (members, family_margins) in enumerate(
                zip(self.families, within_families)
            ):
                in_family = family_preds == family_index
                lang_preds, confidence = _one_vs_one_vote(
                    family_margins[in_family], len(members)
                )
                langs[in_family] = np.array(members, object)[lang_preds]
                scores[in_family] *= confidence
        columns = [pa.array(langs, pa.string()), scores.round(9)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def fit_language_identifier(
    train_df: DataFrame,
    examples_per_language: int = 1000,
    max_languages: int = 128,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Fit a language identifier on `train_df (text, lang)`, using one task per binary classifier.

    Up to `examples_per_language` distinct, untruncated texts are sampled by hash, so duplicates
    count once and the result is independent of partitioning. Rows without a label or any letters
    are skipped. More than `max_languages` labels raise an error. This limit bounds the size of the
    broadcast model, which takes at most 16 KB per language pair.
    """
    spark = train_df.sparkSession
    valid_df = (
        train_df.select(col("text").cast("string"), col("lang").cast("string"))
        .filter(col("lang").isNotNull() & has_letter(col("text")))
        .withColumn("draw", xxhash64("text"))
    )
    sampled_hashes, languages = _sample_examples(
        valid_df, examples_per_language, max_languages
    )
    language_groups = _group_by_family(languages, families)

    classifier_classes = spark.createDataFrame(
        list(_iter_classifier_classes(language_groups, examples_per_language)),
        "machine int, lang string, sign int, most int",
    )
    features = map_texts(
        lambda batches: map(_features_to_list_array, _extract_features(batches)),
        "array<float>",
        text=col("text"),
    )
    classifiers = (
        valid_df.join(broadcast(sampled_hashes), ["lang", "draw"])
        .dropDuplicates(["lang", "draw"])
        .select("lang", "rank", features.alias("features"))
        .join(broadcast(classifier_classes), "lang")
        .filter("rank <= most")
        .groupBy("machine")
        .applyInArrow(_train_classifier, "machine int, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    weights = flatten_lists(classifiers["weights"])[0].reshape(-1, _NUM_FEATURES)
    return LanguageIdentifier(language_groups, spark.sparkContext.broadcast(weights))


def _sample_examples(
    df: DataFrame, sample_size: int, max_languages: int
) -> tuple[DataFrame, list]:
    """Return each language's `sample_size` lowest distinct hashes, ranked, and the languages."""
    hashes = checkpoint_and_release_shuffles(df.select("lang", "draw").distinct())
    counts = dict(hashes.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages."
        )
    # Hashes are uniform, so this cutoff retains the sample with a margin of eight standard
    # deviations. Prefiltering sends only these few rows to the task that ranks each language.
    oversample_size = sample_size + 8 * sqrt(sample_size) + 32
    count_map = create_map(*[lit(value) for pair in counts.items() for value in pair])
    lang_count = count_map.cast("map<string, bigint>")[col("lang")]
    candidates = hashes.filter(
        col("draw") / 2.0**64 + 0.5 <= oversample_size / lang_count
    )
    return checkpoint_and_release_shuffles(
        top_k(candidates, ["lang"], ["draw"], sample_size)
    ), sorted(counts)


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_lang = {
        lang: tuple(members) for members in families.values() for lang in members
    }
    grouped = defaultdict(list)
    for lang in languages:
        grouped[family_by_lang.get(lang, (lang,))].append(lang)
    return list(grouped.values())


def _iter_classifier_classes(
    families: list[list[str]], examples: int
) -> Iterator[tuple[int, str, int, int]]:
    """Yield (classifier id, language, class sign, max examples) for each classifier's languages."""
    class_groups = [families, *([[lang] for lang in members] for members in families)]
    class_pairs = (
        pair for classes in class_groups for pair in combinations(classes, 2)
    )
    for classifier_id, pair in enumerate(class_pairs):
        for sign, class_langs in zip((1, -1), pair):
            yield from (
                (classifier_id, lang, sign, -(-examples // len(class_langs)))
                for lang in class_langs
            )


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one unit vector per text: the square roots of its hashed byte n-gram frequencies."""
    for batch in bounded_batches(batches, max_bytes=1 << 18, max_rows=512):
        data, offsets = texts_to_bytes(
            batch["text"], before=b" " * _MAX_NGRAM_LENGTH, after=b" "
        )
        normalized = _CASE_FOLD_TABLE[data]
        row_offsets = offsets_to_segment_ids(offsets) << _FEATURE_BITS
        # Skip runs of spaces, which carry no information about the language.
        positions = (
            np.flatnonzero((normalized[1:] != 0x20) | (normalized[:-1] != 0x20)) + 1
        )
        ngrams = normalized[positions]
        row_offsets = row_offsets[positions]
        counts = np.zeros(len(batch) * _NUM_FEATURES, np.float32)
        for lag in range(1, _MAX_NGRAM_LENGTH):
            ngrams = ngrams << 8 | normalized[positions - lag]
            flat_indices = row_offsets + (
                ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        counts = counts.reshape(-1, _NUM_FEATURES)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _features_to_list_array(features: np.ndarray) -> pa.ListArray:
    return to_list_array(features.ravel(), np.arange(len(features) + 1) * _NUM_FEATURES)


def _train_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    features = flatten_lists(examples["features"])[0].reshape(-1, _NUM_FEATURES)
    weights = fit_linear_svm(features, examples["sign"].to_numpy())
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": _features_to_list_array(weights[None]),
        }
    )


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, max_epochs: int = 40
) -> np.ndarray:
    """Fit a class-balanced hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008)."""
    upper_bounds = penalty * len(labels) / (len(labels) + labels * labels.sum())
    squared_norms = np.maximum(np.einsum("ij,ij->i", features, features), 1e-12)
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        prev_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            residual = 1 - labels[row] * (features[row] @ weights)
            dual = min(
                max(duals[row] + residual / squared_norms[row], 0), upper_bounds[row]
            )
            if dual != duals[row]:
                weights += np.float32((dual - duals[row]) * labels[row]) * features[row]
                duals[row] = dual
        if np.abs(duals - prev_duals).max() < 0.01:
            break
    return weights


def _one_vs_one_vote(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class with the most votes, and that class's lowest pairwise probability."""
    votes = np.zeros((len(margins), num_classes))
    min_probs = np.ones((len(margins), num_classes))
    probs = 1 / (1 + np.exp(-_CONFIDENCE_SLOPE * margins))
    for (first, second), prob in zip(combinations(range(num_classes), 2), probs.T):
        votes[:, first] += prob >= 0.5
        votes[:, second] += prob < 0.5
        min_probs[:, first] = np.minimum(min_probs[:, first], prob)
        min_probs[:, second] = np.minimum(min_probs[:, second], 1 - prob)
    predictions = (votes + min_probs / 2).argmax(axis=1)
    return predictions, min_probs[np.arange(len(margins)), predictions]
