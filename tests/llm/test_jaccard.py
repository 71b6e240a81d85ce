import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelfold.llm.jaccard import near_duplicate_classes
from reelfold.llm.prefix_index import choose_prefixes
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lowercase_words,
    generate_text,
)


def brute_force_components(
    rows: list[tuple], width: int, threshold: float, count_links: bool
) -> list[dict]:
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width, 0) + 1)
            if tokens
        }
        for tokens in (lowercase_words(text) for _, text in rows)
    ]
    labels, link_counts, exact_threshold = (
        list(range(len(rows))),
        Counter(),
        Fraction(str(threshold)),
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= exact_threshold * (len(a) + len(b) - overlap):
            link_counts.update((i, j))
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id_by_label.get(label),
        }
        | ({"n_links": link_counts[index]} if count_links else {})
        for index, ((doc_id, _), shingles, label) in enumerate(
            zip(rows, shingle_sets, labels)
        )
    ]


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    "width, threshold, block_shingles", [(4, 0.85, 400), (2, 0.5, 1 << 17)]
)
def test_components_match_brute_force(
    spark, width, threshold, block_shingles, count_links
):
    rng = random.Random(width)
    original = generate_text(rng, 90)
    footer = generate_text(rng, 30)
    long_text = generate_text(rng, 70_000)
    edit_chain = [generate_text(rng, 60)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    borderline_words = [f"w{i}" for i in range(23)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original.upper()] * 40,
        *[replace_random_words(rng, original, rng.randrange(5)) for _ in range(120)],
        *[f"{generate_text(rng, rng.randrange(9))} {footer}" for _ in range(50)],
        *[" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(100)],
        *edit_chain,
        *[long_text, replace_random_words(rng, long_text, 50), "ÉTÉ x", "été x"],
        *[
            " ".join(borderline_words),
            " ".join(borderline_words[:20]),
            " ".join(borderline_words[4:]),
        ],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[30], rows[0], (None, original), (None, "quite alone"), (None, None)]
    options = {"block_shingles": block_shingles, "count_links": count_links}
    actual_df = near_duplicate_classes(
        documents(spark, rows), width, threshold, **options
    )
    assert ("n_links" in actual_df.columns) == count_links
    assert_same_rows(
        actual_df, brute_force_components(rows, width, threshold, count_links)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_components(spark, count_links):
    assert (
        near_duplicate_classes(documents(spark, []), count_links=count_links).collect()
        == []
    )


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    counts = np.array([*[2] * 20, *[2] * 6, *[10**6] * 14, *[2] * 4, *[10**6] * 16])
    prefixes = choose_prefixes(
        counts, np.array([0, 20, 40, 60]), np.full(3, 17), max_level=8
    )
    assert (prefixes["level"].tolist(), prefixes["prefix"].tolist()) == (
        [8, 3, 1],
        [11, 6, 4],
    )
