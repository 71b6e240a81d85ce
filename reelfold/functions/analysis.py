"""Text analysis as column expressions: native Spark tokenization and Arrow UDF stemming."""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
)

from reelfold.functions import stemming
from reelfold.schemas import STRING_ARRAY

# Pickle the stemmers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(stemming)

_TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"
_WORD_PATTERN = r"[\p{L}\p{N}]++"
_TOKEN_CACHE_SIZE = 1 << 18


def tokens(text: Column | str) -> Column:
    """Tokenize into runs of letters, digits and underscores, keeping inner apostrophes and dots."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Extract runs of letters and digits without normalizing them."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def terms(text: Column | str, possessive_first: bool = False) -> Column:
    """Return one search term per token, with null for stop words to preserve positions.

    Stems are cached per task. This avoids shuffling the corpus for a join with a vocabulary
    table, where the most frequent words would be hot keys.
    """

    @arrow_udf(STRING_ARRAY)
    def stem_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_term = lru_cache(_TOKEN_CACHE_SIZE)(stemming.search_term)
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            stems = [
                get_term(token, possessive_first)
                for token in encoded.dictionary.to_pylist()
            ]
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            yield pa.ListArray.from_arrays(
                offsets, pa.array(stems, pa.string()).take(encoded.indices)
            )

    return stem_tokens(tokens(text))


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct non-null terms in `text`."""
    return array_except(terms(text), array(lit(None).cast("string")))
