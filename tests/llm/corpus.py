"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_dataframe

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """row key size node shard slot block spans score cut guess doc epoch part count
    host path shape label partial vector digest n_tokens""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 345 !!!",
    "no\u00a0break\u2003and\x1c\x85other\x00gaps stay inside",
    "  Ёж  ÉTÉ\tété 🎬 e\u0301\r\n",
    "x" * 5000,
    "again " * 400,
]

SYLLABLES = {
    "en": "th ing er the wh ea ly sh tion".split(),
    "de": "sch ung er ein keit ü ch ß ge".split(),
    "fr": "eau é oi que eux ou tion ç le".split(),
    "es": "ción ñ que ado os ll ez ue la".split(),
    "xx": "жи ра ко ту ёл".split(),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate `num_words` random words from the syllables of `lang`."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with up to `num_edits` randomly chosen words replaced."""
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a partitioned corpus from `(doc_id, text, lang, source)` rows, trailing fields optional."""
    return with_conflicting_columns(
        make_dataframe(spark, CORPUS_SCHEMA, rows).repartition(num_partitions)
    )
