"""The stored inverted index, laid out so that a search reads only the terms it queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelfold.operators import terms
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import repartition_if_needed
from reelfold.schemas import BOOLEAN, DOUBLE, LONG, STRING, TEXT_FIELDS, struct
from reelfold.sources.stored import StoredTable

POSTINGS_SCHEMA = struct(
    bucket=LONG,
    term=STRING,
    field=STRING,
    id=STRING,
    tf=LONG,
    field_length=LONG,
    opens_text=BOOLEAN,
)
FIELD_STATS_SCHEMA = struct(
    field=STRING, field_docs=LONG, mean_length=DOUBLE, index_version=LONG
)

# Postings are sorted by this hash bucket of their term. The list of buckets is bounded however
# many terms are queried, so it can be pushed down to the scan as a filter.
_BUCKET_EXPR = "pmod(xxhash64(term), 65536) AS bucket"


class TermStore:
    """Postings for a set of documents, stored under `path`.

    Document frequencies are computed at read time, so updating a document rewrites only its own
    postings.
    """

    def __init__(self, spark: SparkSession, path: str):
        sort_cols = ["bucket", "term", "field", "id"]
        self._postings = StoredTable(
            spark, f"{path}/postings", POSTINGS_SCHEMA, ["id"], order=sort_cols
        )
        self._fields = StoredTable(
            spark, f"{path}/fields", FIELD_STATS_SCHEMA, ["field"]
        )

    @property
    def exists(self) -> bool:
        """Whether a term table has been completely written."""
        return self._fields.version > 0

    @property
    def index_version(self) -> int | None:
        """The index version these terms were built from, if the last write recorded it."""
        return (
            self._fields.read().agg(F.max("index_version")).first()[0]
            if self.exists
            else None
        )

    def replace(self, documents: DataFrame, index_version: int | None = None) -> None:
        """Analyse `documents` and overwrite the table with their postings."""
        postings = materialize(self._analyse(documents))
        self._postings.replace(postings.repartitionByRange(*self._postings.order))
        self._count_fields(index_version)

    def update(
        self,
        documents: DataFrame,
        deleted_ids: DataFrame | None = None,
        index_version: int | None = None,
    ) -> None:
        """Upsert the postings of new or changed `documents`, and remove those of `deleted_ids`."""
        stale_ids = (
            documents.select("id")
            if deleted_ids is None
            else documents.select("id").union(deleted_ids)
        )
        self._postings.merge(self._analyse(documents), deletes=stale_ids)
        self._count_fields(index_version)

    def document_ids(self) -> DataFrame:
        """Return the `id` of every document with at least one term."""
        return self._postings.read().filter("opens_text").select("id").distinct()

    def postings(self, only: DataFrame | None = None) -> DataFrame:
        """Return the stored postings, optionally filtered to the distinct terms in `only`."""
        postings = self._postings.read()
        if only is None:
            return postings
        buckets = [
            bucket for (bucket,) in only.selectExpr(_BUCKET_EXPR).distinct().collect()
        ]
        return skew_join(
            postings.filter(col("bucket").isin(buckets)), only, "term", "left_semi"
        )

    def read(
        self, fields: Sequence[str] = TEXT_FIELDS, only: DataFrame | None = None
    ) -> DataFrame:
        """Return postings with corpus statistics, as `term_frequencies` would compute them."""
        postings = self.postings(only).filter(col("field").isin(*fields))
        return terms.with_corpus_stats(
            postings, self._fields.read().drop("index_version")
        )

    def _analyse(self, documents: DataFrame) -> DataFrame:
        return terms.postings(repartition_if_needed(documents, "id")).selectExpr(
            "*", _BUCKET_EXPR
        )

    def _count_fields(self, index_version: int | None) -> None:
        field_stats = terms.compute_field_stats(self._postings.read())
        self._fields.replace(
            field_stats.withColumn("index_version", lit(index_version).cast("long"))
        )
