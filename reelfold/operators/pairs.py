"""Set similarity joins with prefix filtering, for frequent collaborators and similar casts.

If two sets must share several elements, their rarest shared element cannot be among the last few
of either set in frequency order (Chaudhuri et al., 2006; Xiao et al., "PPJoin", 2008). Candidate
pairs are therefore generated only from each set's prefix: a film pairs only those people who also
have a film with a larger crew, and a very frequently credited person pairs only films with very
small casts. Both results are exact.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from reelfold.operators.relations import keyed
from reelfold.plans.joins import flag_matches, skew_join
from reelfold.plans.ordering import number_rows
from reelfold.plans.scratch import materialize
from reelfold.sources.tables import Catalog


def find_frequent_collaborators(catalog: Catalog) -> DataFrame:
    """Return director-actor pairs with at least two shared films, and the director's film count."""
    credits = catalog.person_film_work.select("film_work_id", "person_id", "role")
    valid_credits = credits.filter("role IN ('director', 'actor')")
    for table in ("person", "film_work"):
        valid_credits = skew_join(
            valid_credits,
            keyed(catalog[table], table),
            f"{table}_id",
            "left_semi",
            credits,
        )
    valid_credits = materialize(valid_credits.distinct())

    crew_sizes = valid_credits.groupBy("film_work_id").agg(count("*").alias("crew"))
    with_crew_size = skew_join(valid_credits, crew_sizes, "film_work_id")
    person_stats = materialize(
        with_crew_size.groupBy("person_id", "role")
        .agg(
            count("*").alias("career"),
            F.max(struct("crew", "film_work_id")).alias("largest"),
        )
        .filter("career >= 2")
    )
    prefix_credits = skew_join(valid_credits, person_stats, ["person_id", "role"])
    prefix_credits = prefix_credits.filter("film_work_id != largest.film_work_id")
    directors = prefix_credits.filter("role = 'director'").selectExpr(
        "film_work_id",
        "person_id AS director_id",
        "career AS director_films",
        "largest AS own",
    )
    actors = prefix_credits.filter("role = 'actor'").selectExpr(
        "film_work_id", "person_id AS actor_id", "largest AS other"
    )
    # Each person's largest film was excluded above. Only the smaller of those two can be shared.
    candidates = (
        skew_join(actors, directors, "film_work_id", sample_from=valid_credits)
        .filter("director_id != actor_id")
        .groupBy(
            "director_id",
            "actor_id",
            "director_films",
            expr("least(own, other).film_work_id AS film_work_id"),
            expr("if(own < other, actor_id, director_id) AS person_id"),
            expr("if(own < other, 'actor', 'director') AS role"),
        )
        .count()
    )
    return (
        flag_matches(candidates, valid_credits, "shares_largest")
        .withColumn("films", expr("count + int(shares_largest)"))
        .select("director_id", "actor_id", "films", "director_films")
        .filter("films >= 2")
    )


def find_similar_cast_films(
    catalog: Catalog, min_shared: int = 3, min_jaccard: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return film pairs with at least `min_shared` shared people and `min_jaccard` similarity."""
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    def meets_thresholds_sql(overlap: str, size_sum: str) -> str:
        return f"{overlap} >= {min_shared} AND ({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"

    credits = catalog.person_film_work.select("film_work_id", "person_id")
    films = keyed(catalog.film_work, "film_work")
    casts = materialize(
        skew_join(credits, films, "film_work_id", "left_semi").distinct()
    )
    film_counts = casts.groupBy("person_id").agg(count("*").alias("career"))
    ranked_by_frequency = number_rows(
        skew_join(casts, film_counts, "person_id"),
        ["film_work_id"],
        ["career", "person_id"],
    )

    def select_members(side: str) -> DataFrame:
        """Select one join side. `<side>_rest` bounds the overlap if this is the rarest match."""
        return ranked_by_frequency.filter("career > 1").selectExpr(
            "person_id",
            f"film_work_id AS {side}",
            f"group_rows AS {side}_size",
            f"group_rows - row_no + 1 AS {side}_rest",
        )

    small_prefixes = select_members("small").filter(
        meets_thresholds_sql("small_rest", "2 * small_size")
    )
    large_prefixes = select_members("large").filter(
        meets_thresholds_sql("large_rest", "large_size + large_rest")
    )
    candidates = materialize(
        skew_join(large_prefixes, small_prefixes, "person_id")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            meets_thresholds_sql(
                "least(small_rest, large_rest)", "small_size + large_size"
            )
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )
    small_members = skew_join(
        casts.withColumnRenamed("film_work_id", "small"), candidates, "small"
    )
    large_members = casts.withColumnRenamed("film_work_id", "large")
    overlaps = (
        small_members.join(large_members, ["large", "person_id"], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
    )
    return overlaps.filter(meets_thresholds_sql("shared", "sizes")).selectExpr(
        "least(small, large) AS film_a",
        "greatest(small, large) AS film_b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )
