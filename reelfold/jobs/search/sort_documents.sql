WITH ranks AS (
    SELECT id, title, imdb_rating, ['title', '-title', 'imdb_rating', '-imdb_rating'] AS sort_keys, [
        row_number() OVER (ORDER BY title NULLS LAST, id),
        row_number() OVER (ORDER BY title DESC NULLS LAST, id),
        row_number() OVER (ORDER BY imdb_rating NULLS LAST, id),
        row_number() OVER (ORDER BY imdb_rating DESC NULLS LAST, id)
    ] AS places
    FROM movies_index
)
SELECT * FROM (
    SELECT unnest(sort_keys) AS sort_key, unnest(places)::INT AS rank, id, title, imdb_rating FROM ranks
) WHERE rank <= 100
