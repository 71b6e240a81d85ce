SELECT feed, id, title, description, imdb_rating, genres, directors_names, actors_names,
       writers_names, directors, actors, writers, doc_keys
FROM (
    SELECT 'film_work' AS feed, *, ['description', 'imdb_rating', 'title'] AS doc_keys
    FROM {{film_patch}}
    UNION ALL BY NAME
    SELECT 'genre' AS feed, *, ['genres'] AS doc_keys FROM {{genre_patch}}
    UNION ALL BY NAME
    SELECT 'person' AS feed, *,
           ['actors', 'actors_names', 'directors', 'directors_names', 'writers', 'writers_names'] AS doc_keys
    FROM {{person_patch}}
)
