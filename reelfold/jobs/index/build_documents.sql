SELECT id, title, description, rating AS imdb_rating,
       coalesce(genres, []) AS genres,
       coalesce(directors_names, []) AS directors_names,
       coalesce(actors_names, []) AS actors_names,
       coalesce(writers_names, []) AS writers_names,
       directors, actors, writers
FROM film_work
LEFT JOIN {{genre_names}} USING (id)
LEFT JOIN {{role_names}} USING (id)
LEFT JOIN {{role_people}} USING (id)
