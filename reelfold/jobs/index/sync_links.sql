WITH paired AS (
    SELECT d AS stored, f AS fresh,
           f.id IS NOT NULL AND d.id IN (
               SELECT film_work_id FROM genre_film_work, {{last_synced}} c WHERE created > c.modified
           ) AS genres_patched,
           f.id IS NOT NULL AND d.id IN (
               SELECT film_work_id FROM person_film_work, {{last_synced}} c WHERE created > c.modified
           ) AS people_patched
    FROM movies_index d LEFT JOIN {{full_load}} f ON f.id = d.id
)
SELECT stored.id, stored.title, stored.description, stored.imdb_rating,
       if(genres_patched, fresh.genres, stored.genres) AS genres,
       crew.directors_names, crew.actors_names, crew.writers_names,
       crew.directors, crew.actors, crew.writers, genres_patched, people_patched
FROM (SELECT *, if(people_patched, fresh, stored) AS crew FROM paired)
