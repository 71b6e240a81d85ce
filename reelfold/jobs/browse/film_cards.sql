WITH names AS (
    SELECT film_work_id, 'genres' AS part, name FROM genre_film_work JOIN genre g ON g.id = genre_id
    UNION ALL
    SELECT film_work_id, 'role ' || role, full_name FROM person_film_work JOIN person p ON p.id = person_id
)
SELECT id, title, description, creation_date, rating, type,
       coalesce(list(name ORDER BY name) FILTER (part = 'genres'), []) AS genres,
       coalesce(list(name ORDER BY name) FILTER (part = 'role actor'), []) AS actors,
       coalesce(list(name ORDER BY name) FILTER (part = 'role director'), []) AS directors,
       coalesce(list(name ORDER BY name) FILTER (part = 'role writer'), []) AS writers
FROM film_work LEFT JOIN names ON film_work_id = id
GROUP BY ALL
