-- Both link tables in one shape.
SELECT 'genre_film_work' AS table_name, 'genre' AS other, id, film_work_id, genre_id AS other_id,
       NULL AS role, created
FROM genre_film_work
UNION ALL
SELECT 'person_film_work', 'person', id, film_work_id, person_id, role, created FROM person_film_work
