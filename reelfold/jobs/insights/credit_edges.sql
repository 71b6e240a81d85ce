-- The distinct credits whose person and film both exist.
SELECT person_id, film_work_id, list(role) AS roles FROM person_film_work
WHERE person_id IN (SELECT id FROM person) AND film_work_id IN (SELECT id FROM film_work)
GROUP BY ALL
