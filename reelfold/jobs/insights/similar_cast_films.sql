WITH teams AS (
    SELECT film_work_id AS film, person_id, count(*) OVER (PARTITION BY film_work_id) AS members
    FROM (SELECT DISTINCT film_work_id, person_id FROM person_film_work)
    WHERE film_work_id IN (SELECT id FROM film_work)
), pairs AS (
    SELECT a.film AS film_a, b.film AS film_b, count(*) AS shared,
           any_value(a.members + b.members) - count(*) AS everyone
    FROM teams a JOIN teams b ON a.person_id = b.person_id AND a.film < b.film
    GROUP BY a.film, b.film
)
SELECT film_a, film_b, shared, shared / everyone AS jaccard FROM pairs
WHERE shared >= 3 AND 5 * shared >= 3 * everyone
