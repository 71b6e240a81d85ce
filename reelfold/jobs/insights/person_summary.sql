WITH work AS (
    SELECT person_id, f.id AS film, if(rating BETWEEN 0 AND 10, rating, NULL) AS rating, list(role) AS roles
    FROM person_film_work JOIN film_work f ON f.id = film_work_id
    GROUP BY person_id, f.id, f.rating
)
SELECT id, full_name, count(film) AS films,
       count(*) FILTER ('director' IN roles) AS directed,
       count(*) FILTER ('actor' IN roles) AS acted,
       count(*) FILTER ('writer' IN roles) AS wrote,
       avg(rating) AS mean_rating,
       coalesce(list(film ORDER BY rating DESC, film) FILTER (rating IS NOT NULL), [])[:5] AS known_for
FROM person LEFT JOIN work ON person_id = id
GROUP BY id, full_name
