WITH removed AS {{delete_cascade}},
film_work AS (
    FROM film_work WHERE id NOT IN (SELECT id FROM removed WHERE table_name = 'film_work')
), genre_film_work AS (
    FROM genre_film_work WHERE id NOT IN (SELECT id FROM removed WHERE table_name = 'genre_film_work')
), person_film_work AS (
    FROM person_film_work WHERE id NOT IN (SELECT id FROM removed WHERE table_name = 'person_film_work')
)
SELECT d.*, EXISTS (FROM removed r WHERE r.film_work_id = d.id) AS rebuilt FROM {{full_load}} d
