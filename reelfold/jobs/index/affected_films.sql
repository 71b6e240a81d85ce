WITH changed AS (SELECT feed, id FROM {{feed_rows}} WHERE past_cursor), causes AS (
    SELECT f.id, f.id IN (SELECT id FROM changed WHERE feed = 'film_work') AS film_changed,
           (SELECT count(DISTINCT c.id) FROM genre_film_work l JOIN changed c ON c.id = l.genre_id
            WHERE c.feed = 'genre' AND l.film_work_id = f.id) AS changed_genres,
           (SELECT count(DISTINCT c.id) FROM person_film_work l JOIN changed c ON c.id = l.person_id
            WHERE c.feed = 'person' AND l.film_work_id = f.id) AS changed_persons
    FROM film_work f
)
SELECT * FROM causes WHERE film_changed OR changed_genres + changed_persons > 0
