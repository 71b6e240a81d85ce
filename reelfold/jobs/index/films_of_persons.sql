SELECT DISTINCT film_work_id AS id FROM person_film_work
WHERE person_id IN (SELECT id FROM {{feed_rows}} WHERE past_cursor AND feed = 'person')
