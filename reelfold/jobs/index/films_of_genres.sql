SELECT DISTINCT film_work_id AS id FROM genre_film_work
WHERE genre_id IN (SELECT id FROM {{feed_rows}} WHERE past_cursor AND feed = 'genre')
