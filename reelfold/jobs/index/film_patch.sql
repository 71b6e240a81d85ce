SELECT id, title, description, rating AS imdb_rating FROM film_work
WHERE id IN (SELECT id FROM {{feed_rows}} WHERE past_cursor AND feed = 'film_work')
