SELECT l.id AS link_id, l.film_work_id, f.title, l.genre_id, g.name
FROM genre_film_work l JOIN film_work f ON f.id = l.film_work_id JOIN genre g ON g.id = l.genre_id
WHERE f.id IN (SELECT id FROM change_notices WHERE feed = 'film_work')
