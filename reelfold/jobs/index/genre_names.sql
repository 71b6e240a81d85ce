SELECT l.film_work_id AS id, list_sort(list(DISTINCT g.name)) AS genres
FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
GROUP BY l.film_work_id
