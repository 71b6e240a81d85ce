WITH members AS (
    SELECT DISTINCT genre_id, type, name, f.id, if(rating BETWEEN 0 AND 10, rating, NULL) AS rating
    FROM genre_film_work JOIN genre g ON g.id = genre_id JOIN film_work f ON f.id = film_work_id
)
SELECT genre_id, type, name, count(*) AS films, count(rating) AS rated, avg(rating) AS mean_rating,
       median(rating) AS median_rating,
       first(id ORDER BY rating DESC, id) FILTER (rating IS NOT NULL) AS best_film_id
FROM members GROUP BY ALL
