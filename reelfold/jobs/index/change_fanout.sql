WITH links AS (
    SELECT 'genre' AS feed, genre_id AS id, film_work_id FROM genre_film_work
    UNION ALL SELECT 'person', person_id, film_work_id FROM person_film_work
)
SELECT r.feed, r.id, r.label, count(l.id) AS links,
       count(DISTINCT f.id) AS films, count(DISTINCT d.id) AS documents
FROM {{feed_rows}} r
LEFT JOIN links l ON l.feed = r.feed AND l.id = r.id
LEFT JOIN film_work f ON f.id = l.film_work_id
LEFT JOIN movies_index d ON d.id = f.id
WHERE r.feed != 'film_work'
GROUP BY ALL
