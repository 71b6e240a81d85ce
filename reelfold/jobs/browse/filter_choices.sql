SELECT 'type' AS filter_name, type AS choice, count(*) AS row_count FROM film_work GROUP BY type
UNION ALL
SELECT 'full_name', full_name, count(*) FROM person GROUP BY full_name
