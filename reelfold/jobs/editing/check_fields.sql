WITH texts AS (
    SELECT 'film_work' AS table_name, id, 'title' AS column_name, title AS text, 255 AS longest
    FROM film_work
    UNION ALL SELECT 'film_work', id, 'type', type, 100 FROM film_work
    UNION ALL SELECT 'genre', id, 'name', name, 255 FROM genre
    UNION ALL SELECT 'person', id, 'full_name', full_name, 255 FROM person
)
SELECT table_name, id, column_name, 'blank' AS problem FROM texts
WHERE regexp_full_match(coalesce(text, ''), ' *')
UNION ALL SELECT table_name, id, column_name, 'too_long' FROM texts WHERE length(text) > longest
UNION ALL SELECT 'film_work', id, 'rating', 'out_of_range' FROM film_work WHERE rating NOT BETWEEN 0 AND 10
