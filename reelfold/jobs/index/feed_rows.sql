-- The rows of all three feeds, and whether each lies after the saved cursor.
SELECT r.*, (r.modified, r.id) > (c.modified, c.id) AS past_cursor
FROM (
    SELECT 'film_work' AS feed, id, modified, title AS label FROM film_work
    UNION ALL SELECT 'genre', id, modified, name FROM genre
    UNION ALL SELECT 'person', id, modified, full_name FROM person
) r, {{last_synced}} c
