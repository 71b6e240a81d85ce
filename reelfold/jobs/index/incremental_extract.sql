WITH films AS (SELECT id FROM {{affected_films}}),
links AS (FROM {{all_links}} WHERE film_work_id IN (FROM films))
SELECT feed AS table_name, id, past_cursor AS changed FROM {{feed_rows}} r
WHERE past_cursor OR (feed = 'film_work' AND id IN (FROM films))
   OR EXISTS (FROM links WHERE other = r.feed AND other_id = r.id)
UNION ALL
SELECT table_name, id, false FROM links
