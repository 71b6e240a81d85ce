WITH affected AS (
    SELECT id FROM change_notices WHERE feed = 'film_work' AND id IS NOT NULL
    UNION
    SELECT film_work_id FROM {{all_links}} l
    WHERE EXISTS (FROM change_notices n WHERE n.feed = l.other AND n.id = l.other_id)
)
SELECT *, false AS rebuilt FROM movies_index WHERE id NOT IN (FROM affected)
UNION ALL
SELECT *, true FROM {{full_load}} WHERE id IN (FROM affected)
