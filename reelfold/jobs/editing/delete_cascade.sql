WITH named AS (
    SELECT DISTINCT entity AS table_name, target_id AS id FROM catalog_edits WHERE op = 'delete'
), gone AS (
    SELECT n.* FROM named n JOIN {{feed_rows}} r ON r.feed = n.table_name AND r.id = n.id
)
SELECT table_name, id, 'direct' AS cause, if(table_name = 'film_work', id, NULL) AS film_work_id FROM gone
UNION ALL
SELECT l.table_name, l.id, if(n.id IS NULL, 'cascade', 'direct'), l.film_work_id
FROM {{all_links}} l LEFT JOIN named n ON n.table_name = l.table_name AND n.id = l.id
WHERE n.id IS NOT NULL
   OR l.film_work_id IN (SELECT id FROM gone WHERE table_name = 'film_work')
   OR EXISTS (FROM gone g WHERE g.table_name = l.other AND g.id = l.other_id)
