-- Each row's edits are applied one at a time; `state` is null while the id is absent.
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY entity, target_id ORDER BY seq) AS step,
           if(entity = 'genre', name, full_name) AS new_name,
           if(entity = 'genre', 'name', 'full_name') IN set_fields AS sets_name,
           if(entity = 'genre', coalesce(description, ''), NULL) AS new_description
    FROM (SELECT DISTINCT * FROM catalog_edits)
    WHERE entity IN ('genre', 'person') AND seq NOT IN (SELECT seq FROM {{validate_edits}} WHERE NOT valid)
), stored AS (
    SELECT 'genre' AS entity, id, struct_pack(name, description, created, modified) AS state FROM genre
    UNION ALL
    SELECT 'person', id, struct_pack(name := full_name, description := NULL, created, modified) FROM person
), states AS (
    SELECT entity, id, 0::BIGINT AS step, state
    FROM (SELECT entity, id FROM stored UNION SELECT entity, target_id FROM edits)
    LEFT JOIN stored USING (entity, id)
    UNION ALL
    SELECT s.entity, s.id, e.step, CASE
        WHEN op = 'delete' THEN NULL
        WHEN op = 'insert' AND state IS NULL THEN {
            'name': new_name, 'description': new_description, 'created': submitted, 'modified': submitted }
        WHEN op = 'update' AND state IS NOT NULL THEN {
            'name': if(sets_name, new_name, state.name),
            'description': if('description' IN set_fields, new_description, state.description),
            'created': state.created, 'modified': submitted }
        ELSE state END
    FROM states s JOIN edits e ON e.entity = s.entity AND e.target_id = s.id AND e.step = s.step + 1
)
SELECT entity, id, unnest(state)
FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY entity, id))
WHERE state IS NOT NULL
