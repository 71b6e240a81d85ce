-- Each link's edits are applied one at a time; `link` is null while the id is absent.
WITH RECURSIVE sent AS (
    SELECT DISTINCT seq, submitted, entity, op, target_id, film_work_id,
           entity = 'person_film_work' AS is_credit,
           if(is_credit, person_id, genre_id) AS other_id,
           if(is_credit, role, NULL) AS new_role,
           op = 'insert' OR 'film_work_id' IN set_fields AS sets_film,
           op = 'insert' OR if(is_credit, 'person_id', 'genre_id') IN set_fields AS sets_other,
           op = 'insert' OR 'role' IN set_fields AS sets_role
    FROM catalog_edits WHERE entity IN ('genre_film_work', 'person_film_work')
), edits AS (
    SELECT *, row_number() OVER (PARTITION BY entity, target_id ORDER BY seq) AS step FROM sent
    WHERE op = 'delete' OR (
        (sets_film IS NOT TRUE OR film_work_id IN (SELECT id FROM film_work))
        AND (sets_other IS NOT TRUE OR is_credit AND other_id IN (SELECT id FROM person)
             OR NOT is_credit AND other_id IN (SELECT id FROM genre)))
), stored AS (
    SELECT table_name AS entity, id, struct_pack(film_work_id, other_id, role, created) AS link
    FROM {{all_links}}
), states AS (
    SELECT entity, id, 0::BIGINT AS step, link
    FROM (SELECT entity, id FROM stored UNION SELECT entity, target_id FROM edits)
    LEFT JOIN stored USING (entity, id)
    UNION ALL
    SELECT s.entity, s.id, e.step, CASE
        WHEN op = 'delete' THEN NULL
        WHEN op = if(link IS NULL, 'insert', 'update') THEN {
            'film_work_id': if(sets_film, film_work_id, link.film_work_id),
            'other_id': if(sets_other, other_id, link.other_id),
            'role': if(sets_role, new_role, link.role),
            'created': coalesce(link.created, submitted) }
        ELSE link END
    FROM states s JOIN edits e ON e.entity = s.entity AND e.target_id = s.id AND e.step = s.step + 1
)
SELECT entity, id, unnest(link)
FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY entity, id))
WHERE link IS NOT NULL
