WITH renames AS (
    SELECT entity, target_id, arg_max(new_name, seq) AS new_name
    FROM (SELECT *, if(entity = 'genre', name, full_name) AS new_name FROM catalog_edits)
    WHERE op = 'update' AND regexp_matches(new_name, '[^ ]') AND length(new_name) <= 255
      AND (entity = 'genre' AND 'name' IN set_fields AND target_id IN (SELECT id FROM genre)
           OR entity = 'person' AND 'full_name' IN set_fields AND target_id IN (SELECT id FROM person))
    GROUP BY ALL
), genre AS (
    SELECT id, coalesce(new_name, name) AS name
    FROM genre LEFT JOIN renames ON entity = 'genre' AND target_id = id
), person AS (
    SELECT id, coalesce(new_name, full_name) AS full_name
    FROM person LEFT JOIN renames ON entity = 'person' AND target_id = id
)
SELECT * FROM {{full_load}} WHERE id IN (
    SELECT film_work_id FROM genre_film_work JOIN renames ON entity = 'genre' AND target_id = genre_id
    UNION
    SELECT film_work_id FROM person_film_work JOIN renames ON entity = 'person' AND target_id = person_id
)
