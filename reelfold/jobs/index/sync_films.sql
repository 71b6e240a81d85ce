WITH patch AS {{film_patch}}
SELECT *, 'kept' AS outcome FROM movies_index WHERE id NOT IN (SELECT id FROM patch)
UNION ALL BY NAME
SELECT p.*, d.* EXCLUDE (id, title, description, imdb_rating), 'patched' AS outcome
FROM movies_index d JOIN patch p ON p.id = d.id
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM {{full_load}}
WHERE id IN (SELECT id FROM patch EXCEPT SELECT id FROM movies_index)
