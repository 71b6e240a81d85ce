WITH fresh AS {{full_load}}
SELECT *, if(id IN (SELECT id FROM movies_index), 'replaced', 'inserted') AS outcome FROM fresh
UNION ALL
SELECT *, 'kept' FROM movies_index WHERE id NOT IN (SELECT id FROM fresh)
