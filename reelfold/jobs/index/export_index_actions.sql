SELECT 'index' AS op, 'movies' AS _index, id AS _id, * FROM {{full_load}}
