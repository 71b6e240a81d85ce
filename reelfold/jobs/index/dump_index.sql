SELECT 'movies' AS _index, id AS _id, 1.0::DOUBLE AS _score, * FROM movies_index
