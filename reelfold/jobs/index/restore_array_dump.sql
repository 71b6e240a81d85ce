SELECT * FROM movies_index
