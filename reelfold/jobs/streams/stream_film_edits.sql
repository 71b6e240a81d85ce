SELECT * FROM {{apply_film_edits}}
