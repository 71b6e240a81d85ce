WITH patch AS {{person_patch}}
SELECT *, false AS patched FROM movies_index WHERE id NOT IN (SELECT id FROM patch)
UNION ALL BY NAME
SELECT d.title, d.description, d.imdb_rating, d.genres, p.*, true AS patched
FROM movies_index d JOIN patch p ON p.id = d.id
