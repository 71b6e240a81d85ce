SELECT d.* REPLACE (coalesce(p.genres, d.genres) AS genres), p.id IS NOT NULL AS patched
FROM movies_index d LEFT JOIN {{genre_patch}} p ON p.id = d.id
