WITH usable AS (
    SELECT coalesce(list(name), []) AS names FROM (SELECT name FROM genre GROUP BY name HAVING count(*) = 1)
), chosen AS (
    SELECT DISTINCT ON (target_id) target_id, genres, submitted FROM catalog_edits, usable
    WHERE entity = 'film_work' AND op = 'update' AND 'genres' IN set_fields
      AND target_id IN (SELECT id FROM film_work)
      AND len([entry FOR entry IN genres IF entry IN names]) = len(genres)
    ORDER BY seq DESC
), wanted AS (
    SELECT target_id AS film_work_id, g.id AS genre_id, submitted FROM chosen JOIN genre g ON g.name IN genres
)
SELECT film_work_id, genre_id, id AS stored_id, created FROM genre_film_work l
WHERE film_work_id NOT IN (SELECT target_id FROM chosen)
   OR EXISTS (FROM wanted w WHERE w.film_work_id = l.film_work_id AND w.genre_id = l.genre_id)
UNION ALL
SELECT film_work_id, genre_id, NULL, submitted
FROM wanted ANTI JOIN genre_film_work USING (film_work_id, genre_id)
