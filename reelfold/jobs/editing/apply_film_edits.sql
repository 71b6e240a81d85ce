-- Each film's edits are applied one at a time; `film` is null while the id is absent.
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * FROM catalog_edits)
    WHERE entity = 'film_work' AND seq NOT IN (SELECT seq FROM {{validate_edits}} WHERE NOT valid)
), states AS (
    SELECT id, 0::BIGINT AS step, if(f.id IS NULL, NULL, f) AS film
    FROM (SELECT id FROM film_work UNION SELECT target_id FROM edits) LEFT JOIN film_work f USING (id)
    UNION ALL
    SELECT s.id, e.step, CASE
        WHEN op = 'delete' THEN NULL
        WHEN op = 'insert' AND film IS NULL THEN {
            'id': s.id, 'title': title, 'description': description, 'creation_date': submitted,
            'rating': rating, 'type': type, 'created': submitted, 'modified': submitted }
        WHEN op = 'update' AND film IS NOT NULL THEN {
            'id': s.id,
            'title': if('title' IN set_fields, title, film.title),
            'description': if('description' IN set_fields, description, film.description),
            'creation_date': film.creation_date,
            'rating': if('rating' IN set_fields, rating, film.rating),
            'type': if('type' IN set_fields, type, film.type),
            'created': film.created, 'modified': submitted }
        ELSE film END
    FROM states s JOIN edits e ON e.target_id = s.id AND e.step = s.step + 1
)
SELECT unnest(film) FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY id))
WHERE film IS NOT NULL
