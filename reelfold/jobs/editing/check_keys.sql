WITH ids AS (
    SELECT 'film_work' AS table_name, id FROM film_work
    UNION ALL SELECT 'genre', id FROM genre
    UNION ALL SELECT 'person', id FROM person
    UNION ALL SELECT 'genre_film_work', id FROM genre_film_work
    UNION ALL SELECT 'person_film_work', id FROM person_film_work
), inserts AS (
    SELECT DISTINCT seq, entity, target_id FROM catalog_edits
    WHERE op = 'insert'
      AND entity IN ('film_work', 'genre', 'person', 'genre_film_work', 'person_film_work')
), pointers AS (
    SELECT 'genre_film_work' AS table_name, 'film_work' AS parent, film_work_id AS id FROM genre_film_work
    UNION ALL SELECT 'genre_film_work', 'genre', genre_id FROM genre_film_work
    UNION ALL SELECT 'person_film_work', 'film_work', film_work_id FROM person_film_work
    UNION ALL SELECT 'person_film_work', 'person', person_id FROM person_film_work
)
SELECT 'duplicate' AS problem, table_name, 'id' AS column_name, id AS key_value, count(*) AS occurrences
FROM (FROM ids UNION ALL SELECT entity, target_id FROM inserts)
GROUP BY table_name, id HAVING count(*) > 1
UNION ALL
SELECT 'orphan', p.table_name, parent || '_id', p.id, count(*)
FROM pointers p ANTI JOIN ids ON ids.table_name = parent AND ids.id = p.id
GROUP BY p.table_name, parent, p.id
UNION ALL
SELECT 'shared', 'app_users', 'email', email, count(id)
FROM (SELECT email, id FROM app_users UNION SELECT email, id FROM login_profiles)
WHERE email IS NOT NULL GROUP BY email HAVING count(id) > 1
