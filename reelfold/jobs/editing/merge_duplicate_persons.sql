WITH RECURSIVE named AS (
    SELECT DISTINCT p.id, film_work_id, trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS name
    FROM person p JOIN person_film_work ON person_id = p.id
), twins AS (
    SELECT a.id, b.id AS twin FROM named a JOIN named b USING (film_work_id, name)
    WHERE name != '' AND a.id != b.id
), reach AS (
    SELECT id, twin FROM twins UNION SELECT r.id, t.twin FROM reach r JOIN twins t ON t.id = r.twin
)
SELECT r.id, first(twin ORDER BY p.created, twin) AS survivor_id, count(*) AS group_size
FROM reach r JOIN person p ON p.id = twin
GROUP BY r.id
