SELECT film_work_id AS id,
       list(who ORDER BY who.id) FILTER (role = 'director') AS directors,
       list(who ORDER BY who.id) FILTER (role = 'actor') AS actors,
       list(who ORDER BY who.id) FILTER (role = 'writer') AS writers
FROM (
    SELECT DISTINCT l.film_work_id, l.role, {'id': p.id, 'name': p.full_name} AS who
    FROM person_film_work l JOIN person p ON p.id = l.person_id
    WHERE l.role IN ('director', 'actor', 'writer')
)
GROUP BY film_work_id
