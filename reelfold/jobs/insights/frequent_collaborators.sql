WITH edges AS {{credit_edges}}, directed AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS director_films FROM edges WHERE 'director' IN roles
)
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS films, director_films
FROM directed d JOIN edges a USING (film_work_id)
WHERE 'actor' IN a.roles AND a.person_id != d.person_id
GROUP BY ALL HAVING count(*) >= 2
