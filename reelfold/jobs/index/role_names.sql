SELECT l.film_work_id AS id,
       coalesce(list_sort(list(DISTINCT full_name) FILTER (role = 'director')), []) AS directors_names,
       coalesce(list_sort(list(DISTINCT full_name) FILTER (role = 'actor')), []) AS actors_names,
       coalesce(list_sort(list(DISTINCT full_name) FILTER (role = 'writer')), []) AS writers_names
FROM person_film_work l JOIN person p ON p.id = l.person_id
WHERE l.role IN ('director', 'actor', 'writer')
GROUP BY l.film_work_id
