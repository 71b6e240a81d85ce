SELECT f.id AS film_work_id, f.title, l.id AS credit_id, l.person_id, l.role, p.full_name
FROM film_work f
LEFT JOIN person_film_work l ON l.film_work_id = f.id
LEFT JOIN person p ON p.id = l.person_id
