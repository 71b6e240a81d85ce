SELECT l.id AS credit_id, l.person_id, p.full_name, l.film_work_id, f.title, l.role
FROM person_film_work l JOIN person p ON p.id = l.person_id JOIN film_work f ON f.id = l.film_work_id
WHERE p.id IN (SELECT id FROM change_notices WHERE feed = 'person')
