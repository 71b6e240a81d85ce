SELECT request_id, id, title, type FROM search_requests JOIN film_work ON type = exact_value
WHERE endpoint = 'admin_films'
