SELECT request_id, id, title FROM {{list_requests}}, film_work
WHERE endpoint = 'admin_films' AND type = coalesce(exact_value, type) AND len([
    term FOR term IN terms
    IF NOT (contains(lower(title), term) OR contains(lower(coalesce(description, '')), term)
            OR contains(lower(id), term))
]) = 0
