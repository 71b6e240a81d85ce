SELECT request_id, id, full_name FROM {{list_requests}}, person JOIN {{created_texts}} USING (created)
WHERE endpoint = 'admin_persons' AND full_name = coalesce(exact_value, full_name) AND len([
    term FOR term IN terms
    IF NOT (contains(lower(full_name), term) OR contains(created_text, term) OR contains(lower(id), term))
]) = 0
