WITH films AS (
    SELECT id, title, [lower(text) FOR text IN list_concat([title, created_text], genres)] AS texts
    FROM film_work JOIN {{created_texts}} USING (created) LEFT JOIN {{genre_names}} USING (id)
)
SELECT request_id, id, title FROM {{list_requests}}, films
WHERE endpoint = 'api_list'
  AND len([term FOR term IN terms IF len([text FOR text IN texts IF contains(text, term)]) = 0]) = 0
