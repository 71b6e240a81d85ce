WITH ordered AS (
    SELECT request_id, id, count(*) OVER (PARTITION BY request_id) AS count,
           row_number() OVER (PARTITION BY request_id ORDER BY id DESC) - 1 AS n
    FROM {{search_film_text}}
)
SELECT request_id, (n % 100 + 1)::INT AS position, count,
       id, title, type, creation_date, rating, created, modified
FROM ordered JOIN {{list_requests}} USING (request_id) JOIN film_work USING (id)
WHERE n // 100 + 1 = if(page = 'last', (count + 99) // 100, page_number)
