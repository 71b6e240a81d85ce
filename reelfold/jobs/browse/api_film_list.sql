WITH ranks AS (
    SELECT id,
           dense_rank() OVER (ORDER BY title) AS title,
           dense_rank() OVER (ORDER BY rating NULLS LAST) AS rating,
           dense_rank() OVER (ORDER BY created) AS created
    FROM film_work
), ordered AS (
    SELECT request_id, id, row_number() OVER (
        PARTITION BY request_id
        ORDER BY [
            CASE key WHEN 'title' THEN k.title WHEN '-title' THEN -k.title
                     WHEN 'rating' THEN k.rating WHEN '-rating' THEN -k.rating
                     WHEN 'created' THEN k.created WHEN '-created' THEN -k.created ELSE 0 END
            FOR key IN r.ordering
        ], id
    ) - 1 AS n
    FROM {{search_films}} JOIN search_requests r USING (request_id) JOIN ranks k USING (id)
)
SELECT request_id, (n % 50 + 1)::INT AS position, count, total_pages, prev, next, card.*
FROM ordered JOIN {{page_stats}} USING (request_id) JOIN {{film_cards}} card USING (id)
WHERE n // 50 + 1 = page_no
