WITH counted AS (
    SELECT request_id, page, page_number, count(id) AS count,
           greatest(1, (count(id) + 49) // 50) AS total_pages
    FROM {{list_requests}} LEFT JOIN {{search_films}} USING (request_id)
    WHERE endpoint = 'api_list'
    GROUP BY ALL
), asked AS (SELECT *, if(page = 'last', total_pages, page_number) AS n FROM counted)
SELECT request_id, count, total_pages, coalesce(n BETWEEN 1 AND total_pages, false) AS valid,
       if(valid, n, NULL) AS page_no,
       if(valid AND n > 1, n - 1, NULL) AS prev,
       if(valid AND n < total_pages, n + 1, NULL) AS next
FROM asked
