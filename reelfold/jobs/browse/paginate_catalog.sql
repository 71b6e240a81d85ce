SELECT id, title, rating, n // 50 + 1 AS page_no, (n % 50 + 1)::INT AS position
FROM (SELECT *, row_number() OVER (ORDER BY rating DESC NULLS FIRST, title, id) - 1 AS n FROM film_work)
