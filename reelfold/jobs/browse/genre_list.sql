WITH numbered AS (
    SELECT 'admin' AS listing, 100 AS size, id, name, row_number() OVER (ORDER BY id DESC) - 1 AS n
    FROM genre
    UNION ALL
    SELECT 'api', 50, id, name, row_number() OVER (ORDER BY id) - 1 FROM genre
)
SELECT listing, n // size + 1 AS page_no, (n % size + 1)::INT AS position, total AS count,
       (total + size - 1) // size AS total_pages, id, name
FROM numbered, (SELECT count(*) AS total FROM genre)
