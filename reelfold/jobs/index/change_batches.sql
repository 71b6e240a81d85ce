SELECT feed, (n - 1) // 100 + 1 AS batch_no, count(*) AS row_count,
       arg_min(modified, n) AS first_modified, arg_min(id, n) AS first_id,
       arg_max(modified, n) AS last_modified, arg_max(id, n) AS last_id
FROM (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified, id) AS n FROM {{feed_rows}})
GROUP BY feed, batch_no
