SELECT feed, modified, id, count(*) FILTER (past_cursor) OVER (PARTITION BY feed) AS pending
FROM {{feed_rows}}
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY modified DESC, id DESC) = 1
