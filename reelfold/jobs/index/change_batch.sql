SELECT feed, id, modified, label FROM {{feed_rows}} WHERE past_cursor
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY modified, id) <= 100
