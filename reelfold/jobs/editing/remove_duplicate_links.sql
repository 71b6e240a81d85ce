SELECT * EXCLUDE (other), count(*) OVER alike - 1 AS removed FROM {{all_links}}
WINDOW alike AS (PARTITION BY table_name, film_work_id, other_id, role)
QUALIFY row_number() OVER (alike ORDER BY created, id) = 1
