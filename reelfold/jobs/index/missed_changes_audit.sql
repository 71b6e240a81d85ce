SELECT seq, feed, id, modified,
       max(modified) OVER (
           PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS cursor_at,
       epoch_us(cursor_at) - epoch_us(modified) AS behind_micros
FROM (SELECT DISTINCT * FROM change_notices)
WHERE feed IN ('film_work', 'genre', 'person') AND id IS NOT NULL
QUALIFY modified <= cursor_at
