WITH gaps AS (
    SELECT *, epoch_us(modified) - epoch_us(lag(modified) OVER in_time) > 300000000 AS opens
    FROM (SELECT DISTINCT * FROM change_notices WHERE id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY feed, id ORDER BY modified, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed, id ORDER BY modified, seq) AS burst FROM gaps
)
SELECT feed, id, min(modified) AS first_modified, max(modified) AS last_modified, count(*) AS notices
FROM numbered GROUP BY feed, id, burst
