SELECT feed, to_timestamp(floor(epoch_us(modified) / 3600000000) * 3600) AS hour_start,
       count(*) AS notices, count(DISTINCT id) AS rows_touched,
       count(*) FILTER (delay > 60000000) AS late, max(delay) AS max_delay_micros
FROM (SELECT DISTINCT *, epoch_us(arrived) - epoch_us(modified) AS delay FROM change_notices)
GROUP BY feed, hour_start
