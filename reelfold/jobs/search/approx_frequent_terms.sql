SELECT lower(token) AS word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(description, '[\p{L}\p{N}]+')) AS token FROM movies_index)
GROUP BY word
QUALIFY occurrences * 500 >= sum(occurrences) OVER ()
