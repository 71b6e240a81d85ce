-- The creation times of films and people, as searches see them.
SELECT created,
       rtrim(rtrim(strftime(make_timestamp(epoch_us(created)), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')
       || '+00' AS created_text
FROM (SELECT created FROM film_work UNION SELECT created FROM person)
