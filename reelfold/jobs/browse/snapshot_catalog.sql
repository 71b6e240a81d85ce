WITH counts AS (
    SELECT 'film_work' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM film_work
    UNION ALL BY NAME
    SELECT 'genre' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM genre
    UNION ALL BY NAME
    SELECT 'person' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM person
    UNION ALL BY NAME
    SELECT 'genre_film_work' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM genre_film_work
    UNION ALL BY NAME
    SELECT 'person_film_work' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM person_film_work
)
SELECT table_name, column_name, row_count, null_count FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
)
