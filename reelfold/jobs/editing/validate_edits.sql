WITH edits AS (
    SELECT DISTINCT * FROM catalog_edits
    WHERE entity IN ('film_work', 'genre', 'person') AND op IN ('insert', 'update')
), texts AS (
    SELECT seq, 'title' AS field, title AS text, 255 AS longest FROM edits WHERE entity = 'film_work'
    UNION ALL SELECT seq, 'type', type, 100 FROM edits WHERE entity = 'film_work'
    UNION ALL SELECT seq, 'name', name, 255 FROM edits WHERE entity = 'genre'
    UNION ALL SELECT seq, 'full_name', full_name, 255 FROM edits WHERE entity = 'person'
), problems AS (
    SELECT seq, field, 'blank' AS problem FROM texts WHERE regexp_full_match(coalesce(text, ''), ' *')
    UNION ALL SELECT seq, field, 'too_long' FROM texts WHERE length(text) > longest
    UNION ALL SELECT seq, 'rating', 'out_of_range' FROM edits
    WHERE entity = 'film_work' AND rating NOT BETWEEN 0 AND 10
)
SELECT e.seq, entity, count(problem) = 0 AS valid,
       coalesce(list_sort(list(field || ':' || problem) FILTER (problem IS NOT NULL)), []) AS reasons
FROM edits e LEFT JOIN problems p ON p.seq = e.seq AND (op = 'insert' OR field IN set_fields)
GROUP BY e.seq, entity
