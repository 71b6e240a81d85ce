-- Each sync reads the index that the one before it left.
WITH after_films AS MATERIALIZED {{sync_films}},
after_genres AS MATERIALIZED (
    WITH movies_index AS (SELECT * EXCLUDE (outcome) FROM after_films) FROM {{sync_genres}}
), after_persons AS MATERIALIZED (
    WITH movies_index AS (SELECT * EXCLUDE (patched) FROM after_genres) FROM {{sync_persons}}
), drifted AS (
    WITH movies_index AS (SELECT * EXCLUDE (patched) FROM after_persons) FROM {{index_drift_report}}
)
SELECT 'movies_live' AS _index, p.* EXCLUDE (patched),
       if(f.outcome != 'kept', ['film_work'], []) || if(g.patched, ['genre'], [])
           || if(p.patched, ['person'], []) AS synced_by,
       d.status AS drift
FROM after_persons p JOIN after_genres g ON g.id = p.id JOIN after_films f ON f.id = p.id
LEFT JOIN drifted d ON d.id = p.id
