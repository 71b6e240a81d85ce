WITH drifted AS (SELECT id FROM {{index_drift_report}})
SELECT *, false AS repaired FROM movies_index WHERE id NOT IN (FROM drifted)
UNION ALL
SELECT *, true FROM {{full_load}} WHERE id IN (FROM drifted)
