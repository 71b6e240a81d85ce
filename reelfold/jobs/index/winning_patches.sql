-- Per film id, the last update that names each field.
SELECT target_id, count(DISTINCT seq) AS patches,
       arg_max(e, seq) FILTER ('title' IN set_fields) AS for_title,
       arg_max(e, seq) FILTER ('description' IN set_fields) AS for_description,
       arg_max(e, seq) FILTER ('rating' IN set_fields) AS for_rating,
       arg_max(e, seq) FILTER ('genres' IN set_fields) AS for_genres
FROM catalog_edits e WHERE entity = 'film_work' AND op = 'update'
GROUP BY target_id
