WITH versions AS (
    SELECT 'stored' AS side, * FROM movies_index UNION ALL SELECT 'fresh', * FROM {{full_load}}
), as_sets AS (
    SELECT side, id, title, description, imdb_rating,
           list_sort(list_distinct(coalesce(COLUMNS('^(genres|directors|actors|writers).*'), []))) AS "\0"
    FROM versions
), compared AS (
    SELECT coalesce(s.id, f.id) AS id,
           CASE WHEN s.id IS NULL THEN 'missing' WHEN f.id IS NULL THEN 'orphan' ELSE 'stale' END AS status,
           list_sort(list_distinct([
               if(s.title IS DISTINCT FROM f.title, 'title', NULL),
               if(s.description IS DISTINCT FROM f.description, 'description', NULL),
               if(s.imdb_rating IS DISTINCT FROM f.imdb_rating, 'imdb_rating', NULL),
               if(s.genres IS DISTINCT FROM f.genres, 'genres', NULL),
               if(s.directors_names IS DISTINCT FROM f.directors_names, 'directors_names', NULL),
               if(s.actors_names IS DISTINCT FROM f.actors_names, 'actors_names', NULL),
               if(s.writers_names IS DISTINCT FROM f.writers_names, 'writers_names', NULL),
               if(s.directors IS DISTINCT FROM f.directors, 'directors', NULL),
               if(s.actors IS DISTINCT FROM f.actors, 'actors', NULL),
               if(s.writers IS DISTINCT FROM f.writers, 'writers', NULL)
           ])) AS differing
    FROM (FROM as_sets WHERE side = 'stored') s
    FULL JOIN (FROM as_sets WHERE side = 'fresh') f ON s.id = f.id
)
SELECT id, status, if(status = 'stale', differing, []) AS stale_fields
FROM compared WHERE status != 'stale' OR len(differing) > 0
