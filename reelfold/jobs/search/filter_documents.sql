SELECT request_id, id, title, imdb_rating FROM search_requests r, movies_index
WHERE endpoint = 'filter'
  AND (target_id IS NULL OR id = target_id)
  AND (exact_value IS NULL OR title = exact_value)
  AND (r.genre IS NULL OR list_contains(genres, r.genre))
  AND (min_rating IS NULL OR imdb_rating >= min_rating)
  AND (max_rating IS NULL OR imdb_rating <= max_rating)
