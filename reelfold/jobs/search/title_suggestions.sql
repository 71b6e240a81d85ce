SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY best_rating DESC NULLS LAST, title)::INT AS rank,
       title, films, best_rating
FROM (
    SELECT request_id, title, count(*) AS films, max(imdb_rating) AS best_rating
    FROM search_requests JOIN movies_index ON starts_with(lower(title), lower(query_text))
    WHERE endpoint = 'suggest' AND query_text != ''
    GROUP BY ALL
)
QUALIFY rank <= 10
