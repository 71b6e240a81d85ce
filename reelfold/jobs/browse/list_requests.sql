-- Requests with their terms lower-cased, and their page as a number unless it is `last` or invalid.
SELECT * REPLACE ([lower(term) FOR term IN coalesce(terms, []) IF term IS NOT NULL] AS terms),
       CASE WHEN coalesce(page, '') = '' THEN 1
            WHEN regexp_full_match(page, '[0-9]+') THEN try_cast(page AS BIGINT) END AS page_number
FROM search_requests
