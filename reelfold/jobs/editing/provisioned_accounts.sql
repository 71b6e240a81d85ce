-- The stored users and those that login profiles create.
WITH chosen AS (
    SELECT DISTINCT ON (email) * FROM login_profiles
    WHERE email NOT IN (SELECT email FROM app_users) AND id NOT IN (SELECT id FROM app_users)
      AND regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AND is_active IS NOT NULL
      AND length(email) <= 255 AND length(first_name) <= 255 AND length(last_name) <= 255
    ORDER BY seq
)
SELECT *, NULL::BIGINT AS created_seq FROM app_users
UNION ALL
SELECT id, email, is_active, coalesce(is_superuser, false), first_name, last_name, seq FROM chosen
QUALIFY seq = min(seq) OVER (PARTITION BY id)
