-- The saved position of the change feeds.
SELECT TIMESTAMPTZ '2025-06-01 00:00:00+00' AS modified, '80000000-0000-0000-0000-000000000000' AS id
