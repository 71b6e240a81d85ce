SELECT * FROM {{feed_rows}} WHERE modified >= TIMESTAMPTZ '2025-05-31 23:00:00+00'
