SELECT d.*,
       if((f.modified, f.id)
          <= (TIMESTAMPTZ '2023-01-01 00:00:00+00', '80000000-0000-0000-0000-000000000000'),
          1, 2) AS loaded_by
FROM {{full_load}} d JOIN film_work f USING (id)
