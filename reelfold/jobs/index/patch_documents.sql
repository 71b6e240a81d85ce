SELECT d.* REPLACE (
           if(for_title IS NULL, d.title, for_title.title) AS title,
           if(for_description IS NULL, d.description, for_description.description) AS description,
           if(for_rating IS NULL, d.imdb_rating, for_rating.rating) AS imdb_rating,
           if(for_genres IS NULL, d.genres, for_genres.genres) AS genres
       ),
       coalesce(patches, 0) AS patches
FROM movies_index d LEFT JOIN {{winning_patches}} ON target_id = d.id
