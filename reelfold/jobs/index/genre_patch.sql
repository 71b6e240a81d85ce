SELECT id, genres FROM {{build_documents}} WHERE id IN {{films_of_genres}}
