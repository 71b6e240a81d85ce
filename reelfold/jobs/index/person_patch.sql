SELECT id, directors_names, actors_names, writers_names, directors, actors, writers
FROM {{build_documents}} WHERE id IN {{films_of_persons}}
