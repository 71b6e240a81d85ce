SELECT * FROM {{build_documents}}
WHERE list_bool_and([
    regexp_full_match(any_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    FOR any_id IN list_append([who.id FOR who IN list_concat(directors, actors, writers, [])], id)
])
