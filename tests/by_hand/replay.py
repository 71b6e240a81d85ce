"""Helpers for replaying the edit log sequentially against five tables held as dictionaries."""

MAX_LENGTHS = {"title": 255, "type": 100, "name": 255, "full_name": 255}


def is_valid_value(tables, field, value):
    if field in MAX_LENGTHS:
        return bool((value or "").strip(" ")) and len(value) <= MAX_LENGTHS[field]
    if field.endswith("_id"):
        return value in tables[field.removesuffix("_id")]
    return field != "rating" or value is None or 0 <= value <= 10


def drop_links(tables, table_name, predicate):
    for key in [key for key, link in tables[table_name].items() if predicate(link)]:
        del tables[table_name][key]


def assign_genres(tables, edit):
    film_id = edit["target_id"]
    ids_per_name = [
        [genre_id for genre_id, row in tables["genre"].items() if row["name"] == name]
        for name in edit["genres"] or []
    ]
    if edit["genres"] is None or any(len(ids) != 1 for ids in ids_per_name):
        return False
    requested_ids = {genre_id for (genre_id,) in ids_per_name}
    drop_links(
        tables,
        "genre_film_work",
        lambda link: link["film_work_id"] == film_id
        and link["genre_id"] not in requested_ids,
    )
    links = tables["genre_film_work"]
    existing_ids = {
        link["genre_id"] for link in links.values() if link["film_work_id"] == film_id
    }
    for genre_id in requested_ids - existing_ids:
        link = dict(
            id=None, film_work_id=film_id, genre_id=genre_id, created=edit["submitted"]
        )
        links[edit["seq"], genre_id] = link
    return True
