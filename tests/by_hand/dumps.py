"""Reference implementations of dump validation and restore, using Python's JSON parser."""

import json
import re

from reelfold.schemas import DOCUMENT_SCHEMA, NAME_FIELDS, PEOPLE_FIELDS
from tests.compare import read_table_records

STRING_LIST_FIELDS = ("genres", *NAME_FIELDS)


def parse_dump_lines(folder):
    """Yield each line's number, `_id` and `_source`. The source is None if it is not an object."""
    for line in sorted(
        read_table_records(folder, "dump_lines"), key=lambda line: line["line_no"]
    ):
        try:
            hit = json.loads(line["hit"] or "")
        except ValueError:
            hit = None
        if isinstance(hit, dict) and isinstance(hit.get("_source"), dict):
            yield line["line_no"], hit.get("_id"), hit["_source"]
        else:
            yield line["line_no"], None, None


def matches_pattern(pattern, value):
    return isinstance(value, str) and re.fullmatch(pattern, value) is not None


def is_uuid(value):
    return matches_pattern("(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value)


def is_rating(value):
    return (
        value is None
        or type(value) in (int, float)
        or matches_pattern(r"-?[0-9]+(\.[0-9]+)?", value)
    )


def is_list_of(value, predicate):
    return isinstance(value, list) and all(map(predicate, value))


def is_valid_model_field(name, value):
    def is_person(item):
        has_id = isinstance(item, dict) and is_uuid(item.get("id"))
        return has_id and isinstance(item.get("name", ""), str)

    if name in PEOPLE_FIELDS:
        return value is None or is_list_of(value, is_person)
    if name in STRING_LIST_FIELDS:
        return is_list_of(value, lambda item: isinstance(item, str))
    if name == "imdb_rating":
        return is_rating(value)
    return isinstance(
        value, {"title": str, "description": str | None}.get(name, object)
    )


def validate_documents(folder):
    for line_no, doc_id, source in parse_dump_lines(folder):
        reasons = ["unreadable"]
        if source is not None:
            reasons = [
                name
                for name, value in source.items()
                if not is_valid_model_field(name, value)
            ]
            reasons += [] if is_uuid(doc_id) else ["id"]
        yield dict(line_no=line_no, valid=not reasons, reasons=sorted(reasons))


def find_undeclared_keys(source):
    undeclared = set(source) - set(DOCUMENT_SCHEMA.names)
    for name in PEOPLE_FIELDS:
        for person in source[name] if isinstance(source.get(name), list) else []:
            if isinstance(person, dict):
                undeclared |= {
                    f"{name}.{key}" for key in person if key not in ("id", "name")
                }
    return sorted(undeclared)


def enforce_strict_schema(folder):
    for line_no, _, source in parse_dump_lines(folder):
        undeclared = find_undeclared_keys(source or {})
        status = (
            "unreadable" if source is None else "rejected" if undeclared else "accepted"
        )
        yield dict(line_no=line_no, status=status, undeclared=undeclared)


def fits(name, value):
    def is_nullable_string(item):
        return isinstance(item, str | None)

    def is_person(item):
        return item is None or (
            isinstance(item, dict) and all(map(is_nullable_string, item.values()))
        )

    if name in PEOPLE_FIELDS or name in STRING_LIST_FIELDS:
        return value is None or is_list_of(
            value, is_person if name in PEOPLE_FIELDS else is_nullable_string
        )
    return is_rating(value) if name == "imdb_rating" else is_nullable_string(value)


def restore_dump(folder):
    index = {
        row["id"]: {**row, "line_no": None}
        for row in read_table_records(folder, "movies_index")
    }
    for line_no, doc_id, source in parse_dump_lines(folder):
        if (
            source is None
            or not matches_pattern("(?s).+", doc_id)
            or find_undeclared_keys(source)
        ):
            continue
        if all(fits(name, value) for name, value in source.items()):
            document = {name: source.get(name) for name in DOCUMENT_SCHEMA.names}
            if document["imdb_rating"] is not None:
                document["imdb_rating"] = float(document["imdb_rating"])
            for name in filter(document.get, PEOPLE_FIELDS):
                defaults = {"id": None, "name": None}
                document[name] = [
                    None if person is None else defaults | person
                    for person in document[name]
                ]
            index[doc_id] = {**document, "id": doc_id, "line_no": line_no}
    return index.values()
