"""Explicit schemas for the input tables and the search document. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PEOPLE_ARRAY = ArrayType(struct(id=STRING, name=STRING))

DOCUMENT_SCHEMA = struct(
    id=STRING,
    title=STRING,
    description=STRING,
    imdb_rating=DOUBLE,
    genres=STRING_ARRAY,
    directors_names=STRING_ARRAY,
    actors_names=STRING_ARRAY,
    writers_names=STRING_ARRAY,
    directors=PEOPLE_ARRAY,
    actors=PEOPLE_ARRAY,
    writers=PEOPLE_ARRAY,
)

INDEX_NAME = "movies"
ROLES = ("director", "actor", "writer")
PEOPLE_FIELDS = tuple(f"{role}s" for role in ROLES)
NAME_FIELDS = tuple(f"{role}s_names" for role in ROLES)
TEXT_FIELDS = ("title", "description", *NAME_FIELDS)

TABLE_SCHEMAS = {
    "film_work": struct(
        id=STRING,
        title=STRING,
        description=STRING,
        creation_date=TIMESTAMP,
        rating=DOUBLE,
        type=STRING,
        created=TIMESTAMP,
        modified=TIMESTAMP,
    ),
    "genre": struct(
        id=STRING,
        name=STRING,
        description=STRING,
        created=TIMESTAMP,
        modified=TIMESTAMP,
    ),
    "person": struct(
        id=STRING, full_name=STRING, created=TIMESTAMP, modified=TIMESTAMP
    ),
    "genre_film_work": struct(
        id=STRING, film_work_id=STRING, genre_id=STRING, created=TIMESTAMP
    ),
    "person_film_work": struct(
        id=STRING, film_work_id=STRING, person_id=STRING, role=STRING, created=TIMESTAMP
    ),
    "movies_index": DOCUMENT_SCHEMA,
    "dump_lines": struct(line_no=LONG, hit=STRING),
    "change_notices": struct(
        seq=LONG, feed=STRING, id=STRING, modified=TIMESTAMP, arrived=TIMESTAMP
    ),
    "catalog_edits": struct(
        seq=LONG,
        submitted=TIMESTAMP,
        entity=STRING,
        op=STRING,
        target_id=STRING,
        set_fields=STRING_ARRAY,
        title=STRING,
        description=STRING,
        rating=DOUBLE,
        type=STRING,
        genres=STRING_ARRAY,
        name=STRING,
        full_name=STRING,
        film_work_id=STRING,
        genre_id=STRING,
        person_id=STRING,
        role=STRING,
    ),
    "login_profiles": struct(
        seq=LONG,
        id=STRING,
        email=STRING,
        first_name=STRING,
        last_name=STRING,
        is_superuser=BOOLEAN,
        is_active=BOOLEAN,
    ),
    "app_users": struct(
        id=STRING,
        email=STRING,
        is_active=BOOLEAN,
        is_admin=BOOLEAN,
        first_name=STRING,
        last_name=STRING,
    ),
    "search_requests": struct(
        request_id=LONG,
        endpoint=STRING,
        terms=STRING_ARRAY,
        query_text=STRING,
        ordering=STRING_ARRAY,
        page=STRING,
        target_id=STRING,
        exact_value=STRING,
        genre=STRING,
        role=STRING,
        min_rating=DOUBLE,
        max_rating=DOUBLE,
    ),
}

# Maps each table that has a `modified` timestamp to its human-readable label column.
LABEL_COLUMNS = {"film_work": "title", "genre": "name", "person": "full_name"}
FEEDS = tuple(LABEL_COLUMNS)

# Maps each link table to the table that it joins to films. A link references a parent table
# through the foreign key `<table>_id`.
LINK_TABLES = {"genre_film_work": "genre", "person_film_work": "person"}

CATALOG_TABLES = (*FEEDS, *LINK_TABLES)
