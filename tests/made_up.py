"""Small test tables. All names, email addresses and malformed records are synthetic."""

import json
import math
import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfold.jobs.state import LAST_SYNCED
from reelfold.schemas import CATALOG_TABLES, NAME_FIELDS, PEOPLE_FIELDS, TABLE_SCHEMAS

OLD_TIMESTAMP = datetime(2020, 3, 8, 5, 30, 0, 120000, tzinfo=timezone.utc)
SYNCED_TIMESTAMP = LAST_SYNCED.modified
RECENT_TIMESTAMP = SYNCED_TIMESTAMP + timedelta(days=1)


def uid(number: int) -> str:
    """Return a deterministic UUID that preserves the sort order of `number`."""
    return str(uuid.UUID(int=number))


def film(
    number: int, title: str = "Film", modified: datetime = OLD_TIMESTAMP, **values
) -> dict:
    timestamps = {
        "creation_date": OLD_TIMESTAMP,
        "created": OLD_TIMESTAMP,
        "modified": modified,
    }
    return {"id": uid(number), "title": title, "type": "movie", **timestamps, **values}


def genre(number: int, name: str, modified: datetime = OLD_TIMESTAMP) -> dict:
    return dict(
        id=uid(number),
        name=name,
        description="",
        created=OLD_TIMESTAMP,
        modified=modified,
    )


def person(
    number: int, name: str = "Someone", modified: datetime = OLD_TIMESTAMP, **values
) -> dict:
    return {
        "id": uid(number),
        "full_name": name,
        "created": OLD_TIMESTAMP,
        "modified": modified,
        **values,
    }


def genre_links(*pairs: tuple[int, int]) -> list[dict]:
    return [
        {
            "id": uid(i),
            "film_work_id": uid(film_no),
            "genre_id": uid(genre_no),
            "created": OLD_TIMESTAMP,
        }
        for i, (film_no, genre_no) in enumerate(pairs)
    ]


def credits(*triples: tuple[int, int, str | None]) -> list[dict]:
    return [
        dict(
            id=uid(i),
            film_work_id=uid(film_no),
            person_id=uid(person_no),
            role=role,
            created=OLD_TIMESTAMP,
        )
        for i, (film_no, person_no, role) in enumerate(triples)
    ]


def edit(seq: int, entity: str, op: str, target_no: int, **values) -> dict:
    header = {
        "seq": seq,
        "submitted": RECENT_TIMESTAMP + timedelta(seconds=seq),
        "entity": entity,
        "op": op,
    }
    return {**header, "target_id": uid(target_no), "set_fields": list(values), **values}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(
    directory: Path, without: str | None = None, **rows: list[dict]
) -> str:
    """Write every input table except `without` as Parquet. Tables not in `rows` are empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS.keys() - {without}:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


WORDS = """the The of star STARS Ocean's ocean’s running runs 2.0 half_way 100% \\ "quoted" café
    café Große Ｚ 🎬 𝒳yz Звёздные звезда войны ВОЙНА и не sun son stir""".split()
NAMES = [
    "Ann Lee",
    "ann  lee ",
    "ANN LEE",
    "Bo Park",
    "Cy O'Roe",
    "Ёж Котов",
    "",
    " ",
    "x" * 256,
]
GENRE_NAMES = ["Drama", "Drama", "drama", "Comedy", "Сказка", "", "War"]
ROLE_NAMES = [
    *["actor", "director"] * 4,
    "writer",
    "writer",
    "Actor",
    "actor ",
    "",
    None,
]
RATINGS = [None, 0.0, 10.0, 8.6, 8.6, 5.5, 1 / 3, 7.0, -0.1, 10.1]
SORT_KEYS = [
    "title",
    "-title",
    "rating",
    "-rating",
    "created",
    "-created",
    "--title",
    "id",
    None,
]
PAGES = [
    None,
    None,
    "",
    "1",
    "last",
    "last",
    "2",
    "002",
    "0",
    "-1",
    "1\n",
    " 1",
    "abc",
    "9" * 20,
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables with many ties, duplicates, hot keys, orphans and invalid values."""
    return _DirtyDataGenerator(seed).tables()


class _DirtyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        sizes = dict(zip(CATALOG_TABLES, (130, len(GENRE_NAMES) + 2, 60, 200, 500)))
        # The last two IDs of each table have no row, so references to them are dangling.
        self.ids = {
            name: [self.new_id() for _ in range(size)] for name, size in sizes.items()
        }
        self.ids["user"] = [self.new_id() for _ in range(16)]
        tables = {
            name: [self.row(row_id) for row_id in self.ids[name][:-2]]
            for name in CATALOG_TABLES
        }
        for row, name in zip(tables["genre"], GENRE_NAMES):
            row.update(name=name, description="")
        tables["person_film_work"] += self.sequels(tables["person_film_work"])
        indexed_ids = self.ids["film_work"][::2] + self.ids["film_work"][-1:]
        return tables | {
            "movies_index": [self.document(film_id) for film_id in indexed_ids],
            "dump_lines": [{"line_no": 3 * i, "hit": self.hit()} for i in range(300)],
            "change_notices": self.feed(self.notice, 150),
            "catalog_edits": self.feed(self.edit, 500),
            "login_profiles": self.feed(self.profile, 120),
            "app_users": [
                self.user(i, user_id) for i, user_id in enumerate(self.ids["user"][:5])
            ],
            "search_requests": [self.request(i) for i in range(240)],
        }

    def new_id(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def some_id(self, table: str) -> str:
        return (
            self.ids[table][0] if self.random() < 0.2 else self.choice(self.ids[table])
        )

    def contested_id(self, table: str) -> str:
        return self.choice(self.ids[table][:5] + self.ids[table][-2:])

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def several(self, population: list, max_items: int = 3) -> list:
        return self.choices(population, k=self.randint(0, max_items))

    def text(self, max_words: int = 3) -> str:
        separators = [" ", " ", " ", ", ", "\t", "\n", "\r\n", ". ", " "]
        return self.choice(separators).join(self.several(WORDS, max_words))

    def time(self) -> datetime:
        microsecond = timedelta(microseconds=1)
        hour = timedelta(hours=1)
        boundaries = [
            SYNCED_TIMESTAMP,
            SYNCED_TIMESTAMP + microsecond,
            SYNCED_TIMESTAMP - hour,
            SYNCED_TIMESTAMP - hour - microsecond,
            RECENT_TIMESTAMP,
        ]
        return self.choice(
            [
                *boundaries,
                OLD_TIMESTAMP,
                OLD_TIMESTAMP + hour,
                datetime(2023, 1, 1, tzinfo=timezone.utc),
            ]
        )

    def row(self, row_id: str) -> dict:
        """Generate a row of random column values that can be used for any catalog table."""
        return {
            "id": row_id,
            "title": self.choice(
                [self.text(), self.text(), self.text(), "я" * 255, " " * 256]
            ),
            "description": self.maybe(self.text(12)),
            "rating": self.choice([*RATINGS, math.nan, math.inf]),
            "type": self.choice(
                ["movie", "movie", "movie", "tv_show", "Movie", "", "t" * 101]
            ),
            "full_name": self.choice(NAMES),
            "role": self.choice(ROLE_NAMES),
            **{
                f"{table}_id": self.some_id(table)
                for table in ("film_work", "genre", "person")
            },
            **{name: self.time() for name in ("creation_date", "created", "modified")},
        }

    def sequels(self, existing_credits: list[dict]) -> list[dict]:
        """Generate extra credits so that some films share most of their cast and crew."""
        shared_person_ids = self.ids["person"][:5]
        return [
            {
                **self.choice(existing_credits),
                "id": self.new_id(),
                "film_work_id": film_id,
                "person_id": person_id,
            }
            for film_id in self.ids["film_work"][10:24]
            for person_id in self.sample(shared_person_ids, self.randint(3, 5))
        ]

    def people(self) -> list:
        entries = [
            {"id": self.maybe(self.contested_id("person")), "name": self.maybe(name)}
            for name in self.several(NAMES)
        ]
        return [self.maybe(entry, 0.9) for entry in entries + entries[:1]]

    def document(self, film_id: str) -> dict:
        return {
            "id": film_id,
            "title": self.maybe(self.text()),
            "description": self.maybe(self.text(14)),
            "imdb_rating": self.choice(RATINGS),
            "genres": self.maybe(self.several([*GENRE_NAMES, None])),
            **{name: self.maybe(self.several([*NAMES, None])) for name in NAME_FIELDS},
            **{name: self.maybe(self.people()) for name in PEOPLE_FIELDS},
        }

    def hit(self) -> str | None:
        film_id = self.some_id("film_work")
        source = dict(
            self.sample(sorted(self.document(film_id).items()), self.randint(0, 4))
        )
        edge_cases = [
            None,
            7,
            1e-7,
            "7.5",
            "-2",
            "7.5\n",
            "n/a",
            True,
            [],
            {},
            [[]],
            [7],
            ["x"],
        ]
        edge_cases += [
            [{}],
            {"age": 1},
            [{"id": film_id}],
            [{"id": film_id.upper(), "age": None}],
        ]
        edge_cases += [[{"id": film_id, "name": 7}], [{"ID": film_id}], [[{"age": 1}]]]
        if self.random() < 0.6:
            fields = [
                "id",
                "title",
                "description",
                "imdb_rating",
                "imdb_rating",
                "genres",
                "actors",
            ]
            source[self.choice([*fields, "actors", "budget", "Title"])] = self.choice(
                edge_cases
            )
        envelope = {
            "_index": "old",
            "_id": self.choice(
                [*[film_id] * 12, film_id.upper(), f"{film_id}\n", "abc", "", 7, None]
            ),
            "_source": self.choice(
                [*[source] * 16, None, [source], json.dumps(source)]
            ),
        }
        text = json.dumps(envelope, ensure_ascii=self.random() < 0.7)
        # Simulate corrupt records: JSON that is truncated, duplicated or has trailing content.
        malformed = [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text}}}",
            f"{text} x",
            text * 2,
        ]
        malformed += [f'{text},"more":1', f"{text},"]
        return (
            self.choice(malformed)
            if self.random() < 0.15
            else self.choice([text, f" {text}\n"])
        )

    def feed(self, make_row, count: int) -> list[dict]:
        rows = [{**make_row(), "seq": 7 * i - 20} for i in range(count)]
        rows += self.choices(rows, k=count // 10) + [rows[3]] * 5
        self.shuffle(rows)
        return rows

    def notice(self) -> dict:
        table = self.choice(["film_work", "film_work", "genre", "person"])
        offset = timedelta(
            minutes=5 * self.randint(-15, 15), microseconds=self.randint(0, 1)
        )
        delay = timedelta(seconds=self.choice([0, 1, 60, 60.000001, 200_000]))
        row_id = self.choice(
            [self.ids[table][1], self.ids[table][2], self.ids[table][-1]]
        )
        return {
            "feed": table if self.random() < 0.9 else "Person",
            "id": self.maybe(row_id),
            "modified": SYNCED_TIMESTAMP + offset,
            "arrived": SYNCED_TIMESTAMP + offset + delay,
        }

    def edit(self) -> dict:
        table = self.choice([*CATALOG_TABLES, "film_work"])
        values = {
            "title": self.choice(
                [f"A {self.text()}"] * 8 + [None, "  ", "\t", "🎬" * 255, "x" * 256]
            ),
            "description": self.maybe(self.text(8)),
            "rating": self.choice([*RATINGS, 1.0, 2.0, 3.0, math.nan]),
            "type": self.choice(["movie"] * 8 + ["short", None, "t" * 101]),
            "genres": self.maybe(
                self.several([*GENRE_NAMES, "Comedy", "War", "Noir", None], 2)
            ),
            "name": self.maybe(self.choice([*GENRE_NAMES, "Noir"])),
            "full_name": self.maybe(self.choice(NAMES)),
            "role": self.choice(ROLE_NAMES),
        }
        for parent in ("film_work", "genre", "person"):
            values[f"{parent}_id"] = self.maybe(self.contested_id(parent), 0.95)
        return values | {
            "submitted": RECENT_TIMESTAMP + timedelta(seconds=self.randint(0, 999)),
            "entity": table if self.random() < 0.97 else "studio",
            "op": self.choice(
                [*["insert"] * 6, *["update"] * 7, "delete", "delete", "UPDATE"]
            ),
            "target_id": self.contested_id(table),
            "set_fields": self.maybe(self.several([*values, "budget", None], 7), 0.95),
        }

    def user(self, number: int, user_id: str) -> dict:
        flags = {"is_active": number % 2 == 0, "is_admin": number == 1}
        contact_fields = {
            "email": f"user{number}@example.com",
            "first_name": "",
            "last_name": "Lee",
        }
        return {"id": user_id, **contact_fields, **flags}

    def profile(self) -> dict:
        email = f"user{self.randint(0, 20)}@example.com"
        dirty_emails = [
            None,
            "",
            " ",
            " no-at ",
            email.upper(),
            f"\t{email}\n",
            f"A@B{email}",
        ]
        dirty_emails += [
            email.replace("example", "EXAMPLE"),
            "x" * 250 + email,
            " @ПРИМЕР.test",
        ]
        user_id = self.choice(self.ids["user"])
        return {
            "id": self.choice([*[user_id] * 8, user_id.upper(), "42", None]),
            "email": email if self.random() < 0.7 else self.choice(dirty_emails),
            "first_name": self.maybe(self.choice(NAMES), 0.95),
            "last_name": self.maybe("Lee", 0.95),
            "is_superuser": self.choice([True, False, None]),
            "is_active": self.maybe(self.random() < 0.7),
        }

    def request(self, request_id: int) -> dict:
        endpoints = """api_list admin_films admin_persons api_detail related distance nested match
            phrase fuzzy suggest filter""".split()
        endpoint = endpoints[request_id % len(endpoints)]
        search_terms = [
            *WORDS,
            "",
            None,
            "x",
            "RAM",
            "e",
            " l",
            ":00.12+00",
            "00:00+00",
            "-4",
            "ax2",
        ]
        target_id = self.contested_id(
            "person" if endpoint in ("distance", "nested") else "film_work"
        )
        exact_values = {"admin_films": "movie", "admin_persons": self.choice(NAMES)}
        word = self.choice(WORDS)
        split_pos = self.randint(0, len(word))
        queries = {
            "nested": self.choice([*NAMES, "the", "lee park"]),
            "fuzzy": word[:split_pos]
            + self.choice(["", "x", "xy"])
            + word[split_pos + self.randint(0, 2) :],
            "suggest": word[:split_pos],
        }
        return {
            "request_id": request_id,
            "endpoint": endpoint,
            "terms": self.maybe(self.several(search_terms, 2)),
            "query_text": self.maybe(queries.get(endpoint, self.text()), 0.8),
            "ordering": self.maybe(self.several(SORT_KEYS, 5)),
            "page": self.choice(PAGES),
            "target_id": self.choice(
                [target_id, target_id, target_id.upper(), None, None]
            ),
            "exact_value": self.maybe(exact_values.get(endpoint, self.text(1)), 0.25),
            "genre": self.maybe(self.choice(GENRE_NAMES), 0.25),
            "role": self.choice(ROLE_NAMES),
            "min_rating": self.maybe(self.choice(RATINGS), 0.4),
            "max_rating": self.maybe(self.choice(RATINGS), 0.4),
        }
