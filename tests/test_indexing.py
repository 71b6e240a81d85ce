"""Test index loads and syncs across crashes, reruns and source changes between runs."""

from contextlib import contextmanager

import pytest
from reelfold.jobs.editing.catalog import (
    apply_film_edits,
    apply_link_edits,
    delete_cascade,
)
from reelfold.jobs.index.extracting import diff_snapshots
from reelfold.jobs.index.syncing import sync_affected
from tests.made_up import (
    RECENT_TIMESTAMP,
    credits,
    edit,
    film,
    genre,
    genre_links,
    person,
    uid,
    write_tables,
)

TABLES_BEFORE = {
    "film_work": [film(1, "The Ocean's Stars", rating=8.6), film(2), film(3), film(4)],
    "genre": [genre(1, "Action"), genre(2, "Drama")],
    "person": [person(1, "Ann Lee"), person(2, "Ann Lee"), person(3, "Bo Park")],
    "genre_film_work": genre_links((1, 1), (1, 1), (1, 2), (2, 2), (3, 9), (5, 2)),
    "person_film_work": credits(
        (1, 2, "actor"),
        (1, 1, "actor"),
        (1, 1, "actor"),
        (1, 3, "writer"),
        (3, 3, "Actor"),
    ),
}
TABLES_AFTER = TABLES_BEFORE | {
    "film_work": [
        *TABLES_BEFORE["film_work"],
        *[film(number, "New", RECENT_TIMESTAMP) for number in (5, 6, 7, 8)],
    ],
    "genre": [genre(1, "Heist", RECENT_TIMESTAMP), genre(2, "Drama")],
    "person": [*TABLES_BEFORE["person"][:2], person(3, "Bo Roe", RECENT_TIMESTAMP)],
}


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_at(owner, method: str):
    def raise_crash(*_):
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, raise_crash)
        yield


def collect_id_numbers(documents_df) -> list[int]:
    return sorted(int(row.id[-12:], 16) for row in documents_df.collect())


def test_reverted_link_reassignment_reindexes_both_films(spark, tmp_path):
    link_updates = [
        edit(seq, "person_film_work", "update", 0, film_work_id=uid(number))
        for seq, number in enumerate([4, 1, 77])
    ]
    edits = [*link_updates, edit(5, "film_work", "delete", 2)]
    indexed_docs = [{"id": uid(number)} for number in (2, 3)]
    input_dir = write_tables(
        tmp_path / "in", **TABLES_BEFORE, catalog_edits=edits, movies_index=indexed_docs
    )
    apply_film_edits(spark, input_dir, str(tmp_path / "films"))
    apply_link_edits(spark, input_dir, str(tmp_path / "links"))
    index_df = sync_affected(
        spark, input_dir, f"{tmp_path / 'films'},{tmp_path / 'links'}"
    )
    assert (
        collect_id_numbers(index_df),
        collect_id_numbers(index_df.filter("rebuilt")),
    ) == ([1, 3, 4], [1, 4])
