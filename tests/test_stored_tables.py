from pathlib import Path

import pytest

from reelfold.schemas import struct
from reelfold.sources.cursors import INITIAL_CURSOR, Cursor, CursorStore
from tests.made_up import OLD_TIMESTAMP


def test_cursors_round_trip_with_microsecond_precision(spark, tmp_path):
    CursorStore(spark, str(tmp_path)).save(
        {"genre": Cursor(OLD_TIMESTAMP, "a"), "person": INITIAL_CURSOR}
    )
    reopened = CursorStore(spark, str(tmp_path), start=Cursor.end_of(OLD_TIMESTAMP))
    assert (reopened["genre"], reopened["person"]) == (
        Cursor(OLD_TIMESTAMP, "a"),
        INITIAL_CURSOR,
    )
    assert "film_work" not in reopened and reopened["film_work"] == Cursor.end_of(
        OLD_TIMESTAMP
    )
