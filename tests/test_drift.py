from reelfold.operators.drift import detect_index_drift
from reelfold.plans.scratch import materialize
from reelfold.schemas import DOCUMENT_SCHEMA
from tests.made_up import make_arrow_table, uid


def test_drift_detection_shuffles_hashes_and_detects_small_differences(
    spark, as_if_large, plan_of
):
    cases = [
        ("title", None, ""),
        ("genres", ["a", "b"], ['a","b']),
        ("genres", [""], []),
        ("actors", [{"id": "a", "name": None}], [{"id": None, "name": "a"}]),
        ("genres", ["b", None, "a", "b"], ["a", "b"]),
        ("actors", None, []),
    ]
    rows_by_side = [
        [{"id": uid(i), case[0]: case[side]} for i, case in enumerate(cases)]
        for side in (1, 2)
    ]
    dfs = [
        spark.createDataFrame(make_arrow_table("movies_index", rows), DOCUMENT_SCHEMA)
        for rows in rows_by_side
    ]
    drift_df = detect_index_drift(*map(materialize, dfs))
    _, *shuffle_subplans = plan_of(drift_df).split("Exchange")
    assert len(shuffle_subplans) == 2 and all(
        "sha2" in subplan for subplan in shuffle_subplans
    )
    stale_fields_by_id = {row.id: row.stale_fields for row in drift_df.collect()}
    assert stale_fields_by_id == {
        uid(i): [field] for i, (field, _, _) in enumerate(cases[:4])
    }
