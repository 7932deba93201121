"""Named stores keep what was loaded and forget what was dropped."""

from barkeep import jobs
from barkeep.schema import DRINK_COLUMNS


def test_reloading_gives_the_same_recipes(spark, sf001):
    rows = jobs.store_roundtrip(spark, sf001).collect()
    counts = jobs.load_drink_tables(spark, sf001).first()
    assert len(rows) == counts.n_drinks > 0
    assert list(rows[0].asDict())[: len(DRINK_COLUMNS)] == DRINK_COLUMNS
    ids = sorted(i for r in rows for i in r.measurement_ids)
    assert ids == list(range(1, counts.n_measurements + 1))
    for r in rows:
        assert r.measurement_ids == sorted(r.measurement_ids)
        assert len(r.measurement_ids) == len(r.ingredients) == len(r.original_measurements)


def test_a_reset_store_holds_only_what_came_after(spark, sf001):
    got = {r.stage: tuple(r)[1:] for r in jobs.store_reset(spark, sf001).collect()}
    loaded = jobs.load_drink_tables(spark, sf001).first()
    responses = jobs.load_from_responses(spark, sf001).first()
    assert got == {
        "loaded": tuple(loaded)[:3],
        "dropped": (None, None, None),
        "recreated": (0, 0, 0),
        "appended": tuple(responses)[:3],
    }
