"""A fetch from stored answers, and its load into a store that already holds tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

import plain
from barkeep import jobs
from barkeep.sources.tables import read_table


def _answers(spark, folder):
    """Per key: status, body and the drinks array, None where there is nothing usable."""
    out = {}
    for r in sorted(read_table(spark, folder, "search_replies").collect(), key=lambda r: -r.reply_id):
        came = r.status is not None and (r.delay_ms or 0) <= 10_000
        try:
            whole = json.loads(r.body, parse_int=str, parse_float=str) if came and r.status == 200 else None
        except (TypeError, ValueError):
            whole = None
        drinks = whole.get("drinks", 0) if isinstance(whole, dict) else 0
        drinks = [] if drinks is None else drinks
        out[r.search_key] = (r.status if came else None, r.body if came else None, drinks if isinstance(drinks, list) else None)
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_key_is_requested_once(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = [(key, status, "failed" if drinks is None else "ok" if drinks else "empty", len(drinks or []), body)
            for key, (status, body, drinks) in _answers(spark, folder).items()]
    got = jobs.keyed_fetch_replay(spark, folder)
    assert got.columns == ["search_key", "status", "verdict", "n_records", "body"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_only_the_new_run_is_left(spark, sf001):
    """Ids, order and lines as a plain load of the answers gives them."""
    want, names, line = {}, {}, 0
    for key, (_, _, drinks) in sorted(_answers(spark, sf001).items(), key=lambda a: a[0].encode()):
        for drink in drinks or []:
            record = {f: drink.get(f) for f in [*plain.RECORD_FIELDS]}
            drink_id = plain.drink_id(record)
            if drink_id is None or drink_id in want:
                continue
            lines = []
            for name, amount in plain.slots(record):
                line += 1
                lines.append((line, names.setdefault(name, len(names) + 1), name, amount))
            want[drink_id] = (record["strDrink"], lines)
    store = jobs._new_store(spark)
    rows = jobs.fetch_into_named_store(spark, sf001, store).collect()
    got = {r.drink_id: (r.drink_name, list(zip(r.measurement_ids, r.ingredient_ids, r.ingredients, r.original_measurements, strict=True)))
           for r in rows}
    assert got == want and len(rows) == len(want) > 0
    assert store.sizes() == {"n_drinks": len(want), "n_ingredients": len(names), "n_measurements": line}
    failed = spark.read.parquet(f"{store.root}/fetches/*/failed_keys")
    assert failed.where(F.col("search_key").isNotNull()).count() == sum(a[2] is None for a in _answers(spark, sf001).values())
