"""The greatest values with all their ties."""

import pytest
from pyspark.sql import functions as F

from barkeep.operators.reports import with_top_ranks


@pytest.mark.parametrize("values", [[5] * 300, [1, 2, 3], [9, 9, 7, 7, 7, 1, None], [None], []])
@pytest.mark.parametrize("k", [1, 3])
def test_every_tie_is_kept(spark, values, k):
    rows = spark.createDataFrame([(v,) for v in values], "v int").withColumn("extra", F.lit("x"))
    known = [v for v in values if v is not None]
    want = sorted((v, 1 + sum(w > v for w in known)) for v in known if sum(w > v for w in known) < k)
    assert sorted((r.v, r["rank"]) for r in with_top_ranks(rows, "v", k).collect()) == want
