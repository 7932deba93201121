"""Each job with a plain-SQL statement must return the same multiset of rows."""

import pytest

from barkeep import jobs
from barkeep.reference_sql import reference_sql
from compare import diff, duckdb_rows, normalise

SQL = reference_sql()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder_name, name):
    import os

    folder = os.path.join(data_root, folder_name)
    df = getattr(jobs, name)(spark, folder)
    cols, want = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    got = normalise(df.collect())
    expected = normalise(want)
    assert got == expected, diff(got, expected)
