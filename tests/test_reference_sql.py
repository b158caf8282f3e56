"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from ordertide.plans.catalog import JOBS
from ordertide.plans.sql import reference_sql
from tests.compare import duck_rows, spark_rows
from tests.conftest import duck, sf_dir

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sf", ["0.01"])
def test_job_matches_reference_sql(spark, name, sf):
    d = sf_dir(sf)
    df = JOBS[name](spark, d)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck(d), SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
