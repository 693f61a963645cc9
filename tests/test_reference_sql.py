"""Every job with reference SQL returns the same rows, columns and types as that SQL in DuckDB,
on the sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir
from wattline.plans import analytics, feeds, history
from wattline.plans.reference_sql import reference_sql

JOBS = {}
for module in (analytics, feeds, history):
    for name in reference_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_sql_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_sql(spark, folder, name):
    root, con = folder
    df = JOBS[name](spark, root)
    rel = con.sql(reference_sql()[name])
    assert [f.name for f in df.schema.fields] == rel.columns
    assert_same_rows(df.collect(), rel.fetchall(), f"{name} in {root}")
