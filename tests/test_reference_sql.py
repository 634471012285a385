"""Each job with reference SQL returns exactly what the SQL returns (DuckDB)."""

import pytest

from rentscope.plans import jobs, reference_sql
from tests.helpers import duck, rows_of_spark, rows_of_sql

SQL = reference_sql.all_sql()


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


def compare(spark, data_dir, con, name):
    df = getattr(jobs, name)(spark, data_dir)
    got = rows_of_spark(df)
    want = rows_of_sql(con, SQL[name], df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{name}: {len(diff)} differing rows, first: {diff[:3]}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf_mid, con, name):
    compare(spark, sf_mid, con, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    compare(spark, odd_dir, odd_con, name)
