"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from omniwh import jobs
from omniwh.plans import reference_sql
from tests import oracle

NAMES = sorted(n[:-len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return oracle.duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return oracle.duck(odd_dir)


def _check(spark, folder, con, name):
    got = oracle.rows_of_spark(getattr(jobs, name)(spark, folder))
    want = oracle.rows_of_sql(con, getattr(reference_sql, name.upper() + "_SQL"))
    only_spark, only_sql = oracle.diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
    assert len(got) == len(want)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, duck_small, name):
    _check(spark, small_dir, duck_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, duck_odd, name):
    _check(spark, odd_dir, duck_odd, name)


@pytest.mark.parametrize("name", ["revenue_daily_by_channel", "daily_units_sold", "dim_date",
                                  "checkout_receipts", "search_receipts"])
def test_days_do_not_depend_on_the_session_zone(spark, small_dir, duck_small, name):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kuala_Lumpur")
    try:
        _check(spark, small_dir, duck_small, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
