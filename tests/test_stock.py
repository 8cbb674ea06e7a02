"""Stock jobs against SQL statements of their results, and the daily summary's reloads."""

import datetime as dt

import pytest
from frostline.plans import stock
from frostline.testing import check_against_sql, duckdb_views

CASES = [(stock.item_count_rolling_job, stock.ITEM_COUNT_ROLLING_SQL), (stock.stock_roll_forward_job, stock.STOCK_ROLL_FORWARD_SQL)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql):
    folder = sf_dir.replace("sf0.01", name)
    assert check_against_sql(job(spark, folder), duckdb_views(folder), sql) == []
