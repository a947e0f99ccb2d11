"""Reports compared with plain SQL run in DuckDB over the same tables."""

import pytest

from eventloom.plans import  reports
from tests.conftest import tables
from tests.helpers import diff, duck, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_within_days_keeps_one_newest_row(spark, scale):
    folder = tables(scale)
    got = rows_of(reports.dedup_within_days(spark, folder))
    newest = sql_rows(duck(folder), reports.NEWEST_WITHIN_DAYS_SQL)
    assert set(map(repr, got)) <= set(map(repr, newest))
    assert sorted(repr(r[:2]) for r in got) == sorted({repr(r[:2]) for r in newest})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repo_daily_stats_within_error(spark, scale):
    folder = tables(scale)
    got = {(r[0], r[1]): r for r in rows_of(reports.repo_daily_stats(spark, folder))}
    want = {(r[0], r[1]): r for r in sql_rows(duck(folder), reports.REPO_DAILY_STATS_SQL)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:8] == row[:8]
        exact, approx = row[8], got[key][8]
        assert abs(approx - exact) <= max(1, 0.05 * exact)
