"""The scheduled chain: days follow one another, nothing new changes nothing, and a failed run is made up for.
All ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import compare, duckdb_result
from fixtures import change, feed, image, order
from tributary import schemas
from tributary.plans import schedule
from tributary.sources.store import empty_table


def customer(seq, region, arrived):
    return change(seq, "INSERT", "shop-customers", "CustomerID", "C1", image(CustomerID="C1", Name="Ann", Region=region), arrived=arrived)


def at(day, rows):
    """``rows`` as they would be if they had arrived on that day of March."""
    arrived = dt.datetime(2024, 3, day, 12)
    return [(*row[:4], arrived, arrived, *row[6:]) for row in rows]


DAYS = [
    at(10, [customer(1, "East", None or dt.datetime(2024, 3, 10)), order(2, "INSERT", "O1", "C1", "2024-03-10 09:00:00", 100)]),
    at(11, [customer(3, "West", dt.datetime(2024, 3, 11)), order(9, "INSERT", "O2", "C1", "2024-03-11 09:00:00", 30)]),
    # A later run wins even with a smaller sequence number.
    at(15, [order(5, "MODIFY", "O2", "C1", "2024-03-12 09:00:00", 40), order(5, "MODIFY", "O2", "C1", "2024-03-12 09:00:00", 40)]),
]
#: O1 keeps the region of its own run.  On the 15th the window starts on the 12th, so the row of the 11th stays as it was.
EXPECTED = {("2024-03-10", "East", 100.0), ("2024-03-11", "West", 30.0), ("2024-03-12", "West", 40.0)}


def chain(spark, root):
    return schedule.Chain(spark, str(root), {}, empty_table(spark, schemas.DAILY_SALES))


def sales(found):
    return {(str(r.order_date), r.region, r.total_revenue) for r in found.mart().collect()}


def test_each_run_goes_on_where_the_last_one_stopped(spark, scratch):
    changes = [row for day in DAYS for row in day]
    found = chain(spark, scratch)
    assert found.catch_up(feed(spark, DAYS[0])) == [dt.date(2024, 3, 10)]
    assert found.catch_up(feed(spark, changes)) == [dt.date(2024, 3, 11), dt.date(2024, 3, 15)]
    assert sales(found) == EXPECTED
    assert found.raw_log("orders").count() == 4
    versions = found.state.table("orders").versions()
    assert found.catch_up(feed(spark, changes)) == []
    assert found.state.table("orders").versions() == versions and sales(found) == EXPECTED


def test_a_failed_run_is_repeated_as_a_whole(spark, scratch, monkeypatch):
    changes = feed(spark, [row for day in DAYS for row in day])
    found = chain(spark, scratch)
    found.catch_up(feed(spark, DAYS[0]))
    refresh = schedule.refresh_gold

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(schedule, "refresh_gold", fail)
    with pytest.raises(OSError):
        found.catch_up(changes)
    assert found.runs.read().count() == 1
    monkeypatch.setattr(schedule, "refresh_gold", refresh)
    found.catch_up(changes)
    assert sales(found) == EXPECTED
    assert found.raw_log("orders").count() == 4


def test_matches_sql(spark, odd_tables):
    problems = compare(schedule.scheduled_daily_runs(spark, odd_tables), duckdb_result(schedule.SCHEDULED_DAILY_RUNS_SQL, odd_tables))
    assert not problems, problems
