"""Percentiles, statements and rankings with answers worked out by hand or by numpy; all rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from trellis.plans.delivery.couriers import runner_leaderboard
from trellis.plans.epidemic.series import weekly_incidence
from trellis.plans.loyalty.statements import points_statement
from trellis.plans.property.market import median_price


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_statement_carries_its_balance_over_months(spark):
    day = dt.date.fromisoformat
    sales = [(1, "2024-01-31", 2), (1, "2024-02-01", 2), (1, "2024-02-07", 2), (1, "2024-02-08", 2), (1, "2024-02-08", 1), (1, "2024-04-01", 9), (1, "2024-05-05", 2), (1, "2024-05-05", 2), (3, "2024-01-01", 2)]
    found = points_statement(
        spark.createDataFrame([(c, day(d), p) for c, d, p in sales], "customer_id long, order_date date, product_id int"),
        spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15)], "product_id int, product_name string, price int"),
        spark.createDataFrame([(1, day("2024-02-01")), (2, day("2024-01-01"))], "customer_id long, join_date date"),
    )
    assert _rows(found) == [(1, day("2024-01-31"), 150, 150), (1, day("2024-02-29"), 950, 1100), (1, day("2024-05-31"), 300, 1400)]


def test_weeks_are_calendar_days_whether_or_not_rows_exist(spark):
    first = dt.date(2021, 1, 1)
    cases = {0: 70.0, 1: None, 6: 30.0, 7: 10.0, 13: -5.0, 14: 40.0, 40: None}
    rows = [("Here", "X", first + dt.timedelta(d), 1000.0, c) for d, c in cases.items()] + [("Group", None, first, 1.0, 1.0)]
    found = weekly_incidence(spark.createDataFrame(rows, "location string, continent string, date date, population double, new_cases double"))
    got = {(r.date - first).days: tuple(None if x is None else round(x, 6) for x in tuple(r)[2:]) for r in found.collect()}
    assert got == {
        0: (70.0, 7000.0, None), 1: (70.0, 7000.0, None), 6: (100.0, 10000.0, None), 7: (40.0, 4000.0, -42.857143),
        13: (5.0, 500.0, -95.0), 14: (35.0, 3500.0, -12.5), 40: (None, None, None),
    }


def test_couriers_rank_by_punctuality_then_rating(spark):
    runners = spark.sql("select id as runner_id, date'2021-01-02' as registration_date from range(1, 7) union all select 9, date'2021-01-20'")
    base = "timestamp_ntz'2021-02-01 10:00:00'"
    # Runners 1 and 2 tie, 3 is late, 4 has no promise and 5 only a cancelled order.
    runs = [(1, 1, 10.0, 30, None), (2, 2, 10.0, 30, None), (3, 3, 5.0, 31, None), (4, 4, None, 0, None), (5, 5, None, None, "Cancelled")]
    runs = spark.createDataFrame(runs, "order_id long, runner_id long, distance double, duration int, cancellation string").selectExpr("*", f"{base} as pickup_time")
    ratings = spark.createDataFrame([(1, 4), (1, 4), (2, 4), (3, 5), (5, 1)], "order_id long, rating int").selectExpr("order_id", f"{base} + interval 30 minutes as promised_time", "rating")
    found = {r.runner_id: tuple(r)[1:] for r in runner_leaderboard(runners, runs, ratings).collect()}
    assert found == {
        1: (1, 1, 1.0, 20.0, 4.0, 1), 2: (1, 1, 1.0, 20.0, 4.0, 1), 3: (1, 1, 0.0, pytest.approx(300 / 31), 5.0, 3), 4: (1, 1, None, None, None, 4),
        5: (1, 0, None, None, None, 4), 6: (1, 0, None, None, None, 4), 9: (3, 0, None, None, None, 1),
    }


def test_median_price_counts_sales_without_a_price(spark):
    rows = [("A", None, 100.0, 1.0), ("A", None, 300.0, 1.0), ("A", None, 300.0, 0.0), ("A", None, None, 2.0), ("A", "x", 5.0, None), ("B", "x", 8.0, 2.0)]
    found = median_price(spark.createDataFrame(rows, "land_use string, tax_district string, sale_price double, acreage double"))
    assert _rows(found) == [("A", "x", 1, 0, None), ("A", None, 4, 2, 200.0), ("B", "x", 1, 1, 4.0)]
