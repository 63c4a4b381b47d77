"""Loyalty analyses on the programme's small published example, against answers worked out by hand.

Three customers, three products and two members; the sales include two identical pairs
(same customer, date and product), which must count twice.
"""

from __future__ import annotations

import datetime as dt

import pytest

from trellis.plans.loyalty import analysis

D = dt.date

SALES = [
    ("A", D(2021, 1, 1), 1),
    ("A", D(2021, 1, 1), 2),
    ("A", D(2021, 1, 7), 2),
    ("A", D(2021, 1, 10), 3),
    ("A", D(2021, 1, 11), 3),
    ("A", D(2021, 1, 11), 3),
    ("B", D(2021, 1, 1), 2),
    ("B", D(2021, 1, 2), 2),
    ("B", D(2021, 1, 4), 1),
    ("B", D(2021, 1, 11), 1),
    ("B", D(2021, 1, 16), 3),
    ("B", D(2021, 2, 1), 3),
    ("C", D(2021, 1, 1), 3),
    ("C", D(2021, 1, 1), 3),
    ("C", D(2021, 1, 7), 3),
]
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))]


@pytest.fixture(scope="module")
def tables(spark):
    sales = spark.createDataFrame(SALES, "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame(MENU, "product_id int, product_name string, price int")
    members = spark.createDataFrame(MEMBERS, "customer_id string, join_date date")
    return sales, menu, members


@pytest.fixture(scope="module")
def wide(tables):
    return analysis.wide_sales(*tables)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_wide_sales(wide):
    rows = wide.collect()
    assert len(rows) == 15
    assert sum(r.member == "Y" for r in rows) == 7


def test_spend_and_visits(wide):
    assert _rows(analysis.total_spent(wide)) == [("A", 76), ("B", 74), ("C", 36)]
    assert _rows(analysis.visit_days(wide)) == [("A", 4), ("B", 6), ("C", 2)]


def test_first_top_and_favourite_items(wide):
    assert _rows(analysis.first_items(wide)) == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]
    assert _rows(analysis.top_item(wide)) == [("ramen", 8)]
    assert _rows(analysis.favourite_items(wide)) == [
        ("A", "ramen", 3),
        ("B", "curry", 2),
        ("B", "ramen", 2),
        ("B", "sushi", 2),
        ("C", "ramen", 3),
    ]


def test_purchases_around_joining(tables):
    assert _rows(analysis.first_after_join(*tables)) == [("A", "curry"), ("B", "sushi")]
    assert _rows(analysis.last_before_join(*tables)) == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]
    assert _rows(analysis.last_before_join(*tables, as_written=True)) == [("A", "curry"), ("A", "sushi"), ("B", "curry")]
    assert _rows(analysis.spend_before_join(*tables)) == [("A", 2, 25), ("B", 3, 40)]


def test_points(tables):
    sales, menu, members = tables
    assert _rows(analysis.points(sales, menu)) == [("A", 860), ("B", 940), ("C", 360)]
    assert _rows(analysis.promo_points(sales, menu, members)) == [("A", 1370), ("B", 820)]


def test_member_ranking(tables):
    ranked = analysis.member_ranking(*tables).collect()
    by_customer = {}
    for r in sorted(ranked, key=lambda r: (r.customer_id, r.order_date, r.ranking is not None, r.ranking or 0)):
        by_customer.setdefault(r.customer_id, []).append(r.ranking)
    assert by_customer == {
        "A": [None, None, 1, 2, 3, 3],
        "B": [None, None, None, 1, 2, 3],
        "C": [None, None, None],
    }
