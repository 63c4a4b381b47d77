"""Monthly star refresh on made-up exports: it must end where one load of everything ends."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from trellis.plans.app import refresh, star
from trellis.sources.tables import SCHEMAS

MARCH, APRIL, MAY = (dt.date(2026, m, 1) for m in (3, 4, 5))

# ``late`` plays in March and installs in April; ``never`` has no install at all.
ROWS = {
    "installs": [("a", "ios", "2026-03-02 08:00:00"), ("a", "android", "2026-04-02 08:00:00"), ("late", "ios", "2026-04-05 09:00:00"), ("x", "ios", "no time"), (None, "ios", "2026-03-01 08:00:00")],
    "launch_resume": [
        ("a", 1, "2026-03-02 08:05:00", None, 60, None),
        ("a", 1, "2026-04-02 08:05:00", None, 99, None),
        ("a", 2, "2026-03-03 08:05:00", None, None, None),
        ("a", 2, "2026-04-03 08:05:00", None, 50, None),
        ("a", 3, "2026-04-04 08:05:00", None, 10, 5),
        ("a", 3, "2026-04-04 08:05:00", None, 10, 5),
        ("late", 1, "2026-03-20 08:00:00", None, 7, None),
        ("late", 1, "2026-05-20 08:00:00", None, 8, None),
        ("late", 2, "2026-05-21 08:00:00", None, 9, None),
        ("never", 1, "2026-03-20 08:00:00", None, 7, None),
        ("a", None, "2026-05-01 00:00:00", None, 7, None),
    ],
    "ftue": [
        ("a", "scan", "Start", 1, "2026-03-02 08:06:00", 0),
        ("a", "scan", "start ", 1, "2026-04-02 08:06:00", 0),
        ("a", "unbox", "finish", 2, "2026-04-02 08:07:00", 9),
        ("late", "scan", "start", 1, "2026-03-20 08:06:00", 0),
        ("late", None, "start", 1, "2026-03-20 08:06:00", 0),
    ],
    "toy_unlock": [("a", 1, "2026-03-02 08:08:00", 1, "Robot", None, True, None), ("a", 1, "2026-05-02 08:08:00", 1, "Robot", None, True, None), ("late", 1, "2026-05-02 08:08:00", 2, "Bear", "scan", False, "x")],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}


def _tables(loaded: star.Star) -> dict[str, list]:
    drop = {"dim_ftue_steps": "ftue_step_id"}
    return {name: sorted(map(tuple, getattr(loaded, name).drop(drop.get(name, "")).collect()), key=repr) for name in star.STAR_TABLES}


def _export(raw, month):
    return {name: df.where(refresh.export_month(name) == month) for name, df in raw.items()}


def test_loading_by_month_ends_where_one_load_ends(spark, raw):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    added = {(r.load_month, r.table_name): r.rows_added for r in refresh.load_by_month(spark, raw, f"{root}/monthly").collect()}
    assert _tables(refresh.refreshed_star(spark, f"{root}/monthly")) == _tables(star.star_load(spark, *raw.values(), f"{root}/whole"))
    sessions = {month: added[month, "fact_sessions"] for month in (MARCH, APRIL, MAY)}
    assert sessions == {MARCH: 1, APRIL: 2, MAY: 1}
    assert (added[MARCH, "dim_users"], added[APRIL, "dim_users"], added[MAY, "dim_users"]) == (1, 1, 0)
    assert (added[MARCH, "dim_ftue_steps"], added[APRIL, "dim_ftue_steps"], len(added)) == (2, 1, 15)


def test_an_export_loaded_twice_adds_nothing(spark, raw):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"
    assert refresh.load_export(spark, MARCH, _export(raw, "2026-03-01"), target)
    before = _tables(refresh.refreshed_star(spark, target))
    assert not refresh.load_export(spark, MARCH, _export(raw, "2026-03-01"), target)
    assert _tables(refresh.refreshed_star(spark, target)) == before


def test_an_export_that_failed_half_way_is_loaded_again(spark, raw):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"
    broken = _export(raw, "2026-03-01") | {"toy_unlock": raw["toy_unlock"].selectExpr("*", "raise_error('made up') as x").drop("toy_name").withColumnRenamed("x", "toy_name")}
    with pytest.raises(Exception, match="made up"):
        refresh.load_export(spark, MARCH, broken, target)
    for month in (MARCH, APRIL, MAY):
        assert refresh.load_export(spark, month, _export(raw, str(month)), target)
    assert _tables(refresh.refreshed_star(spark, target)) == _tables(star.star_load(spark, *raw.values(), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/whole"))
