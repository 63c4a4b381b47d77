"""Metric views on a small star whose answers are worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from trellis.plans.app import views
from trellis.plans.app.star import Star, star_load
from trellis.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def star(spark):
    """Three made-up users; the step ``unbox`` stands at two places of the tutorial.

    ``a`` finishes both step names, ``b`` only the first, and ``c`` never launches.
    """
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    return Star(
        dim_users=table([("a", "ios"), ("b", "ios"), ("c", "android")], "usr_id string, platform string").selectExpr("*", "date'2026-03-01' as install_date"),
        dim_ftue_steps=table([(1, "scan", 1), (2, "unbox", 2), (3, "unbox", 3)], "ftue_step_id int, ftue_steps string, action_order int"),
        fact_sessions=table(
            [("a", 1, "2026-03-02 09:00:00", 60), ("a", 2, "2026-03-02 10:00:00", 40), ("b", 1, "2026-03-08 09:00:00", 30)],
            "usr_id string, session_id int, t string, time_spent int",
        ).selectExpr("usr_id", "session_id", "cast(t as timestamp_ntz) as event_time", "time_spent"),
        fact_ftue=table(
            [("a", "scan", "start"), ("a", "scan", "finish"), ("a", "unbox", "finish"), ("b", "scan", "start"), ("b", "scan", "finish")],
            "usr_id string, ftue_steps string, ftue_stage string",
        ),
        fact_toy_unlock=table([("a", "Robot")], "usr_id string, toy_name string"),
    )


def test_funnel_shares_are_of_all_installs(star):
    got = {r[0]: tuple(r[1:]) for r in views.funnel_conversion(star).collect()}
    assert got == {"Install": (3, 100.0), "Launch": (2, 66.67), "FTUE Start": (2, 66.67), "FTUE Finish": (2, 66.67), "Toy Unlock": (1, 33.33)}


def test_completion_counts_step_names_or_places(star):
    """Two names stand at three places, so nobody completes the tutorial by places."""
    by_name = {tuple(r)[:3] for r in views.retention_by_ftue(star).collect()}
    by_place = {tuple(r)[:3] for r in views.retention_by_ftue(star, as_written=True).collect()}
    assert by_name == {(1, 1, 1), (7, 0, 1)}
    assert by_place == {(1, 0, 1), (7, 0, 1)}


def test_user_features_cover_users_without_launches(star):
    features = {r.usr_id: tuple(r)[1:] for r in views.user_features(star).collect()}
    assert features == {"a": (2, 100, 1, 1), "b": (0, 0, 0, 0), "c": (0, 0, 0, 0)}
    assert {r.ftue_completed_flag for r in views.user_features(star, as_written=True).collect()} == {0}


@pytest.fixture(scope="module")
def busy(spark):
    """Three made-up users: ``a`` and ``b`` on ios, ``c`` without a platform and without sessions."""
    def table(rows, schema, *times):
        df = spark.createDataFrame(rows, schema)
        return df.withColumns({c: df[c].cast(kind) for c, kind in times})

    users = [("a", "ios", "2026-03-01"), ("b", "ios", "2026-03-01"), ("c", None, "2026-03-02")]
    sessions = [
        ("a", 1, "2026-03-01 09:10:00", 60), ("a", 2, "2026-03-01 09:50:00", 40), ("a", 3, "2026-03-08 23:59:59", 30),
        ("b", 1, "2026-03-01 09:00:00", 20), ("b", 2, "2026-03-02 10:00:00", 0), ("b", 3, "2026-03-15 10:00:00", 5), ("b", 4, "2026-03-16 10:00:00", 9), ("b", 5, "2026-02-28 10:00:00", 9),
    ]
    steps = [("a", "scan", "start", "2026-03-01 09:00:00"), ("a", "scan", "start", "2026-03-01 08:00:00"), ("a", "scan", "finish", "2026-03-01 10:00:00"), ("b", "scan", "finish", "2026-03-01 11:00:00")]
    toys = [("a", "Bear", 1, "2026-03-01 00:01:30"), ("a", "Robot", 2, "2026-03-05 00:00:00"), ("b", "Bear", 4, "2026-02-28 23:59:00")]
    return Star(
        dim_users=table(users, "usr_id string, platform string, install_date string", ("install_date", "date")),
        dim_ftue_steps=table([(1, "scan", 1)], "ftue_step_id int, ftue_steps string, action_order int"),
        fact_sessions=table(sessions, "usr_id string, session_id int, event_time string, time_spent int", ("event_time", "timestamp_ntz")),
        fact_ftue=table(steps, "usr_id string, ftue_steps string, ftue_stage string, event_time string", ("event_time", "timestamp_ntz")),
        fact_toy_unlock=table(toys, "usr_id string, toy_name string, toy_amount int, event_time string", ("event_time", "timestamp_ntz")),
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


DAYS = [("a", 0, 2, 100), ("a", 7, 1, 30), ("b", 0, 1, 20), ("b", 1, 1, 0), ("b", 14, 1, 5)]


def test_days_count_from_the_install(busy):
    daily = views.daily_sessions(busy.dim_users, busy.fact_sessions)
    assert _rows(daily) == DAYS
    assert _rows(views.sessions_week1(busy.dim_users, busy.fact_sessions)) == [r for r in DAYS if r[1] < 7]
    assert _rows(views.avg_session_length(daily)) == [(user, day, time / n) for user, day, n, time in DAYS]


def test_tutorial_steps_run_from_first_start_to_last_finish(busy):
    got = {r.usr_id: (r.start_time and r.start_time.hour, r.finish_time.hour) for r in views.ftue_progress(busy.fact_ftue).collect()}
    assert got == {"a": (8, 10), "b": (None, 11)}


def test_toys_of_every_user(busy):
    assert _rows(views.toy_unlock_summary(busy.dim_users, busy.fact_toy_unlock)) == [("a", 2, 90, 1.5), ("b", 1, -60, 4.0), ("c", 0, None, None)]


def test_retention_divides_by_the_cohort_or_by_the_returners(busy):
    fixed = {tuple(r)[1:] for r in views.retention_cohort(busy.dim_users, busy.fact_sessions).collect()}
    written = {tuple(r)[1:] for r in views.retention_cohort(busy.dim_users, busy.fact_sessions, as_written=True).collect()}
    assert fixed == {(1, 1, 2, 50.0), (7, 1, 2, 50.0), (14, 1, 2, 50.0)}
    assert written == {(1, 1, 1, 100.0), (7, 1, 1, 100.0), (14, 1, 1, 100.0)}


def test_platforms_average_toys_per_user_or_per_active_day(busy):
    daily = views.daily_sessions(busy.dim_users, busy.fact_sessions)
    parts = busy.dim_users, daily, views.avg_session_length(daily), views.toy_unlock_summary(busy.dim_users, busy.fact_toy_unlock)
    length = (50 + 30 + 20 + 0 + 5) / 5
    assert _rows(views.platform_comparison(*parts)) == [("ios", 2, 6, 155, length, 1.5), (None, 1, None, None, None, 0.0)]
    # Two days of two toys and three days of one: 7 / 5, cut to a whole number.
    assert _rows(views.platform_comparison(*parts, as_written=True)) == [("ios", 2, 6, 155, length, 1), (None, 1, None, None, None, 0)]


def test_the_heat_map_counts_sessions_or_bare_numbers(busy):
    sunday_nine = lambda df: {(r.weekday, r.hour_of_day): r.session_count for r in df.collect()}[1, 9]
    assert sunday_nine(views.hourly_heatmap(busy.fact_sessions)) == 3
    assert sunday_nine(views.hourly_heatmap(busy.fact_sessions, as_written=True)) == 2


def test_views_are_published_with_their_row_counts(spark, busy):
    counts = {r.view_name: r.row_count for r in views.publish_views(spark, busy).collect()}
    assert counts == {
        "sessions_week1": 3, "ftue_progress": 2, "retention_cohort": 3, "funnel_conversion": 5, "daily_sessions": 5, "avg_session_length": 5,
        "toy_unlock_summary": 3, "retention_by_ftue": 3, "platform_comparison": 2, "hourly_heatmap": 5, "user_features": 3,
    }
    assert {name: df.count() for name, df in views.metrics(busy).items()} == {f"app_{name}": n for name, n in counts.items()}


def test_metrics_read_the_session_facts_only_for_the_heatmap(spark):
    """Sessions are summed by user and date once; the other metrics start from those sums."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"
    raw = {
        "installs": [("a", "ios", "2026-03-02 08:00:00")],
        "launch_resume": [("a", 1, "2026-03-03 08:00:00", None, 6, None), ("a", 2, "2026-03-09 08:00:00", None, 4, None)],
        "ftue": [("a", "scan", "finish", 1, "2026-03-02 08:06:00", 0)],
        "toy_unlock": [("a", 1, "2026-03-02 08:08:00", 1, "Robot", None, True, None)],
    }
    star = star_load(spark, *[spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in raw.items()], target)
    found = views.metrics(star)
    assert {name for name, df in found.items() if any("/fact_sessions/" in path for path in df.inputFiles())} == {"app_hourly_heatmap"}
    assert [tuple(r) for r in found["app_sessions_week1"].collect()] == [("a", 1, 1, 6)]
    assert sorted(map(tuple, found["app_daily_sessions"].collect())) == [("a", 1, 1, 6), ("a", 7, 1, 4)]
    assert [tuple(r) for r in found["app_user_features"].collect()] == [("a", 1, 6, 1, 1)]
