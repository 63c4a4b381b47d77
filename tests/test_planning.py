"""Predictions, forecasts and indexes against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from trellis.plans.app.forget import forget_inactive
from trellis.plans.app.recommend import toy_recommendations
from trellis.plans.app.returning import return_prediction
from trellis.plans.app.star import FACTS, Star, fact_sessions, read_star, star_load
from trellis.plans.delivery.arrival import USUAL_MINUTES, arrival_prediction, peak_load
from trellis.plans.epidemic.forecast import case_forecast
from trellis.plans.loyalty.joining import join_effect
from trellis.plans.property.index import price_index
from trellis.session import saved
from trellis.sources.tables import SCHEMAS

DAY = dt.date.fromisoformat


def test_recommended_toys_equal_those_of_a_full_search(spark):
    rng = np.random.default_rng(5)
    toys = ["Bär", "bear", "Bear", "Zug", "car", "owl ", "owl", "robot", "star", "dino"]
    owned = {f"u{i}": set(rng.choice(toys, rng.integers(1, 7), replace=False, p=np.arange(10, 0, -1) / 55).tolist()) for i in range(60)} | {"all": set(toys), "alone": {"unique"}}
    rows = [(user, toy) for user, has in owned.items() for toy in has for _ in range(2)]
    owners = defaultdict(set)
    for user, toy in rows:
        owners[toy].add(user)
    want = []
    for user, has in owned.items():
        scores = []
        for toy in set(owners) - has:
            best = min((-len(owners[toy] & owners[o]) / len(owners[toy] | owners[o]), o) for o in has)
            if best[0] < 0:
                scores.append((best[0], toy, best[1]))
        want += [(user, i, toy, reason, -minus) for i, (minus, toy, reason) in enumerate(sorted(scores)[:3], 1)]
    found = toy_recommendations(spark.createDataFrame(rows, "usr_id string, toy_name string"), count=3)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_candidate_toys_are_never_shuffled(spark):
    """A player's candidates outnumber the player's toys many times over, so they stay beside the player."""
    found = toy_recommendations(spark.createDataFrame([("a", "owl"), ("a", "car"), ("b", "owl"), ("b", "zug")], "usr_id string, toy_name string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(usr_id" in plan and not re.search(r"hashpartitioning\(usr_id#\d+, other_toy", plan)


def _star(spark, later: int) -> Star:
    """Players who come back if they played on their second day; ``later`` moves held-out users' second week."""
    first = dt.datetime(2026, 5, 1, 9)
    users, sessions = [], []
    for i in range(80):
        held_out = i % 4 == 0
        start = first + dt.timedelta(days=20 if held_out else i % 5)
        users.append((f"u{i}", [None, "ios", "android"][i % 3], start.date()))
        days = [0] * (i % 4) + ([1, 1, 8] if i % 2 or i % 8 == 0 else []) + ([later] if held_out else [])
        sessions += [(f"u{i}", n, start + dt.timedelta(days=d), 30) for n, d in enumerate(days)]
    return Star(
        spark.createDataFrame(users, "usr_id string, platform string, install_date date"),
        None,
        spark.createDataFrame(sessions, "usr_id string, session_id int, event_time timestamp_ntz, time_spent int"),
        spark.createDataFrame([("u1", "finish", first)], "usr_id string, ftue_stage string, event_time timestamp_ntz"),
        spark.createDataFrame([("u1", first)], "usr_id string, event_time timestamp_ntz"),
    )


def test_second_days_foretell_returns_and_later_days_do_not_count(spark):
    found = {r.usr_id: r for r in return_prediction(_star(spark, later=3)).collect()}
    moved = {r.usr_id: r for r in return_prediction(_star(spark, later=14)).collect()}
    assert len(found) == 80 and sum(r.held_out for r in found.values()) == 20
    assert all(moved[u].returned == 1 for u, r in moved.items() if r.held_out)
    assert {u: r.return_probability for u, r in found.items()} == {u: r.return_probability for u, r in moved.items()}
    held_out = [r for r in found.values() if r.held_out]
    assert min(r.return_probability for r in held_out if r.returned) > max(r.return_probability for r in held_out if not r.returned)


def test_without_two_outcomes_to_learn_from_everyone_gets_the_same(spark):
    star = _star(spark, later=3)
    nobody_old = return_prediction(star, held_out_from=DAY("2020-01-01")).collect()
    assert {r.return_probability for r in nobody_old} == {0.5} and len(nobody_old) == 80


def test_inactive_players_leave_every_stored_table(spark):
    raw = {
        "installs": [("old", "ios", "2026-03-02 08:00:00"), ("back", "ios", "2026-03-02 08:00:00"), ("new", None, "2026-05-01 00:00:00"), ("edge", "ios", "2026-04-30 23:59:59")],
        "launch_resume": [("old", 1, "2026-04-30 23:59:59", None, 6, None), ("old", 2, "2026-04-01 08:00:00", None, None, None), ("back", 1, "2026-05-01 00:00:00", None, 6, None), ("who", 1, "2026-03-01 00:00:00", None, 6, None)],
        "ftue": [("old", "scan", "start", 1, "2026-03-02 08:06:00", 0)],
        "toy_unlock": [("back", 1, "2026-03-02 08:08:00", 1, "Robot", None, True, None)],
    }
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"
    star_load(spark, *[spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in raw.items()], target)
    found = {r.table_name: (r.rows_removed, r.rows_kept) for r in forget_inactive(spark, target).collect()}
    assert found == {"dim_users": (2, 2), "dim_ftue_steps": (0, 1), "fact_sessions": (1, 1), "fact_ftue": (1, 0), "fact_toy_unlock": (0, 1)}
    tables = [read_star(spark, target).dim_users, *[spark.read.parquet(f"{target}/{part}{name}") for name in FACTS for part in ("", "rejected/")]]
    assert {r.usr_id for t in tables for r in t.select("usr_id").collect()} == {"back", "new", "who"}
    assert all(r.rows_removed == 0 for r in forget_inactive(spark, target).collect())


def test_loaded_events_are_not_shuffled_to_meet_all_users(spark):
    """Only users without an install are sent to the events, however many users there are."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(5000).selectExpr("sha1(string(id)) as usr_id").write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    launches = spark.createDataFrame([("who", 1, "2026-03-01 00:00:00", None, 6, None)], SCHEMAS["launch_resume"])
    launches = launches.unionByName(users.selectExpr("usr_id", "1 session_id", "'2026-03-01 00:00:00' client_time", "'' event_client_time_local", "6 time_spent", "0 time_between_sessions"))
    plans = []

    def keep(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return saved(rows)

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        loaded, rejected = fact_sessions(launches, users, keep)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
    assert loaded.count() == 5000 and [(r.usr_id, r.failed_rule) for r in rejected.collect()] == [("who", "unknown_user")]


def test_busiest_moments_equal_a_count_of_every_minute(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2026, 1, 1, 22)
    runs = [(int(rng.integers(1, 5)), int(rng.integers(0, 300)), int(rng.integers(0, 90))) for _ in range(60)] + [(9, 60, 60), (9, 120, 30), (9, 60, 200)]
    orders, couriers = defaultdict(int), defaultdict(set)
    for runner, start, minutes in runs:
        for m in range(start, start + minutes):
            orders[m] += 1
            couriers[m].add(runner)
    want = {}
    for hour in {m // 60 for m in orders}:
        here = [m for m in orders if m // 60 == hour]
        want[base + dt.timedelta(hours=hour)] = (max(len(couriers[m]) for m in here), max(orders[m] for m in here), float(sum(len(couriers[m]) for m in here)))
    rows = [(i, r, base + dt.timedelta(minutes=s), d, None) for i, (r, s, d) in enumerate(runs)] + [(98, 1, None, 9, None), (99, 1, base - dt.timedelta(days=1), 9, "Cancelled")]
    found = peak_load(spark.createDataFrame(rows, "order_id long, runner_id long, pickup_time timestamp_ntz, duration int, cancellation string"))
    assert {r.hour_start: tuple(r)[1:] for r in found.collect()} == want


def test_arrivals_are_predicted_from_distance_and_not_from_the_future(spark):
    start = dt.datetime(2026, 3, 1, 18, 0, 30)
    placed = [(i, 1, None, "1, 2", start + dt.timedelta(days=i)) for i in range(60)]

    def predict(extra: int, count: int = 60) -> dict:
        runs = [(i, 1, t + dt.timedelta(minutes=10 + (extra if i > 30 else 0)), float(i % 7), 2 * (i % 7) + 5, None) for i, _, _, _, t in placed[:count]]
        found = arrival_prediction(
            spark.createDataFrame(placed * 2, "order_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz"),
            spark.createDataFrame(runs, "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, cancellation string"),
            spark.createDataFrame([(3, start), (3, start)], "order_id long, promised_time timestamp_ntz"),
        )
        return {r.order_id: r for r in found.collect()}

    found, moved = predict(0), predict(500)
    assert sum(r.held_out for r in found.values()) == 29 and len(found) == 60
    assert all(abs(r.actual_minutes - (2 * (i % 7) + 15)) < 1e-9 and abs(r.predicted_minutes - r.actual_minutes) < 2 for i, r in found.items())
    assert {i: r.predicted_minutes for i, r in moved.items()} == pytest.approx({i: r.predicted_minutes for i, r in found.items()})
    assert predict(0, 1)[0].predicted_minutes == 15.0
    assert USUAL_MINUTES > 0 and predict(0, 0) == {}


def test_joining_is_compared_with_those_who_never_joined(spark):
    rng = np.random.default_rng(8)
    first = DAY("2026-01-01")
    prices = {1: 10, 2: 15}
    sales = [(int(c), first + dt.timedelta(int(d)), int(p)) for c, d, p in zip(rng.integers(1, 12, 400), rng.integers(0, 60, 400), rng.integers(1, 4, 400))]
    sales += [(1, first, 1), (1, first + dt.timedelta(59), 1)]
    joined = {1: 10, 2: 30, 3: 31, 4: 50, 5: 51, 6: 9, 40: 35}
    members = {c: first + dt.timedelta(d) for c, d in joined.items()}
    others = {c for c, _, _ in sales} - set(members)

    def spent(who, start, days=10):
        return sum(prices.get(p, 0) for c, d, p in sales if c in who and 0 <= (d - start).days < days)

    months = defaultdict(list)
    for c, day in members.items():
        if 10 <= joined[c] <= 50:
            before = day - dt.timedelta(10)
            months[day.replace(day=1)].append([spent({c}, before), spent({c}, day), spent(others, before) / len(others), spent(others, day) / len(others)])
    want = {}
    for month, rows in months.items():
        a, b, x, y = np.mean(rows, axis=0)
        want[month] = (len(rows), a, b, x, y, (b - a) - (y - x))
    menu = spark.createDataFrame(list(prices.items()), "product_id int, price int")
    members = spark.createDataFrame(list(members.items()), "customer_id long, join_date date")
    sold = spark.createDataFrame(sales, "customer_id long, order_date date, product_id int")
    found = {r.join_month: tuple(r)[1:] for r in join_effect(sold, menu, members, days=10).collect()}
    assert set(found) == set(want) and all(found[m] == pytest.approx(want[m]) for m in want)
    alone = join_effect(sold.join(members, "customer_id", "left_semi"), menu, members, days=10).collect()
    assert alone and all(tuple(r)[4:] == (None, None, None) and r.member_after is not None for r in alone)


def test_cases_are_forecast_from_the_two_weeks_before(spark):
    cases = {"2021-01-18": 10.0, "2021-01-24": 10.0, "2021-01-25": 30.0, "2021-01-31": None, "2021-02-01": 5.0, "2021-02-14": -2.0, "2021-02-15": 99.0, "2021-02-28": -50.0}
    rows = [("Here", "X", DAY(d), c) for d, c in cases.items()] + [("There", "X", DAY("2021-03-01"), 1.0), ("Group", None, DAY("2021-01-05"), 1.0)]
    found = case_forecast(spark.createDataFrame(rows, "location string, continent string, date date, new_cases double"))
    assert sorted(map(tuple, found.collect())) == [
        ("Here", DAY("2021-02-01"), 3.0, 90.0), ("Here", DAY("2021-03-01"), None, 0.0), ("There", DAY("2021-04-01"), None, 0.0)
    ]


def test_price_index_equals_a_direct_least_squares_fit(spark):
    rng = np.random.default_rng(4)
    quarters = [dt.date(2014 + i // 4, 1 + 3 * (i % 4), 1) for i in range(9)]
    # Parcels 0 to 29 sell in quarters 1 to 6; quarters 7 and 8 are linked to each other only, quarter 0 to none.
    sales = [(f"p{rng.integers(30)}", int(rng.integers(1, 7)), float(rng.integers(50, 500))) for _ in range(80)]
    sales += [("q", 7, 100.0), ("q", 8, 200.0), ("single", 0, 70.0), ("single", 0, 90.0), (None, 1, 80.0), (None, 2, 500.0)]
    linked = [s for s in sales if s[0] and s[0].startswith("p")]
    parcels = sorted({s[0] for s in linked})
    left, right = np.zeros((len(linked), len(parcels) + 6)), np.log([s[2] for s in linked])
    for i, (parcel, quarter, _) in enumerate(linked):
        left[i, parcels.index(parcel)] = left[i, len(parcels) + quarter - 1] = 1
    levels = np.linalg.lstsq(left, right, rcond=None)[0][len(parcels):]
    rows = [(p, f"{quarters[q] + dt.timedelta(40)}", price) for p, q, price in sales] + [("p1", "no date", 5.0), ("p1", "2014-05-05", 0.0), ("p1", "2014-05-05", float("inf")), ("p1", "2014-05-05", float("nan"))]
    found = {quarters.index(r.quarter_start): r for r in price_index(spark.createDataFrame(rows, "parcel_id string, sale_date string, sale_price double")).collect()}
    assert {q: r.sales for q, r in found.items()} == {q: sum(s[1] == q for s in sales) for q in range(9)}
    assert [found[q].price_index for q in range(1, 7)] == pytest.approx((100 * np.exp(levels - levels[0])).tolist())
    assert [found[q].price_index for q in (0, 7, 8)] == [None] * 3
    where = defaultdict(set)
    for parcel, quarter, _ in sales:
        where[parcel].add(quarter)
    assert {q: r.repeat_sales for q, r in found.items()} == {q: sum(s[1] == q and s[0] is not None and len(where[s[0]]) > 1 for s in sales) for q in range(9)}
