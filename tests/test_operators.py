"""Reusable operators on small hand-built rows, each checked against a brute-force answer.

Inputs include the awkward cases the raw exports carry: NULL keys, exact repeats, ties,
empty tables and one hot key holding most rows.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trellis.functions.numbers import count_pct_2dp
from trellis.operators.clean import explode_list, fill_from_group, normalize_nulls, recode_values, value_counts
from trellis.operators.dedupe import asc_nulls_last, delete_duplicates_as_written, keep_first
from trellis.operators.keys import insert_new_keys, surrogate_key
from trellis.operators.quality import count_duplicate_keys, drop_invalid, duplicate_keys, failed_rule, profile_rules
from trellis.operators.ranking import first_rank_rows_global, nearest_to_anchor, rank_with_gaps, top_per_group


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _random_rows(seed: int, n: int = 300):
    """(k, t, v) rows: a hot key 'hot' holds about a third, NULL keys and times appear, repeats are common."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.choice(["hot"] * 5 + ["a", "b", "c", "d", None, "e", "f"])
        t = rnd.choice([None, 1, 2, 2, 3, 4, 5])
        v = rnd.choice([None, "x", "y", "z"])
        out.append((k, t, v))
    out += out[:40]  # exact repeats
    return out


SCHEMA = "k string, t int, v string"


# ---------------------------------------------------------------- dedupe


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_keep_first_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = _rows(keep_first(df, ["k"], asc_nulls_last("t")))

    def sort_key(r):
        # NULL times last, then the remaining columns (NULLs last) as the tiebreaker
        return (r[1] is None, r[1] if r[1] is not None else 0, r[2] is None, r[2] or "")

    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    want = sorted((min(g, key=sort_key) for g in groups.values()), key=repr)
    assert got == want


@pytest.mark.parametrize("seed", [4, 5])
def test_delete_duplicates_as_written_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = _rows(delete_duplicates_as_written(df, ["k"], F.col("t")))

    want = []
    groups = defaultdict(list)
    for r in rows:
        if r[0] is None:
            want.append(r)
        else:
            groups[r[0]].append(r)
    for g in groups.values():
        if any(r[1] is None for r in g):
            want += [r for r in g if r[1] is None]
            continue
        first = min(r[1] for r in g)
        at_first = [r for r in g if r[1] == first]
        if len(at_first) == 1:
            want += at_first
    assert got == sorted(want, key=repr)


def test_keep_first_is_idempotent_and_partition_independent(spark):
    df = spark.createDataFrame(_random_rows(9), SCHEMA)
    once = keep_first(df, ["k"], asc_nulls_last("t"))
    assert _rows(keep_first(once, ["k"], asc_nulls_last("t"))) == _rows(once)
    assert _rows(keep_first(df.repartition(7, "t"), ["k"], asc_nulls_last("t"))) == _rows(once)


# ---------------------------------------------------------------- quality


def test_profile_rules_counts_null_predicates_as_false(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (-1, "b"), (None, None)], "n int, s string")
    rules = {"negative": F.col("n") < 0, "no_text": F.col("s").isNull()}
    assert _rows(profile_rules(df, rules)) == [(1, 2)]
    assert _rows(profile_rules(df.where(F.lit(False)), rules)) == [(0, 0)]


def test_drop_invalid_keeps_plus_rejects_equal_input(spark):
    rows = _random_rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    rules = {"no_key": F.col("k").isNull(), "late": F.col("t") > 3}
    kept = drop_invalid(df, rules)
    rejected = df.where(failed_rule(rules).isNotNull())
    assert kept.count() + rejected.count() == len(rows)
    assert all(r.k is not None and (r.t is None or r.t <= 3) for r in kept.collect())
    names = Counter(r[0] for r in df.select(failed_rule(rules)).collect())
    assert names["no_key"] == sum(1 for r in rows if r[0] is None)


def test_duplicate_keys_treat_null_as_a_key(spark):
    rows = [("a",), ("a",), (None,), (None,), ("b",)]
    df = spark.createDataFrame(rows, "k string")
    assert _rows(duplicate_keys(df, ["k"])) == sorted([("a", 2), (None, 2)], key=repr)
    assert _rows(count_duplicate_keys(df, ["k"])) == [(2,)]


# ---------------------------------------------------------------- keys


@pytest.mark.parametrize("partitions", [1, 6])
def test_surrogate_key_is_consecutive_and_ordered(spark, partitions):
    rnd = random.Random(partitions)
    # one value repeated many times (a hot group) plus scattered values and NULLs
    rows = [("same", 1)] * 400 + [(rnd.choice(["p", "q", None]), rnd.randint(0, 9)) for _ in range(200)]
    df = spark.createDataFrame(rows, "name string, n int").repartition(partitions)
    keyed = surrogate_key(df, "id", order=["name", "n"], start=10).collect()
    ids = sorted(r.id for r in keyed)
    assert ids == list(range(10, 10 + len(rows)))
    by_id = [(r.name, r.n) for r in sorted(keyed, key=lambda r: r.id)]

    def null_first(v):
        return (v[0] is not None, v[0] or "", v[1])

    assert by_id == sorted(by_id, key=null_first)
    assert Counter(by_id) == Counter(rows)


def test_insert_new_keys_matches_null_keys_and_is_idempotent(spark):
    existing = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    incoming = spark.createDataFrame([("a", 5), ("b", 6), (None, 7), ("c", 8)], "k string, v int")
    new = insert_new_keys(existing, incoming, ["k"])
    assert _rows(new) == [("b", 6), ("c", 8)]
    assert insert_new_keys(existing.unionByName(new), incoming, ["k"]).count() == 0
    assert insert_new_keys(None, incoming, ["k"]).count() == 4


# ---------------------------------------------------------------- joins


# ---------------------------------------------------------------- cleaning


def test_normalize_nulls_and_recode(spark):
    df = spark.createDataFrame([("null",), (" NULL ",), ("",), ("x",), (None,), ("y ",)], "s string")
    out = normalize_nulls(df, ["s"]).select(recode_values("s", {"Y": "Yes", "N": "No"}).alias("s"))
    assert _rows(out) == sorted([(None,), (None,), (None,), ("x",), (None,), ("Yes",)], key=repr)


def test_fill_from_group_ignores_null_keys(spark):
    rows = [("p1", "addr b"), ("p1", None), ("p1", "addr a"), (None, None), (None, "addr z"), ("p2", None)]
    df = spark.createDataFrame(rows, "parcel string, address string")
    got = _rows(fill_from_group(df, "parcel", "address", "filled"))
    want = [
        ("p1", "addr b", "addr b"),
        ("p1", None, "addr a"),
        ("p1", "addr a", "addr a"),
        (None, None, None),
        (None, "addr z", "addr z"),
        ("p2", None, None),
    ]
    assert got == sorted(want, key=repr)


def test_value_counts_null_group_counts_zero(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,), (None,), ("N",)], "s string")
    assert _rows(value_counts(df, "s")) == sorted([("Y", 2), ("N", 1), (None, 0)], key=repr)


def test_explode_list_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "4, 1,4"), (2, None), (3, ""), (4, "7,x, 2")], "o int, ids string")
    got = _rows(explode_list(df, "ids", "tid", keep=["o"], with_position=True))
    assert got == sorted([(1, 0, 4), (1, 1, 1), (1, 2, 4), (4, 0, 7), (4, 1, 2)], key=repr)


# ---------------------------------------------------------------- cohorts and series


def test_count_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(count_pct_2dp("n", "d")).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, None]


# ---------------------------------------------------------------- ranking


def test_top_per_group_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), (None, 2), (None, 5), ("b", None)], "k string, m int")
    assert _rows(top_per_group(df, ["k"], "m")) == sorted([("a", 3), ("a", 3), (None, 5)], key=repr)


def test_nearest_to_anchor_directions(spark):
    facts = spark.createDataFrame(
        [("c", 1, "x"), ("c", 3, "y"), ("c", 3, "z"), ("c", 5, "w"), ("d", 9, "v")], "key string, d int, item string"
    )
    anchors = spark.createDataFrame([("c", 3), ("e", 1)], "key string, a int")

    def items(direction):
        return sorted(r.item for r in nearest_to_anchor(facts, anchors, "key", "d", "a", direction).collect())

    assert items("on_or_after") == ["y", "z"]
    assert items("before_latest") == ["x"]
    assert items("before_earliest") == ["x"]


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_with_gaps_equals_window_rank(spark, seed):
    from pyspark.sql import Window

    df = spark.createDataFrame(_random_rows(seed), SCHEMA)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first())
    want = _rows(df.withColumn("rank", F.rank().over(w)))
    assert _rows(rank_with_gaps(df, ["k"], "t")) == want


def test_first_rank_rows_global(spark):
    with_null = spark.createDataFrame([(None, "a"), (1, "b"), (None, "c")], "t int, s string")
    no_null = spark.createDataFrame([(2, "a"), (1, "b"), (1, "c")], "t int, s string")
    assert sorted(r.s for r in first_rank_rows_global(with_null, "t").collect()) == ["a", "c"]
    assert sorted(r.s for r in first_rank_rows_global(no_null, "t").collect()) == ["b", "c"]


@pytest.mark.parametrize("few", [False, True])
def test_new_keys_are_found_with_at_most_one_shuffle_of_the_stored_ones(spark, few):
    stored = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, None)], "k string, n int")
    incoming = spark.createDataFrame([("a", 1, 1), ("a", None, 2), ("b", None, 3), (None, None, 4), (None, 1, 5), ("c", 2, 6), ("c", 2, 7)], "k string, n int, v int")
    new = insert_new_keys(stored, incoming, ["k", "n"], few)
    assert sorted(r.v for r in new.collect()) == [2, 5, 6, 7]
    assert new._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == int(few)
