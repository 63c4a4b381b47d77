"""Results that stay exact at large counts, with stray line ends and without ANSI mode."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from trellis.functions.numbers import count_pct_2dp
from trellis.functions.times import is_valid_time
from trellis.plans.app import jobs
from trellis.plans.delivery.pricing import revenue_with_extras


def test_percentages_of_large_bases_are_rounded_exactly(spark):
    rows = spark.createDataFrame([(100, 2_000_001), (101, 2_000_000), (1, 3), (0, 5), (1, 0)], "num long, den long")
    assert [r[0] for r in rows.select(count_pct_2dp("num", "den")).collect()] == [0.0, 0.01, 33.33, 0.0, None]


def test_a_time_followed_by_a_line_end_is_invalid(spark):
    rows = spark.createDataFrame([("2026-03-01 08:00:00",), ("2026-03-01 08:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(is_valid_time(F.col("t"))).collect()] == [True, False]


def test_extras_are_priced_alike_without_ansi_mode(spark):
    orders = spark.createDataFrame([(1, 1, None), (1, 1, "1, 5")], "order_id long, pizza_id int, extras string")
    runs = spark.createDataFrame([(1, 1.0, "2021-01-01 10:00:00")], "order_id long, distance_km double, pickup_time string")
    runs = runs.withColumn("cancellation", F.lit(None).cast("string"))
    recipes = spark.createDataFrame([(1, "Meatlovers")], "pizza_id int, pizza_name string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert revenue_with_extras(orders, runs, recipes).first()[0] == 26
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_jobs_that_write_star_tables_do_not_disturb_each_other(spark, data_root):
    """Run at the same time, then again: no lost table, no user twice."""
    folder, failed, results = f"{data_root}/sf0.001", [], {}

    def work(job):
        try:
            results[job.__name__] = job(spark, folder)
            results[job.__name__].count()
        except Exception as error:
            failed.append((job.__name__, error))

    chosen = [jobs.app_dim_users, jobs.app_fact_sessions, jobs.app_fact_ftue, jobs.app_star_load]
    threads = [threading.Thread(target=work, args=(job,)) for job in chosen]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert not failed
    users = jobs.app_dim_users(spark, folder)
    assert users.count() == users.select("usr_id").distinct().count()
    assert jobs.app_star_load(spark, folder).collect() == jobs.app_star_load(spark, folder).collect()
    assert results["app_fact_sessions"].count() > 0
