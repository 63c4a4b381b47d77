"""App metric views over the star tables.

Each function reads star tables (``dim_users``, ``dim_ftue_steps``, ``fact_sessions``,
``fact_ftue``, ``fact_toy_unlock``) and returns one metric. Facts are aggregated per
user (and day) before they meet the dimensions, so joins carry one row per user-day.
Functions with ``as_written=True`` reproduce the original view definitions, defects
included, for comparison with the corrected default.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.times import day_of_week_sunday_first, seconds_crossed
from trellis.operators.cohorts import active_days, cohort_retention, funnel, steps_completed
from trellis.plans.app.star import Star
from trellis.session import saved

RETENTION_DAYS = (1, 7, 14)


def _user_dates(fact_sessions: DataFrame) -> DataFrame:
    """Session facts reduced to (user, date): sessions, rows and play time.

    The session fact holds one row per (usr_id, session_id), so counting non-null
    session ids counts distinct sessions without a second aggregation stage.
    """
    return fact_sessions.groupBy("usr_id", F.to_date("event_time").alias("activity_date")).agg(
        F.count("session_id").alias("_sessions"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("time_spent").alias("_play"),
    )


def daily_sessions(dim_users: DataFrame, fact_sessions: DataFrame, max_day: int = 14) -> DataFrame:
    """Distinct sessions and play time per user for each day 0..``max_day`` after install."""
    return _since_install(dim_users, _user_dates(fact_sessions), max_day)


def _since_install(dim_users: DataFrame, user_dates: DataFrame, max_day: int) -> DataFrame:
    per_day = user_dates.join(dim_users.select("usr_id", "install_date"), "usr_id", "inner")
    per_day = per_day.withColumn("day_since_install", F.datediff("activity_date", "install_date"))
    return per_day.where(F.col("day_since_install").between(0, max_day)).select(
        "usr_id",
        F.col("day_since_install").cast("int"),
        F.col("_sessions").cast("bigint").alias("session_count"),
        F.col("_play").cast("bigint").alias("total_play_time"),
    )


def sessions_week1(dim_users: DataFrame, fact_sessions: DataFrame) -> DataFrame:
    """Sessions and play time per user for days 0..6 after install."""
    return daily_sessions(dim_users, fact_sessions, max_day=6)


def avg_session_length(daily: DataFrame) -> DataFrame:
    """Play time per session for each (user, day) of daily sessions; 0 with no sessions."""
    return daily.select(
        "usr_id",
        "day_since_install",
        F.when(F.col("session_count") == 0, F.lit(0.0))
        .otherwise(F.col("total_play_time").cast("double") / F.col("session_count"))
        .alias("avg_session_length"),
    )


def ftue_progress(fact_ftue: DataFrame) -> DataFrame:
    """Earliest start and latest finish of each tutorial step per user."""
    return fact_ftue.groupBy("usr_id", "ftue_steps").agg(
        F.min(F.when(F.col("ftue_stage") == "start", F.col("event_time"))).alias("start_time"),
        F.max(F.when(F.col("ftue_stage") == "finish", F.col("event_time"))).alias("finish_time"),
    )


def retention_cohort(dim_users: DataFrame, fact_sessions: DataFrame, as_written: bool = False) -> DataFrame:
    """Day 1, 7 and 14 retention per install-date cohort."""
    activity = fact_sessions.select("usr_id", F.to_date("event_time").alias("activity_date"))
    return cohort_retention(
        dim_users,
        activity,
        user="usr_id",
        cohort_date="install_date",
        activity_date="activity_date",
        offsets=RETENTION_DAYS,
        divide_by_cohort=not as_written,
    )


def funnel_conversion(star: Star) -> DataFrame:
    """Install, launch, tutorial start and finish, and toy unlock users as a share of installs."""
    return funnel(
        [
            ("Install", star.dim_users),
            ("Launch", star.fact_sessions),
            ("FTUE Start", star.fact_ftue, F.col("ftue_stage") == "start"),
            ("FTUE Finish", star.fact_ftue, F.col("ftue_stage") == "finish"),
            ("Toy Unlock", star.fact_toy_unlock),
        ],
        user="usr_id",
        among=star.dim_users,
    )


def toy_unlock_summary(dim_users: DataFrame, fact_toy_unlock: DataFrame) -> DataFrame:
    """Per user: unlocks, seconds from the install day's midnight to the first unlock, mean amount."""
    per_user = fact_toy_unlock.groupBy("usr_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("event_time").alias("_first"),
        F.avg("toy_amount").alias("_avg"),
    )
    joined = dim_users.select("usr_id", "install_date").join(per_user, "usr_id", "left")
    return joined.select(
        "usr_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_toys_unlocked"),
        seconds_crossed(F.col("install_date").cast("timestamp_ntz"), F.col("_first")).cast("bigint").alias(
            "time_to_first_unlock"
        ),
        F.col("_avg").cast("double").alias("avg_toy_amount"),
    )


def platform_comparison(
    dim_users: DataFrame,
    daily: DataFrame,
    avg_length: DataFrame,
    toy_summary: DataFrame,
    as_written: bool = False,
) -> DataFrame:
    """Users and day 0..14 engagement per platform.

    Session measures are summed over each user's daily rows; the session length is a mean
    of daily means. As written, the toy count is averaged over the user-day rows
    (repeating it per active day) and truncated; corrected, each user counts once.
    """
    per_day = daily.join(avg_length, ["usr_id", "day_since_install"], "left")
    per_user = per_day.groupBy("usr_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("session_count").alias("_sessions"),
        F.sum("total_play_time").alias("_play"),
        F.sum("avg_session_length").alias("_len_sum"),
        F.count("avg_session_length").alias("_len_n"),
    )
    users = (
        dim_users.select("usr_id", "platform")
        .join(per_user, "usr_id", "left")
        .join(toy_summary.select("usr_id", "total_toys_unlocked"), "usr_id", "left")
        .withColumn("_weight", F.coalesce(F.col("_days"), F.lit(1)))
    )
    if as_written:
        toys_expr = (
            F.sum(F.col("total_toys_unlocked") * F.col("_weight")).alias("_toy_num"),
            F.sum(F.when(F.col("total_toys_unlocked").isNotNull(), F.col("_weight"))).alias("_toy_den"),
        )
    else:
        toys_expr = (
            F.sum(F.coalesce(F.col("total_toys_unlocked"), F.lit(0))).alias("_toy_num"),
            F.count(F.lit(1)).alias("_toy_den"),
        )
    agg = users.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_users"),  # one row per dimension user
        F.sum("_sessions").cast("bigint").alias("total_sessions"),
        F.sum("_play").cast("bigint").alias("total_play_time"),
        F.sum("_len_sum").alias("_len_sum"),
        F.sum("_len_n").alias("_len_n"),
        *toys_expr,
    )
    if as_written:
        avg_toys = F.when(F.col("_toy_den") > 0, F.expr("_toy_num div _toy_den")).cast("bigint")
    else:
        avg_toys = F.when(F.col("_toy_den") > 0, F.col("_toy_num").cast("double") / F.col("_toy_den"))
    return agg.select(
        "platform",
        "total_users",
        "total_sessions",
        "total_play_time",
        F.when(F.col("_len_n") > 0, F.col("_len_sum") / F.col("_len_n")).cast("double").alias("avg_session_length"),
        avg_toys.alias("avg_toys_per_user"),
    )


def hourly_heatmap(fact_sessions: DataFrame, as_written: bool = False) -> DataFrame:
    """Sessions by weekday (1 = Sunday) and hour of day.

    Corrected, each (user, session) counts once; as written, bare session numbers are
    counted, so different users' sessions with the same number collapse.
    """
    cells = fact_sessions.select(
        day_of_week_sunday_first("event_time").alias("weekday"),
        F.hour("event_time").alias("hour_of_day"),
        "usr_id",
        "session_id",
    )
    if as_written:
        count = F.count_distinct("session_id")
    else:
        # one fact row per (usr_id, session_id): rows are distinct pairs
        count = F.count("session_id")
    return cells.groupBy("weekday", "hour_of_day").agg(count.cast("bigint").alias("session_count")).select(
        F.col("weekday").cast("int"), F.col("hour_of_day").cast("int"), "session_count"
    )


def ftue_completion(star: Star, as_written: bool = False) -> DataFrame:
    """Per user with a finish row: 1 when the tutorial counts as complete, else 0.

    Corrected, the finished step names must cover every distinct step name of the
    dimension. As written, the distinct finished names are compared with the number of
    (name, order) pairs, so no one completes when a step has two orders.
    """
    finish = star.fact_ftue.where(F.col("ftue_stage") == "finish")
    if as_written:
        required = star.dim_ftue_steps.agg(F.count(F.lit(1)).alias("_required"))
        return steps_completed(finish, "usr_id", "ftue_steps", required)
    names = star.dim_ftue_steps.where(F.col("ftue_steps").isNotNull()).select("ftue_steps").distinct()
    finished_known = finish.join(names, "ftue_steps", "left_semi")
    required = names.agg(F.count(F.lit(1)).alias("_required"))
    return steps_completed(finished_known, "usr_id", "ftue_steps", required)


def retention_by_ftue(star: Star, as_written: bool = False, completion: DataFrame | None = None) -> DataFrame:
    """Active users on days 1, 7 and 14 split by tutorial completion.

    Corrected, every active user takes part (0 when they never finished a step); as
    written, only users with a finish row do. ``completion`` is the result of
    :func:`ftue_completion`, where it is at hand.
    """
    activity = star.fact_sessions.select("usr_id", F.to_date("event_time").alias("activity_date"))
    days = active_days(star.dim_users, activity, "usr_id", "install_date", "activity_date").where(
        F.col("day_since_install").isin(*RETENTION_DAYS)
    )
    completion = completion or ftue_completion(star, as_written)
    if as_written:
        rows = days.join(completion, "usr_id", "inner")
    else:
        rows = days.join(completion, "usr_id", "left").withColumn(
            "ftue_complete", F.coalesce(F.col("ftue_complete"), F.lit(0))
        )
    day = F.col("day_since_install")
    return rows.groupBy(day.cast("int").alias("day_since_install"), F.col("ftue_complete").cast("int")).agg(
        # rows are distinct (user, day) pairs, so row counts are distinct-user counts
        F.count(F.lit(1)).cast("bigint").alias("users_active"),
        F.count_if(day == 1).cast("bigint").alias("day1_retained"),
        F.count_if(day == 7).cast("bigint").alias("day7_retained"),
        F.count_if(day == 14).cast("bigint").alias("day14_retained"),
    )


def user_features(
    star: Star, as_written: bool = False, completion: DataFrame | None = None, user_dates: DataFrame | None = None
) -> DataFrame:
    """One modelling row per user: day-1 sessions and play time, tutorial and toy flags.

    ``completion`` (see :func:`ftue_completion`) and the sessions by user and date are worked out
    here unless they are at hand.
    """
    per_day = (user_dates or _user_dates(star.fact_sessions)).join(
        star.dim_users.select("usr_id", "install_date"), "usr_id", "inner"
    )
    day1 = per_day.where(F.datediff("activity_date", "install_date") == 1).select(
        "usr_id", F.col("_rows").alias("_d1_rows"), F.col("_play").alias("_d1_play")
    )
    unlocked = star.fact_toy_unlock.select("usr_id").distinct().withColumn("_toy", F.lit(1))
    completion = completion or ftue_completion(star, as_written)
    joined = (
        star.dim_users.select("usr_id")
        .join(day1, "usr_id", "left")
        .join(completion, "usr_id", "left")
        .join(unlocked, "usr_id", "left")
    )
    return joined.select(
        "usr_id",
        F.coalesce(F.col("_d1_rows"), F.lit(0)).cast("bigint").alias("sessions_day1"),
        F.coalesce(F.col("_d1_play"), F.lit(0)).cast("bigint").alias("time_day1"),
        F.coalesce(F.col("ftue_complete"), F.lit(0)).cast("int").alias("ftue_completed_flag"),
        F.coalesce(F.col("_toy"), F.lit(0)).cast("int").alias("toy_unlocked_flag"),
    )


# ---------------------------------------------------------------- publishing


def metrics(star: Star) -> dict[str, DataFrame]:
    """The eleven corrected metrics over the star tables, by name.

    What several metrics need is worked out once and stored in the checkpoint folder: sessions by
    user and date, daily sessions, finished tutorials and unlocked toys.
    """
    user_dates = saved(_user_dates(star.fact_sessions))
    daily = saved(_since_install(star.dim_users, user_dates, 14))
    completion = saved(ftue_completion(star))
    length, toys = avg_session_length(daily), saved(toy_unlock_summary(star.dim_users, star.fact_toy_unlock))
    visits = user_dates.select("usr_id", F.col("activity_date").cast("timestamp_ntz").alias("event_time"))
    by_date = replace(star, fact_sessions=visits)
    return {
        "app_sessions_week1": daily.where("day_since_install <= 6"),
        "app_ftue_progress": ftue_progress(star.fact_ftue),
        "app_retention_cohort": retention_cohort(star.dim_users, visits),
        "app_funnel_conversion": funnel_conversion(by_date),
        "app_daily_sessions": daily,
        "app_avg_session_length": length,
        "app_toy_unlock_summary": toys,
        "app_retention_by_ftue": retention_by_ftue(by_date, completion=completion),
        "app_platform_comparison": platform_comparison(star.dim_users, daily, length, toys),
        "app_hourly_heatmap": hourly_heatmap(star.fact_sessions),
        "app_user_features": user_features(star, completion=completion, user_dates=user_dates),
    }

VIEW_NAMES = (
    "sessions_week1",
    "ftue_progress",
    "retention_cohort",
    "funnel_conversion",
    "daily_sessions",
    "avg_session_length",
    "toy_unlock_summary",
    "retention_by_ftue",
    "platform_comparison",
    "hourly_heatmap",
    "user_features",
)


def publish_views(spark: SparkSession, star: Star) -> DataFrame:
    """Publish the eleven metric views by name over the star tables; returns their row counts.

    The star tables are registered as views first, and views read each other by name
    (average session length reads daily sessions; the platform comparison reads both
    and the unlock summary). Publishing again replaces every view.
    """
    for name in ("dim_users", "dim_ftue_steps", "fact_sessions", "fact_ftue", "fact_toy_unlock"):
        getattr(star, name).createOrReplaceTempView(name)
    t = spark.table
    named = Star(t("dim_users"), t("dim_ftue_steps"), t("fact_sessions"), t("fact_ftue"), t("fact_toy_unlock"))
    sessions_week1(named.dim_users, named.fact_sessions).createOrReplaceTempView("sessions_week1")
    ftue_progress(named.fact_ftue).createOrReplaceTempView("ftue_progress")
    retention_cohort(named.dim_users, named.fact_sessions).createOrReplaceTempView("retention_cohort")
    funnel_conversion(named).createOrReplaceTempView("funnel_conversion")
    daily_sessions(named.dim_users, named.fact_sessions).createOrReplaceTempView("daily_sessions")
    avg_session_length(t("daily_sessions")).createOrReplaceTempView("avg_session_length")
    toy_unlock_summary(named.dim_users, named.fact_toy_unlock).createOrReplaceTempView("toy_unlock_summary")
    retention_by_ftue(named).createOrReplaceTempView("retention_by_ftue")
    platform_comparison(
        named.dim_users, t("daily_sessions"), t("avg_session_length"), t("toy_unlock_summary")
    ).createOrReplaceTempView("platform_comparison")
    hourly_heatmap(named.fact_sessions).createOrReplaceTempView("hourly_heatmap")
    user_features(named).createOrReplaceTempView("user_features")
    out = None
    for name in VIEW_NAMES:
        c = t(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out

