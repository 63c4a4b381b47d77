"""App telemetry jobs: each reads the raw exports under ``data_dir`` and returns one result.

These are the entry points a scheduler calls; the logic lives in :mod:`staging`,
:mod:`star` and :mod:`views`. Jobs that load tables write them under
:func:`trellis.sources.target_dir` for the given ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.plans.app import engagement, forget, recommend, refresh, returning, staging, star, typed, views
from trellis.plans.epidemic import jobs as epidemic_jobs
from trellis.session import checkpointed
from trellis.sources.published import publish, published
from trellis.sources.tables import read_table, target_dir


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _star(spark: SparkSession, data_dir: str, known_users: bool = True) -> star.Star:
    return star.build_star(
        _raw(spark, data_dir, "installs"),
        _raw(spark, data_dir, "launch_resume"),
        _raw(spark, data_dir, "ftue"),
        _raw(spark, data_dir, "toy_unlock"),
        known_users,
    )


def _events_and_users(spark: SparkSession, data_dir: str) -> star.Star:
    """The star for metrics that join the users themselves."""
    return _star(spark, data_dir, known_users=False)


# ---------------------------------------------------------------- staging checks


def app_profile_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.profile_launches(_raw(spark, data_dir, "launch_resume"))


def app_profile_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.profile_installs(_raw(spark, data_dir, "installs"))


def app_profile_ftue(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.profile_ftue(_raw(spark, data_dir, "ftue"))


def app_profile_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.profile_unlocks(_raw(spark, data_dir, "toy_unlock"))


def app_dupes_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dupes_launches(_raw(spark, data_dir, "launch_resume"))


def app_dupes_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dupes_installs(_raw(spark, data_dir, "installs"))


def app_dupes_ftue(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dupes_ftue(_raw(spark, data_dir, "ftue"))


def app_dupes_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dupes_unlocks(_raw(spark, data_dir, "toy_unlock"))


def app_valid_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_launches(_raw(spark, data_dir, "launch_resume"))


def app_valid_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_installs(_raw(spark, data_dir, "installs"))


def app_valid_ftue(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_ftue(_raw(spark, data_dir, "ftue"))


def app_valid_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_unlocks(_raw(spark, data_dir, "toy_unlock"))


def app_dedupe_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_launches_as_written(_raw(spark, data_dir, "launch_resume"))


def app_dedupe_launches_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_launches(_raw(spark, data_dir, "launch_resume"))


def app_dedupe_ftue(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_ftue_as_written(_raw(spark, data_dir, "ftue"))


def app_dedupe_ftue_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_ftue(_raw(spark, data_dir, "ftue"))


def app_dedupe_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_unlocks_as_written(_raw(spark, data_dir, "toy_unlock"))


def app_dedupe_unlocks_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_unlocks(_raw(spark, data_dir, "toy_unlock"))


def app_verify_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.verify_dedupe(
        _raw(spark, data_dir, "launch_resume"), _raw(spark, data_dir, "ftue"), _raw(spark, data_dir, "toy_unlock")
    )


def app_typed_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.typed_launches(_raw(spark, data_dir, "launch_resume"))


def app_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.check_constraints(
        _raw(spark, data_dir, "installs"),
        _raw(spark, data_dir, "launch_resume"),
        _raw(spark, data_dir, "ftue"),
        _raw(spark, data_dir, "toy_unlock"),
    )


# ---------------------------------------------------------------- loads


def app_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent load of ``dim_users``; returns the stored dimension."""
    return star.load_dim_users(spark, _raw(spark, data_dir, "installs"), target_dir(spark, data_dir, "users"))


def app_dim_ftue_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent load of ``dim_ftue_steps``; returns the stored dimension."""
    return star.load_dim_ftue_steps(spark, _raw(spark, data_dir, "ftue"), target_dir(spark, data_dir, "steps"))


def _load_fact(spark: SparkSession, data_dir: str, name: str, raw_name: str, builder) -> DataFrame:
    users = star.dim_users(_raw(spark, data_dir, "installs"))
    return star.load_fact(spark, builder(_raw(spark, data_dir, raw_name), users), target_dir(spark, data_dir, name), name)


def app_fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_fact(spark, data_dir, "fact_sessions", "launch_resume", star.fact_sessions)


def app_fact_ftue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_fact(spark, data_dir, "fact_ftue", "ftue", star.fact_ftue)


def app_fact_toy_unlock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_fact(spark, data_dir, "fact_toy_unlock", "toy_unlock", star.fact_toy_unlock)


def _load_star(spark: SparkSession, data_dir: str, target: str) -> star.Star:
    return star.star_load(
        spark,
        _raw(spark, data_dir, "installs"),
        _raw(spark, data_dir, "launch_resume"),
        _raw(spark, data_dir, "ftue"),
        _raw(spark, data_dir, "toy_unlock"),
        target,
    )


def app_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole staging-to-star job; returns the row count of each written table."""
    return star.row_counts(_load_star(spark, data_dir, target_dir(spark, data_dir, "star")))


def app_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star that the views read, then publish the eleven metric views over it."""
    return views.publish_views(spark, _load_star(spark, data_dir, target_dir(spark, data_dir, "views")))


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _raw(spark, data_dir, name) for name in ("installs", "launch_resume", "ftue", "toy_unlock")}


def app_typed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cleaned staging tables with real timestamps; returns a report per time column."""
    return typed.typed_staging(spark, _raw_tables(spark, data_dir), target_dir(spark, data_dir, "typed"))


def app_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each month's export to the stored star tables; returns the rows that each one added."""
    return refresh.load_by_month(spark, _raw_tables(spark, data_dir), target_dir(spark, data_dir, "monthly"))


def publish_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the app metrics and the vaccination totals for later sessions; returns their row counts.

    Any session reads them with :func:`trellis.sources.published.published`.
    """
    target = target_dir(spark, data_dir, "metrics")
    metrics = views.metrics(_load_star(spark, data_dir, f"{target}/star"))
    metrics["epi_vaccination_view"] = epidemic_jobs.epi_vaccination_view(spark, data_dir)
    publish(spark, metrics, f"{target}/store")
    out = None
    for name, df in published(spark, f"{target}/store").items():
        rows = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("metric_name"), "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- engagement


def app_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return engagement.session_gaps(s.dim_users, s.fact_sessions)


def app_ftue_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.tutorial_dropoff(checkpointed(_star(spark, data_dir).fact_ftue))


def app_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user's chance of a session in the second week."""
    return returning.return_prediction(_events_and_users(spark, data_dir))


def app_toy_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.toy_recommendations(_star(spark, data_dir).fact_toy_unlock)


def app_forget_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, then take players who have been away for long out of all its tables."""
    target = target_dir(spark, data_dir, "active-players")
    _load_star(spark, data_dir, target)
    return forget.forget_inactive(spark, target)


# ---------------------------------------------------------------- metric views


def app_sessions_week1(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return views.sessions_week1(s.dim_users, s.fact_sessions)


def app_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return views.daily_sessions(s.dim_users, s.fact_sessions)


def app_avg_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return views.avg_session_length(views.daily_sessions(s.dim_users, s.fact_sessions))


def app_ftue_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.ftue_progress(_star(spark, data_dir).fact_ftue)


def app_retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return views.retention_cohort(s.dim_users, s.fact_sessions, as_written=True)


def app_retention_cohort_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return views.retention_cohort(s.dim_users, s.fact_sessions)


def app_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.funnel_conversion(_events_and_users(spark, data_dir))


def app_toy_unlock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    return views.toy_unlock_summary(s.dim_users, s.fact_toy_unlock)


def _platform(spark: SparkSession, data_dir: str, as_written: bool) -> DataFrame:
    s = _events_and_users(spark, data_dir)
    daily = views.daily_sessions(s.dim_users, s.fact_sessions)
    return views.platform_comparison(
        s.dim_users,
        daily,
        views.avg_session_length(daily),
        views.toy_unlock_summary(s.dim_users, s.fact_toy_unlock),
        as_written=as_written,
    )


def app_platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _platform(spark, data_dir, as_written=True)


def app_platform_comparison_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _platform(spark, data_dir, as_written=False)


def app_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.hourly_heatmap(_star(spark, data_dir).fact_sessions, as_written=True)


def app_hourly_heatmap_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.hourly_heatmap(_star(spark, data_dir).fact_sessions)


def app_retention_by_ftue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.retention_by_ftue(_events_and_users(spark, data_dir), as_written=True)


def app_retention_by_ftue_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.retention_by_ftue(_events_and_users(spark, data_dir))


def app_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.user_features(_events_and_users(spark, data_dir), as_written=True)


def app_user_features_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.user_features(_events_and_users(spark, data_dir))
