"""App telemetry staging: profiling, duplicate reports, validation, deduplication, retyping.

The raw exports (``installs``, ``launch_resume``, ``ftue``, ``toy_unlock``) arrive as text
from devices. Validation runs before deduplication, so an unparseable time can never win
the earliest-time race and take the valid copies with it. The ``*_as_written`` functions
reproduce the original delete-join procedure (deduplicating before validation and
deleting every copy when the earliest time is tied) for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.times import is_valid_time, parse_client_time
from trellis.operators.dedupe import asc, asc_nulls_last, delete_duplicates_as_written, keep_first
from trellis.operators.quality import drop_invalid, duplicate_keys, profile_rules

LAUNCH_KEY = ("usr_id", "session_id")
FTUE_KEY = ("usr_id", "ftue_steps", "action_order", "ftue_stage")
UNLOCK_KEY = ("usr_id", "session_id", "toy_name")


def stage_key(c: Column | str = "ftue_stage") -> Column:
    """Tutorial stage compared ignoring case and trailing spaces ('Start', 'start ' -> 'start')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


# ---------------------------------------------------------------- validation rules


def install_rules() -> dict[str, Column]:
    return {
        "missing_usr": F.col("usr_id").isNull(),
        "bad_install_time": ~is_valid_time("install_time"),
    }


def launch_rules() -> dict[str, Column]:
    return {
        "missing_usr": F.col("usr_id").isNull(),
        "bad_timestamps": ~is_valid_time("client_time"),
        "negative_time_spent": F.col("time_spent") < 0,
    }


def ftue_rules() -> dict[str, Column]:
    return {
        "missing_usr": F.col("usr_id").isNull(),
        "bad_timestamps": ~is_valid_time("client_time"),
        "missing_action_order": F.col("action_order").isNull(),
        "negative_time_spent": F.col("time_spent") < 0,
    }


def unlock_rules() -> dict[str, Column]:
    return {
        "missing_usr": F.col("usr_id").isNull(),
        "bad_timestamps": ~is_valid_time("client_time"),
        "invalid_toy_amount": F.col("toy_amount") < 0,
    }


# ---------------------------------------------------------------- profiles


def profile_launches(launches: DataFrame) -> DataFrame:
    """Rows with a missing user and with an unparseable client time."""
    rules = launch_rules()
    return profile_rules(launches, {k: rules[k] for k in ("missing_usr", "bad_timestamps")})


def profile_installs(installs: DataFrame) -> DataFrame:
    """Rows with a missing user and with an unparseable install time."""
    return profile_rules(installs, install_rules())


def profile_ftue(ftue: DataFrame) -> DataFrame:
    """Rows with a missing user, an unparseable time or a missing action order."""
    rules = ftue_rules()
    return profile_rules(ftue, {k: rules[k] for k in ("missing_usr", "bad_timestamps", "missing_action_order")})


def profile_unlocks(unlocks: DataFrame) -> DataFrame:
    """Rows with a missing user, an unparseable time or a negative toy amount."""
    return profile_rules(unlocks, unlock_rules())


# ---------------------------------------------------------------- duplicate reports


def dupes_launches(launches: DataFrame) -> DataFrame:
    return duplicate_keys(launches, ["usr_id", "session_id"])


def dupes_installs(installs: DataFrame) -> DataFrame:
    return duplicate_keys(installs, ["usr_id"])


def dupes_ftue(ftue: DataFrame) -> DataFrame:
    """Repeated (user, step, order); the stage is not in the key, so start/finish pairs show."""
    return duplicate_keys(ftue, ["usr_id", "ftue_steps", "action_order"])


def dupes_unlocks(unlocks: DataFrame) -> DataFrame:
    return duplicate_keys(unlocks, ["usr_id", "session_id", "toy_name"])


# ---------------------------------------------------------------- validation


def valid_installs(installs: DataFrame) -> DataFrame:
    return drop_invalid(installs, install_rules())


def valid_launches(launches: DataFrame) -> DataFrame:
    return drop_invalid(launches, launch_rules())


def valid_ftue(ftue: DataFrame) -> DataFrame:
    return drop_invalid(ftue, ftue_rules())


def valid_unlocks(unlocks: DataFrame) -> DataFrame:
    return drop_invalid(unlocks, unlock_rules())


# ---------------------------------------------------------------- deduplication


def dedupe_launches(launches: DataFrame) -> DataFrame:
    """One valid launch per (user, session): earliest time, then smaller time spent."""
    order = [
        *asc(parse_client_time("client_time")),
        *asc_nulls_last("time_spent"),
    ]
    return keep_first(valid_launches(launches), list(LAUNCH_KEY), order)


def dedupe_ftue(ftue: DataFrame) -> DataFrame:
    """One valid tutorial row per (user, step, order, stage ignoring case and trailing spaces)."""
    valid = valid_ftue(ftue).withColumn("_stage", stage_key())
    order = [*asc(parse_client_time("client_time")), *asc_nulls_last("time_spent")]
    kept = keep_first(valid, ["usr_id", "ftue_steps", "action_order", "_stage"], order)
    return kept.select(*ftue.columns)


def dedupe_unlocks(unlocks: DataFrame) -> DataFrame:
    """One valid unlock per (user, session, toy): earliest time, then smaller amount."""
    order = [*asc(parse_client_time("client_time")), *asc_nulls_last("toy_amount")]
    return keep_first(valid_unlocks(unlocks), list(UNLOCK_KEY), order)


def dedupe_launches_as_written(launches: DataFrame) -> DataFrame:
    """Delete-join deduplication on raw launches, before validation."""
    return delete_duplicates_as_written(launches, list(LAUNCH_KEY), parse_client_time("client_time"))


def dedupe_ftue_as_written(ftue: DataFrame) -> DataFrame:
    keys = [F.col("usr_id"), F.col("ftue_steps"), F.col("action_order"), stage_key()]
    return delete_duplicates_as_written(ftue, keys, parse_client_time("client_time"))


def dedupe_unlocks_as_written(unlocks: DataFrame) -> DataFrame:
    return delete_duplicates_as_written(unlocks, list(UNLOCK_KEY), parse_client_time("client_time"))


def verify_dedupe(launches: DataFrame, ftue: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Keys still occurring more than once in each deduplicated table (0 expected)."""
    checks = [
        ("launch_resume", dedupe_launches(launches), [F.col(c) for c in LAUNCH_KEY]),
        (
            "ftue",
            dedupe_ftue(ftue),
            [F.col("usr_id"), F.col("ftue_steps"), F.col("action_order"), stage_key()],
        ),
        ("toy_unlock", dedupe_unlocks(unlocks), [F.col(c) for c in UNLOCK_KEY]),
    ]
    out = None
    for name, df, key in checks:
        keyed = df.select(*[k.alias(f"_k{i}") for i, k in enumerate(key)])
        n = (
            keyed.groupBy(*keyed.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"))
            .select(F.lit(name).alias("table_name"), "duplicate_keys")
        )
        out = n if out is None else out.unionByName(n)
    return out


# ---------------------------------------------------------------- retyping


def typed_launches(launches: DataFrame) -> DataFrame:
    """Deduplicated launches with both client times as ``timestamp_ntz``.

    ``client_time`` is never NULL here (validation removed invalid ones); the local time
    becomes NULL when it is not a valid time.
    """
    return dedupe_launches(launches).select(
        "usr_id",
        "session_id",
        parse_client_time("client_time").alias("client_time"),
        parse_client_time("event_client_time_local").alias("event_client_time_local"),
        "time_spent",
        "time_between_sessions",
    )
