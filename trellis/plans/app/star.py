"""App telemetry star schema: two dimensions, three facts, constraint checks and the load job.

Dimensions are loaded insert-if-absent (existing keys and ids never change); facts are
replaced on every run. Rows that cannot be loaded -- a missing required value or a user
absent from ``dim_users`` -- are returned (and written) apart with the rule they failed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.times import parse_client_time
from trellis.operators.dedupe import asc, asc_nulls_last, keep_first
from trellis.operators.keys import first_free_id, insert_new_keys, surrogate_key
from trellis.operators.quality import any_rule, failed_rule, not_null_violations, orphan_rows
from trellis.plans.app import staging
from trellis.session import saved
from trellis.sources.tables import read_if_exists, write_table

DIM_USERS_SCHEMA = "usr_id string, platform string, install_date date"
DIM_FTUE_STEPS_SCHEMA = "ftue_step_id int, ftue_steps string, action_order smallint"


@dataclass
class Star:
    """The five star tables as DataFrames."""

    dim_users: DataFrame
    dim_ftue_steps: DataFrame
    fact_sessions: DataFrame
    fact_ftue: DataFrame
    fact_toy_unlock: DataFrame


# ---------------------------------------------------------------- dimensions


def users_from_installs(installs: DataFrame) -> DataFrame:
    """One row per user from the earliest valid install, ties to the smaller platform (NULL last)."""
    valid = staging.valid_installs(installs)
    order = [*asc(parse_client_time("install_time")), *asc_nulls_last("platform")]
    first = keep_first(valid, ["usr_id"], order)
    return first.select(
        "usr_id",
        "platform",
        F.to_date(parse_client_time("install_time")).alias("install_date"),
    )


def dim_users(installs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New ``dim_users`` rows: users of ``installs`` not already in ``existing``."""
    return insert_new_keys(existing, users_from_installs(installs), ["usr_id"])


def step_pairs(ftue: DataFrame) -> DataFrame:
    """Distinct (step, order) pairs among valid tutorial rows."""
    return staging.valid_ftue(ftue).select("ftue_steps", "action_order").distinct()


def dim_ftue_steps(ftue: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New ``dim_ftue_steps`` rows with ids above the current maximum."""
    new_pairs = insert_new_keys(existing, step_pairs(ftue), ["ftue_steps", "action_order"])
    start = first_free_id(existing, "ftue_step_id")
    numbered = surrogate_key(new_pairs, "ftue_step_id", ["ftue_steps", "action_order"], start=start)
    return numbered.select(F.col("ftue_step_id").cast("int"), "ftue_steps", "action_order")


# ---------------------------------------------------------------- facts


def _with_known_user(df: DataFrame, users: DataFrame) -> DataFrame:
    known = users.select("usr_id", F.lit(True).alias("_known")).distinct()
    return df.join(known, "usr_id", "left")


def _stage(raw: DataFrame, rows: DataFrame, users: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """The deduplicated rows a fact is split from, materialised once when they feed two writes.

    Users who are missing from ``users`` are few, as a rule. Where they can be stored first, events
    meet only them, and need not be shuffled to meet all users.
    """
    if materialize is None:
        return _with_known_user(rows, users)
    missing = materialize(raw.select("usr_id").distinct().join(users, "usr_id", "left_anti").withColumn("_missing", F.lit(True)))
    return materialize(rows.join(missing, "usr_id", "left").withColumn("_known", F.when(F.col("_missing").isNull(), True)).drop("_missing"))


def _split(df: DataFrame, rules: dict, columns: list) -> tuple[DataFrame, DataFrame]:
    bad = any_rule(rules)
    loaded = df.where(~bad).select(*columns)
    rejected = df.where(bad).withColumn("failed_rule", failed_rule(rules))
    return loaded, rejected


@dataclass(frozen=True)
class Fact:
    """How a fact is made: cleaning of the raw export, star columns, key and required values."""

    raw: str
    clean: Callable[[DataFrame], DataFrame]
    columns: Callable[[], list]
    key: tuple[str, ...]
    required: tuple[str, ...]

    def missing(self) -> dict[str, F.Column]:
        """One rule per required raw column."""
        return {f"missing_{c}": F.col(c).isNull() for c in self.required}


FACTS = {
    "fact_sessions": Fact(
        "launch_resume",
        staging.dedupe_launches,
        lambda: ["usr_id", "session_id", parse_client_time("client_time").alias("event_time"), "time_spent", "time_between_sessions"],
        ("usr_id", "session_id"),
        ("session_id", "time_spent"),
    ),
    # The stage is stored lower-cased and right-trimmed.
    "fact_ftue": Fact(
        "ftue",
        staging.dedupe_ftue,
        lambda: ["usr_id", "ftue_steps", staging.stage_key().alias("ftue_stage"), "action_order", parse_client_time("client_time").alias("event_time"), "time_spent"],
        ("usr_id", "ftue_steps", "action_order", "ftue_stage"),
        ("ftue_steps", "time_spent"),
    ),
    "fact_toy_unlock": Fact(
        "toy_unlock",
        staging.dedupe_unlocks,
        lambda: [
            "usr_id", "session_id", parse_client_time("client_time").alias("event_time"), "toy_amount", "toy_name", "unlock_cause",
            F.col("isnewtoy").alias("is_new_toy"), "toy_unlocked_method",
        ],
        ("usr_id", "session_id", "toy_name"),
        ("session_id", "toy_amount", "toy_name", "isnewtoy"),
    ),
}


def _fact(name: str, raw: DataFrame, users: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) rows of a fact from its raw export."""
    fact = FACTS[name]
    rows = _stage(raw, fact.clean(raw), users, materialize)
    loaded, rejected = _split(rows, fact.missing() | {"unknown_user": F.col("_known").isNull()}, fact.columns())
    return loaded, rejected.drop("_known")


def _complete_events(name: str, raw: DataFrame) -> DataFrame:
    """Rows of a fact that have all required values, whoever their user is."""
    fact = FACTS[name]
    return fact.clean(raw).where(~any_rule(fact.missing())).select(*fact.columns())


def fact_sessions(launches: DataFrame, users: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) session facts from launches."""
    return _fact("fact_sessions", launches, users, materialize)


def fact_ftue(ftue: DataFrame, users: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) tutorial facts."""
    return _fact("fact_ftue", ftue, users, materialize)


def fact_toy_unlock(unlocks: DataFrame, users: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) toy-unlock facts."""
    return _fact("fact_toy_unlock", unlocks, users, materialize)


def build_star(installs: DataFrame, launches: DataFrame, ftue: DataFrame, unlocks: DataFrame, known_users: bool = True) -> Star:
    """The star tables as a first load into empty targets would produce them, kept lazy.

    With ``known_users=False`` the facts still hold events of users that ``dim_users`` lacks. That
    suits metrics which join the users themselves, after adding up a user's events: the events
    are then never joined one by one.

    The metric views only use the tutorial-step pairs, not their generated ids, so the
    step dimension here carries a NULL ``ftue_step_id`` instead of running the id job.
    """
    users = dim_users(installs)
    raw_facts = {"fact_sessions": launches, "fact_ftue": ftue, "fact_toy_unlock": unlocks}
    return Star(
        dim_users=users,
        dim_ftue_steps=step_pairs(ftue).select(
            F.lit(None).cast("int").alias("ftue_step_id"), "ftue_steps", "action_order"
        ),
        **{name: _fact(name, raw, users, None)[0] if known_users else _complete_events(name, raw) for name, raw in raw_facts.items()},
    )


# ---------------------------------------------------------------- constraints


def check_constraints(installs: DataFrame, launches: DataFrame, ftue: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Violations the star schema would meet if the cleaned staging tables were loaded as they are."""
    valid = staging.valid_installs(installs)
    pk = (
        valid.select("usr_id", "platform", F.to_date(parse_client_time("install_time")).alias("d"))
        .distinct()
        .groupBy("usr_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("violations"))
        .select(F.lit("dim_users").alias("table_name"), F.lit("primary_key").alias("check_name"), "violations")
    )
    parents = valid.select("usr_id")
    facts = [
        ("fact_sessions", staging.dedupe_launches(launches), ["session_id", "time_spent"]),
        ("fact_ftue", staging.dedupe_ftue(ftue), ["ftue_steps", "ftue_stage", "time_spent"]),
        ("fact_toy_unlock", staging.dedupe_unlocks(unlocks), ["session_id", "toy_amount", "toy_name", "isnewtoy"]),
    ]
    out = pk
    for name, rows, required in facts:
        fk = orphan_rows(rows, parents, "usr_id").agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("foreign_key").alias("check_name"), "violations"
        )
        nn = rows.agg(not_null_violations(rows, required).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("not_null").alias("check_name"), "violations"
        )
        out = out.unionByName(fk).unionByName(nn)
    return out


# ---------------------------------------------------------------- load job

STAR_TABLES = ("dim_users", "dim_ftue_steps", "fact_sessions", "fact_ftue", "fact_toy_unlock")


def load_dim_users(spark: SparkSession, installs: DataFrame, target: str) -> DataFrame:
    """Insert unseen users into ``target/dim_users``; returns the stored dimension."""
    path = f"{target}/dim_users"
    existing = read_if_exists(spark, path, DIM_USERS_SCHEMA)
    new_rows = dim_users(installs, existing)
    write_table(new_rows, path, mode="append")
    return spark.read.schema(DIM_USERS_SCHEMA).parquet(path)


def load_dim_ftue_steps(spark: SparkSession, ftue: DataFrame, target: str) -> DataFrame:
    """Insert unseen (step, order) pairs into ``target/dim_ftue_steps``; returns the stored dimension."""
    path = f"{target}/dim_ftue_steps"
    existing = read_if_exists(spark, path, DIM_FTUE_STEPS_SCHEMA)
    write_table(dim_ftue_steps(ftue, existing), path, mode="append")
    return spark.read.schema(DIM_FTUE_STEPS_SCHEMA).parquet(path)


def load_fact(spark: SparkSession, loaded_rejected: tuple[DataFrame, DataFrame], target: str, name: str) -> DataFrame:
    """Replace ``target/name`` with the loaded rows and ``target/rejected/name`` with the rest."""
    loaded, rejected = loaded_rejected
    write_table(loaded, f"{target}/{name}")
    write_table(rejected, f"{target}/rejected/{name}")
    return spark.read.parquet(f"{target}/{name}")


def star_load(
    spark: SparkSession,
    installs: DataFrame,
    launches: DataFrame,
    ftue: DataFrame,
    unlocks: DataFrame,
    target: str,
) -> Star:
    """Validate, deduplicate, retype and load all five star tables under ``target``.

    Rerunning on the same input leaves every table unchanged: the dimensions only gain
    unseen keys and the facts are replaced by the same rows.
    """
    users = load_dim_users(spark, installs, target)
    steps = load_dim_ftue_steps(spark, ftue, target)
    sessions = load_fact(spark, fact_sessions(launches, users, saved), target, "fact_sessions")
    tutorial = load_fact(spark, fact_ftue(ftue, users, saved), target, "fact_ftue")
    toys = load_fact(spark, fact_toy_unlock(unlocks, users, saved), target, "fact_toy_unlock")
    return Star(users, steps, sessions, tutorial, toys)


def read_star(spark: SparkSession, target: str) -> Star:
    """The star tables a previous :func:`star_load` wrote under ``target``."""
    return Star(*[spark.read.parquet(f"{target}/{name}") for name in STAR_TABLES])


def row_counts(star: Star) -> DataFrame:
    """One row per star table: ``table_name`` and ``rows_written``."""
    out = None
    for name in STAR_TABLES:
        df = getattr(star, name)
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        out = c if out is None else out.unionByName(c)
    return out
