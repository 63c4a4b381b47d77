"""Toys to recommend, by what other owners of a player's toys own.

A player's toys stand in one row as catalogue numbers, which follow the order of the names. All
work on a player happens beside that row, so only players, never their candidates, are shuffled,
unless the catalogue has too many similar toys to send to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.keys import surrogate_key
from trellis.session import checkpointed

#: Pairs of similar toys that are sent to every task (about 40 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000


def toy_similarity(collections: DataFrame) -> DataFrame:
    """Owners of both toys as a share of owners of either, for every two toys that somebody owns together.

    ``collections`` has one row per user with the distinct ``toys``. A user's pairs number at most
    the catalogue's, and are counted before they move.
    """
    owned = collections.select("toys", F.explode("toys").alias("toy"))
    owners = owned.groupBy("toy").agg(F.count(F.lit(1)).alias("owners"))
    pairs = owned.select("toy", F.explode("toys").alias("other_toy")).where("toy != other_toy")
    both = pairs.groupBy("toy", "other_toy").agg(F.count(F.lit(1)).alias("both"))
    sized = both.join(owners, "toy").join(owners.select(F.col("toy").alias("other_toy"), F.col("owners").alias("other_owners")), "other_toy")
    return sized.select("toy", "other_toy", (F.col("both") / (F.col("owners") + F.col("other_owners") - F.col("both"))).alias("score"))


def toy_recommendations(fact_toy_unlock: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` toys for each owner of toys, best first, each with the owned toy most similar to it.

    Of an owned toy's list of similar toys, only the first places matter: whatever stands before
    a recommended toy there is owned or recommended too. So a user with n toys reads n + count - 1
    places of each list, and nothing is lost.
    """
    owned = checkpointed(fact_toy_unlock.where("usr_id is not null and toy_name is not null").select("usr_id", "toy_name").distinct())
    catalogue = checkpointed(surrogate_key(owned.select("toy_name").distinct(), "toy", ["toy_name"]).withColumn("toy", F.col("toy").cast("int")))
    collections = checkpointed(owned.join(catalogue, "toy_name").groupBy("usr_id").agg(F.collect_list("toy").alias("toys")))
    best_first = Window.partitionBy("toy").orderBy(F.desc("score"), "other_toy")
    similar = checkpointed(toy_similarity(collections).withColumn("place", F.row_number().over(best_first)))
    if similar.count() <= BROADCAST_PAIRS:
        similar = F.broadcast(similar)
    near = collections.repartition("usr_id").select("usr_id", "toys", F.explode("toys").alias("toy")).join(similar, "toy")
    new = near.where((F.col("place") < F.size("toys") + count) & ~F.array_contains("toys", F.col("other_toy")))
    reason = F.min(F.struct((-F.col("score")).alias("minus"), "toy"))
    candidates = new.groupBy("usr_id", "other_toy").agg(reason.alias("reason"))
    position = F.row_number().over(Window.partitionBy("usr_id").orderBy("reason.minus", "other_toy"))
    ranked = candidates.withColumn("position", position).where(F.col("position") <= count)
    named = ranked.join(catalogue.select(F.col("toy").alias("other_toy"), "toy_name"), "other_toy")
    named = named.join(catalogue.select(F.col("toy").alias("_reason"), F.col("toy_name").alias("because_of")), F.col("reason.toy") == F.col("_reason"))
    return named.select("usr_id", "position", "toy_name", "because_of", (-F.col("reason.minus")).alias("score"))
