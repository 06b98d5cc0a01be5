"""Estimates that avoid the most expensive exact computations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.operators.graph import friend_multiplicities, lines_of
from friendmesh.operators.pairs import PAIR_BUDGET, drop_existing_friends, mutual_friend_scores, target_pair_counts
from friendmesh.operators.spread import spread_lookup
from friendmesh.plans.workspace import stored

# Relative standard deviation of the HyperLogLog++ distinct-user estimate.
DISTINCT_USERS_RSD = 0.005
# Sketches of friend lists keep two to this power of hashes: a standard error of at most 1.1 % for what is told from them.
LIST_LG_ENTRIES = 14


def approx_distinct_users(adjacency: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    """approx_users: HyperLogLog++ estimate of ids that own or appear in a line."""
    ids = adjacency.select(F.explode(F.concat(F.array("user_id"), "friends")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_users"))


def approx_candidate_list_sizes(adjacency: DataFrame, lg_entries: int = LIST_LG_ENTRIES, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """user_id, approx_candidates: about how long each user's recommendation list is; no list or pair is built.

    Every friend list becomes a Theta sketch of at most ``2 ** lg_entries`` hashes.
    A user's candidates are the union of the lists that hold the user, less
    the user's own.  Unions of up to that many ids are counted exactly, so a very long
    list costs each user on it a sketch, not a row for everyone else on it.

    What remains of a large union may be too small a part of it to be told from a
    sketch.  Those users, who list most of whom they could be offered, have
    their candidates counted one by one.
    """
    entries = stored(friend_multiplicities(adjacency).select("user_id", "friend_id"))
    sketched = F.theta_sketch_agg("friend_id", lg_entries).alias("_own")
    lists = stored(entries.groupBy("user_id").agg(sketched, F.max(F.col("friend_id") == F.col("user_id")).alias("_self")))
    held = entries.select(F.col("user_id").alias("via_id"), F.col("friend_id").alias("user_id"))
    via = lists.select(F.col("user_id").alias("via_id"), F.col("_own").alias("_list"))
    reached = spread_lookup(held, via, "via_id", ["user_id"], "inner").groupBy("user_id").agg(F.theta_union_agg("_list", lg_entries).alias("_reached"))
    left = F.coalesce(F.theta_sketch_estimate(F.theta_difference("_reached", "_own")), F.theta_sketch_estimate("_reached"))
    # The lists that hold a user hold that user too, who goes with the own list only if it names its owner.
    others = left - F.when(F.col("_self"), 0).otherwise(1)
    largest = F.greatest(F.theta_sketch_estimate("_reached"), F.theta_sketch_estimate("_own"))
    sizes = stored(reached.join(lists, "user_id", "left").select("user_id", others.alias("_n"), largest.alias("_largest")))
    unsure = (F.col("_largest") >= 2 ** (lg_entries - 1)) & (2 * F.col("_n") < F.col("_largest"))
    told = sizes.where(~unsure & (F.col("_n") > 0)).select("user_id", F.col("_n").cast("double").alias("approx_candidates"))
    counted = sizes.where(unsure).select("user_id")
    if counted.isEmpty():
        return told
    candidates = drop_existing_friends(target_pair_counts(adjacency, counted, pair_budget), lines_of(adjacency, counted))
    return told.unionByName(candidates.groupBy("user_id").agg(F.count("*").cast("double").alias("approx_candidates")))


def approx_mutual_friend_scores(adjacency: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """user_id, candidate_id, approx_mutual_count for every non-friend candidate.

    Repeated entries are multiplied, not paired one by one, and an owner's
    long list is paired by many tasks.  The counts are therefore exact, and no
    pair is missing however long the list that holds it.
    """
    scores = mutual_friend_scores(adjacency, pair_budget)
    return scores.select("user_id", "candidate_id", F.col("mutual_count").cast("double").alias("approx_mutual_count"))
