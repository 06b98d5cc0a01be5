"""Friend recommendation: non-friends ranked by number of mutual friends.

The one-row-per-pair form (:func:`friendmesh.operators.pairs.mutual_friend_scores`)
is the scalable interface; the list form collects each user's candidates
into one array, which is what the text exports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendmesh.operators.graph import lines_of
from friendmesh.operators.pairs import (
    BLOCK_ENTRIES,
    PAIR_BUDGET,
    drop_existing_friends,
    mutual_friend_scores,
    mutual_friend_scores_by_load,
    open_line_pair_counts,
    target_joined_pairs,
    target_line_candidates,
    target_pair_counts,
)


def ranked_candidates(scores: DataFrame, count_col: str = "mutual_count") -> DataFrame:
    """user_id, recommendations: candidates by count descending, then id ascending.

    Sorting structs of (-count, id) inside the aggregate keeps the order
    deterministic whatever the partitioning.
    """
    return scores.groupBy("user_id").agg(
        F.transform(
            F.sort_array(
                F.collect_list(F.struct((-F.col(count_col)).alias("k"), F.col("candidate_id").alias("c")))
            ),
            lambda s: s["c"],
        ).alias("recommendations")
    )


def recommend_friends(adjacency: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Every user with a candidate: user_id, recommendations (no cut).

    Each user's lines are merged; counts multiply over repeated entries;
    candidates the user lists are removed; nobody is recommended to themselves.
    """
    return ranked_candidates(mutual_friend_scores(adjacency, pair_budget, whole_users=True))


def top_scores(adjacency: DataFrame, n: int, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """The mutual-friend scores of each user's first ``n`` candidates.

    Most users' scores lie in one task each, which picks the first ``n``.  Spark also
    limits the rows of a user who is spread over several tasks before they are
    shuffled, so at most ``n`` rows per user and task travel.
    """
    together, spread = mutual_friend_scores_by_load(adjacency, pair_budget)
    scores = together if spread is None else together.unionByName(spread)
    order = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), F.asc("candidate_id"))
    return scores.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def recommend_friends_top(adjacency: DataFrame, n: int = 10, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Like :func:`recommend_friends`, keeping each user's first ``n`` candidates."""
    return ranked_candidates(top_scores(adjacency, n, pair_budget))


def recommend_for_targets(adjacency: DataFrame, targets: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """recommend_friends rows of the target users only, computed from their neighbourhoods."""
    counts = target_pair_counts(adjacency, targets, pair_budget)
    scores = drop_existing_friends(counts, lines_of(adjacency, targets)).withColumnRenamed("n", "mutual_count")
    return ranked_candidates(scores)


def _with_empty_rows(ranked: DataFrame, users: DataFrame, list_col: str) -> DataFrame:
    """Left join users onto ranked lists, giving an empty array where none."""
    return users.join(ranked, "user_id", "left").select(
        "user_id", F.coalesce(F.col(list_col), F.array().cast("array<bigint>")).alias(list_col)
    )


def recommend_friends_keep_empty(lenient_adjacency: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Line-local recommendations; users with no candidate get an empty list.

    Pairs form only within a line, never across an owner's lines.  Rows go to
    every owner of a non-empty line and every id in a list of two or more
    entries.
    """
    scores = open_line_pair_counts(lenient_adjacency, block_entries)
    ranked = ranked_candidates(scores, "n")
    owners = lenient_adjacency.where(F.size("friends") > 0).select("user_id")
    co_listed = lenient_adjacency.where(F.size("friends") >= 2).select(
        F.explode("friends").alias("user_id")
    )
    users = owners.unionByName(co_listed).distinct()
    return _with_empty_rows(ranked, users, "recommendations")


def candidates_for_users(lenient_adjacency: DataFrame, targets: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Unranked distinct candidates for each target, from single lines.

    Rows go to targets that own a non-empty line or are co-listed with a
    different id; the list may be empty after removing the target's friends.
    """
    t = targets.select("user_id").distinct()
    raw = target_line_candidates(lenient_adjacency, t, block_entries)
    kept = drop_existing_friends(raw, lines_of(lenient_adjacency, t))
    ranked = kept.groupBy("user_id").agg(F.sort_array(F.collect_list("candidate_id")).alias("candidates"))
    owners = lenient_adjacency.where(F.size("friends") > 0).select("user_id").distinct().join(t, "user_id", "left_semi")
    users = owners.unionByName(raw.select("user_id")).distinct()
    return _with_empty_rows(ranked, users, "candidates")


def recommendation_reasons(adjacency: DataFrame, targets: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Why each candidate is recommended to each target.

    user_id (a target), candidate_id, mutual_count (as ranked by the
    recommendations) and via_ids: the owners, ascending, whose lists hold
    both users.  Only candidates the target does not list appear.
    """
    kept = drop_existing_friends(target_joined_pairs(adjacency, targets, pair_budget), lines_of(adjacency, targets))
    return kept.groupBy("user_id", "candidate_id").agg(
        F.sum(F.col("u_entries") * F.col("c_entries")).alias("mutual_count"),
        F.sort_array(F.collect_list("via_id")).alias("via_ids"),
    )
