"""How well recommendations foresee the friendships that come later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendmesh.operators.graph import distinct_edges
from friendmesh.operators.pairs import PAIR_BUDGET, SHARED, asked_lists, candidates_by_load
from friendmesh.plans.workspace import stored

# Marks candidates who became friends later.
GAINED = 4


def backtest_recommendations(past: DataFrame, later: DataFrame, top: int = 10, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """For every user with a new friend in ``later``, how the list made from ``past`` did.

    Columns: user_id, new_friends, candidates (length of the list), hits (new
    friends in it), hits_top10 (those among its first ``top``) and best_rank (the
    place of the first one).  Candidates are ranked as rows, never gathered
    into a list, so that a user may have any number of them.  Those of most users are ranked in
    the task that found them.
    """
    new = distinct_edges(later).where("user_id != friend_id").join(distinct_edges(past), ["user_id", "friend_id"], "left_anti")
    gained = stored(new.groupBy("user_id").agg(F.collect_list("friend_id").alias("ids")))
    lists = asked_lists(past, gained.select("user_id", F.lit(True).alias("asks"), F.lit(0).cast("byte").alias("level")))
    marks = gained.select("user_id", F.lit(GAINED).alias("tie"), "ids", F.lit(None).cast("array<tinyint>").alias("levels"))
    # New friends who are no candidates come last, so they change no rank.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n"), F.asc("candidate_id"))).cast("bigint")
    shared, new_friend = F.col("ties").bitwiseAND(SHARED) != 0, F.col("ties").bitwiseAND(GAINED) != 0
    results = [
        found.select("user_id", place.alias("rank"), shared.alias("shared"), new_friend.alias("gained"))
        .groupBy("user_id")
        .agg(
            F.count_if("gained").alias("new_friends"),
            F.count_if("shared").alias("candidates"),
            F.count_if(F.col("gained") & F.col("shared")).alias("hits"),
            F.count_if(F.col("gained") & F.col("shared") & (F.col("rank") <= top)).alias("hits_top10"),
            F.min(F.when(F.col("gained") & F.col("shared"), F.col("rank"))).alias("best_rank"),
        )
        for found in candidates_by_load(lists, marks, pair_budget)
    ]
    return reduce(DataFrame.unionByName, results)
