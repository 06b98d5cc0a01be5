"""Erasing users who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_users(adjacency: DataFrame, forgotten: DataFrame) -> DataFrame:
    """The adjacency rows of everyone but ``forgotten`` (column user_id), whose ids leave all lists.

    What stays of a list keeps its order and repeats; it may be empty.  Only lines
    that hold a forgotten id are rewritten.
    """
    gone = forgotten.select("user_id").distinct()
    kept = adjacency.join(gone, "user_id", "left_anti").select("line_id", "user_id", "friends")
    named = kept.select("line_id", F.explode(F.array_distinct("friends")).alias("user_id")).join(gone, "user_id", "left_semi")
    per_line = named.groupBy("line_id").agg(F.collect_list("user_id").alias("_gone"))
    cleaned = F.filter("friends", lambda f: ~F.array_contains("_gone", f))
    return kept.join(per_line, "line_id", "left").select(
        "line_id", "user_id", F.when(F.col("_gone").isNull(), F.col("friends")).otherwise(cleaned).alias("friends")
    )
