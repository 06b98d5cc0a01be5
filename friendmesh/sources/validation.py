"""Per-file load accounting for both exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.sources.adjacency import classify_adjacency_lines
from friendmesh.sources.profiles import classify_profile_lines


def load_validation_summary(friend_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """source, file_name, lines, accepted, quarantined, skipped.

    One pass over each export; the per-file counts are a single partial and
    final aggregation on file_name.
    """
    adj = classify_adjacency_lines(friend_lines)
    friends = adj.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if((F.col("n_fields") == 2) & F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    ).withColumn("source", F.lit("friends"))
    prof = classify_profile_lines(profile_lines)
    users = prof.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("user_id").isNotNull()).alias("accepted"),
        F.count_if(F.col("user_id").isNull()).alias("quarantined"),
    ).withColumn("source", F.lit("users"))
    return friends.unionByName(users).select(
        "source",
        "file_name",
        "lines",
        "accepted",
        "quarantined",
        (F.col("lines") - F.col("accepted") - F.col("quarantined")).alias("skipped"),
    )
