"""A stored friend graph that answers questions about a few users without reading the rest.

The rows lie in order of user over all files, in small row groups with a Bloom
filter on the user.  Parquet's statistics then rule out nearly all row groups for a
given user, and the filter rules out most of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.operators.graph import friend_multiplicities

# Bytes of a row group: small enough to skip much, large enough to read in one go.
ROW_GROUP_BYTES = 8 << 20


def write_graph(adjacency: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES, files: int | None = None) -> DataFrame:
    """Store user_id, friend_id, entries as a new folder, in order of user; return it read back.

    A user with very many friends is spread over several files.
    """
    edges = friend_multiplicities(adjacency)
    ranges = ["user_id", "friend_id"]
    dealt = edges.repartitionByRange(files, *ranges) if files else edges.repartitionByRange(*ranges)
    (
        dealt.sortWithinPartitions(*ranges)
        .write.mode("errorifexists")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .parquet(path)
    )
    return adjacency.sparkSession.read.parquet(path)


def stored_friends(spark: SparkSession, path: str, users: Sequence[int]) -> DataFrame:
    """user_id, friend_id, entries of the ``users`` named; the condition is pushed down to the files."""
    return spark.read.parquet(path).where(F.col("user_id").isin(list(users)))


def stored_mutual_friends(spark: SparkSession, path: str, user_a: int, user_b: int) -> DataFrame:
    """friend_id, ascending, of everyone whom both users list."""
    found = stored_friends(spark, path, [user_a, user_b]).groupBy("friend_id").agg(
        F.bool_or(F.col("user_id") == user_a).alias("a"), F.bool_or(F.col("user_id") == user_b).alias("b")
    )
    return found.where("a and b").select("friend_id").orderBy("friend_id")
