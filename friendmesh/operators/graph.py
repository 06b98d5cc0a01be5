"""Edges and per-user graph operators.

An edge is one list entry: (user_id = owner, friend_id = entry).  Edges form a
bag; nothing here symmetrises or deduplicates the graph unless it says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.operators.spread import spread_lookup



def friend_edges(adjacency: DataFrame) -> DataFrame:
    """One row per list entry: line_id, position (from 1), user_id, friend_id."""
    return adjacency.select(
        "line_id", "user_id", F.posexplode("friends").alias("_pos", "friend_id")
    ).select(
        "line_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "user_id",
        "friend_id",
    )


def friend_multiplicities(adjacency: DataFrame) -> DataFrame:
    """How often each owner lists each id over all its lines: user_id, friend_id, entries.

    Partial aggregation collapses repeats before the shuffle, so an owner
    re-listed in every export costs one row per distinct friend.
    """
    return (
        adjacency.select("user_id", F.explode("friends").alias("friend_id"))
        .groupBy("user_id", "friend_id")
        .agg(F.count("*").alias("entries"))
    )


def distinct_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) over all of each owner's lines."""
    return friend_multiplicities(adjacency).select("user_id", "friend_id")


def friends_of(adjacency: DataFrame, users: DataFrame) -> DataFrame:
    """For each user in ``users`` (column user_id): user_id, friend_id, entries."""
    return friend_multiplicities(lines_of(adjacency, users))


def lines_of(adjacency: DataFrame, users: DataFrame) -> DataFrame:
    """The adjacency lines that one of ``users`` (column user_id) owns."""
    return spread_lookup(adjacency, users.select("user_id").distinct(), "user_id", ["line_id"], "left_semi")


def listed_by(adjacency: DataFrame) -> DataFrame:
    """Reverse adjacency: user_id (the listed id), owners ascending, entries.

    Only entries whose owner differs from the listed id count.
    """
    m = friend_multiplicities(adjacency).where(F.col("user_id") != F.col("friend_id"))
    return m.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.sort_array(F.collect_list("user_id")).alias("owners"),
        F.sum("entries").alias("entries"),
    )


def listed_by_rows(adjacency: DataFrame) -> DataFrame:
    """Reverse adjacency with a row for each listed id and owner: user_id (the listed id), owner_id, entries.

    A popular id has as many rows as owners, which any number of tasks may hold.
    """
    m = friend_multiplicities(adjacency).where(F.col("user_id") != F.col("friend_id"))
    return m.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("owner_id"), "entries")


def asymmetric_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct one-way edges (user_id, friend_id): friend_id never lists user_id back."""
    d = distinct_edges(adjacency).where(F.col("user_id") != F.col("friend_id"))
    back = d.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")
    )
    return d.join(back, ["user_id", "friend_id"], "left_anti")


def dirty_list_entries(adjacency: DataFrame) -> DataFrame:
    """Per line and distinct entry that is the owner or repeated within the line.

    Columns: line_id, friend_id, user_id, kind (self or repeat), occurrences.
    """
    per_line = (
        adjacency.select("line_id", "user_id", F.explode("friends").alias("friend_id"))
        .groupBy("line_id", "user_id", "friend_id")
        .agg(F.count("*").alias("occurrences"))
    )
    is_self = F.col("friend_id") == F.col("user_id")
    return per_line.where(is_self | (F.col("occurrences") > 1)).select(
        "line_id",
        "friend_id",
        "user_id",
        F.when(is_self, F.lit("self")).otherwise(F.lit("repeat")).alias("kind"),
        "occurrences",
    )


def users_on_several_lines(adjacency_with_files: DataFrame) -> DataFrame:
    """Owners with two or more lines: user_id, n_lines, n_files, identical_lines.

    ``adjacency_with_files`` carries file_name next to user_id and friends.
    identical_lines is n_lines minus the number of distinct lists (entries and
    order both matter).
    """
    return (
        adjacency_with_files.groupBy("user_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.countDistinct("file_name").alias("n_files"),
            F.countDistinct("friends").alias("_lists"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "user_id",
            "n_lines",
            "n_files",
            (F.col("n_lines") - F.col("_lists")).alias("identical_lines"),
        )
    )


def dangling_friend_ids(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listed ids with neither a profile nor a line of their own: friend_id, entries."""
    listed = (
        adjacency.select(F.explode("friends").alias("friend_id"))
        .groupBy("friend_id")
        .agg(F.count("*").alias("entries"))
    )
    owners = adjacency.select(F.col("user_id").alias("friend_id")).distinct()
    profiled = profiles.select(F.col("user_id").alias("friend_id")).distinct()
    return listed.join(owners, "friend_id", "left_anti").join(
        profiled, "friend_id", "left_anti"
    )


def user_degrees(adjacency: DataFrame) -> DataFrame:
    """Work sizing per id: lines, entries, distinct_friends, listed, pair_volume.

    Every id that owns a line or appears in one gets a row: an id that appears
    only in its own list is an owner, any other appears in ``listed``.  The
    partial counts are unioned and summed in one aggregation, avoiding outer
    joins.
    """
    m = friend_multiplicities(adjacency)
    owned = adjacency.groupBy("user_id").agg(
        F.count("*").alias("lines"), F.sum(F.size("friends")).alias("entries")
    )
    distinct_friends = m.groupBy("user_id").agg(F.count("*").alias("distinct_friends"))
    listed = (
        m.where(F.col("user_id") != F.col("friend_id"))
        .groupBy(F.col("friend_id").alias("user_id"))
        .agg(F.sum("entries").alias("listed"))
    )
    zero = F.lit(0).cast("bigint")
    parts = (
        owned.select("user_id", "lines", "entries", zero.alias("distinct_friends"), zero.alias("listed"))
        .unionByName(
            distinct_friends.select("user_id", zero.alias("lines"), zero.alias("entries"), "distinct_friends", zero.alias("listed"))
        )
        .unionByName(
            listed.select("user_id", zero.alias("lines"), zero.alias("entries"), zero.alias("distinct_friends"), "listed")
        )
    )
    return parts.groupBy("user_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("entries").alias("entries"),
        F.sum("distinct_friends").alias("distinct_friends"),
        F.sum("listed").alias("listed"),
    ).select(
        "user_id",
        "lines",
        "entries",
        "distinct_friends",
        "listed",
        (F.col("entries") * (F.col("entries") - 1)).alias("pair_volume"),
    )
