"""Spreading a quadratic self-join over many tasks.

Co-friend pairs come from joining a list with itself: a key (owner or line)
with ``d`` entries yields ``d * d`` rows.  A plain equi-join puts all of them
in one task, and a single hub list of a few thousand ids then dominates the
whole stage.  Here each key gets ``n`` salt buckets sized so that one bucket
produces at most ``pair_budget`` rows: the key's left rows are hashed into the
buckets and its right rows are copied into every bucket.  Light keys get one
bucket and no copies, so the common case costs nothing extra.

Nothing is dropped or capped: every pair is still produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendmesh.plans.workspace import stored

# Upper bound on join output rows produced by one salt bucket of one key.
PAIR_BUDGET = 1 << 22


def salt_count(left_rows: Column, right_weight: Column, pair_budget: int = PAIR_BUDGET) -> Column:
    """Buckets for a key: ``ceil(left * right / budget)``, at least 1, at most ``left``."""
    want = F.ceil(left_rows.cast("double") * right_weight.cast("double") / F.lit(float(pair_budget)))
    return F.least(F.greatest(left_rows, F.lit(1)), F.greatest(want, F.lit(1))).cast("int")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salts: str,
    hash_cols: list[str],
) -> DataFrame:
    """Inner join on ``key`` where both sides carry the key's bucket count ``salts``.

    ``hash_cols`` identify a left row well enough to spread the key's rows
    evenly.  The ``salts`` column of the right side is dropped.
    """
    lft = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*hash_cols), F.col(salts).cast("bigint")).cast("int")
    )
    rgt = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col(salts) - 1))
    ).drop(salts)
    return lft.join(rgt, [key, "_salt"]).drop("_salt")


# A key is heavy if it has more than this part of all rows.  So there are fewer heavy keys than this.
HEAVY_PART = 1000


def heavy_keys(counts: DataFrame, key: str, part: int = HEAVY_PART) -> DataFrame:
    """The keys with more than one in ``part`` rows, and how many tasks to spread each over: key, _tasks.

    ``counts`` has key and _rows.
    """
    fair = counts.agg(F.sum("_rows") / part).scalar()
    wanted = counts.withColumn("_tasks", F.least(F.ceil(F.col("_rows") / fair), F.col("_rows")))
    return wanted.where("_tasks > 1").select(key, "_tasks")


def spread_lookup(
    rows: DataFrame, table: DataFrame, key: str, by: list[str], how: str = "inner", counts: DataFrame | None = None, part: int = HEAVY_PART
) -> DataFrame:
    """Join ``rows`` with ``table``, which has few rows for each ``key``.

    A popular user may own or appear in a large share of ``rows``.  Such keys are
    found first, by counting.  Their rows are dealt out by the columns ``by``, and
    only their part of ``table`` is copied to the tasks that share them; all other
    rows of both sides are sent once.  Heavy keys are fewer than ``part`` and are
    broadcast.  ``counts`` (key, _rows), if already stored, saves the counting; without
    it ``rows`` is read twice, so a caller with a long plan stores it first.
    """
    counts = stored(rows.groupBy(key).agg(F.count("*").alias("_rows"))) if counts is None else counts
    heavy = F.broadcast(heavy_keys(counts, key, part))
    tasks = F.coalesce("_tasks", F.lit(1))
    dealt = rows.join(heavy, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*by), tasks)).drop("_tasks")
    copies = table.join(heavy, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), tasks - 1))).drop("_tasks")
    return dealt.join(copies, [key, "_salt"], how).drop("_salt")


def with_group_size(df: DataFrame, key: str, name: str, by: list[str], weight: str | None = None) -> DataFrame:
    """Add each ``key`` group's row count (or sum of ``weight``) as ``name``.

    A partial aggregate looked up by key, rather than a window, so no task
    gathers a group; ``by`` tells a group's rows apart.
    """
    sizes = df.groupBy(key).agg(F.count("*").alias("_rows"), (F.count("*") if weight is None else F.sum(weight)).alias(name))
    sizes = stored(sizes)
    return spread_lookup(df, sizes.select(key, name), key, by, counts=sizes.select(key, "_rows"))
