"""Co-friend pairs: two ids listed by the same owner (or on the same line).

Everything is computed from multiplicities rather than raw entries.  The
number of pair rows for ids x and y under one owner is ``m(x) * m(y)``, so
counting needs one row per distinct (owner, id) and never materialises the
bag's repeats.  Counts for all users send whole lists to the users on them and
pair them there.  Jobs that need the pairs themselves, or those of few users, join
each owner's entries with :func:`friendmesh.operators.spread.spread_join`, so hub lists do not land in
one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendmesh.operators.graph import friend_multiplicities, lines_of
from friendmesh.operators.spread import PAIR_BUDGET, salt_count, spread_join, spread_lookup, with_group_size
from friendmesh.plans.workspace import stored

# Entries in a block of a list.
BLOCK_ENTRIES = 256
# What ties a user to a candidate, as bits: the user lists the candidate, or both are on one list.  Callers add bits from 4 on.
LISTED, SHARED = 1, 2


def joined_pairs(weights: DataFrame, key: str, left: DataFrame | None = None) -> DataFrame:
    """Pairs of different ids sharing ``key``, with both multiplicities.

    Columns: key, via_id, user_id, candidate_id, u_entries, c_entries.
    ``left`` (default ``weights``) restricts the user side.
    """
    lft = weights if left is None else left
    carry = ["via_id"] if key != "via_id" else []
    rgt = weights.select(
        key,
        F.col("user_id").alias("candidate_id"),
        F.col("entries").alias("c_entries"),
        "_salts",
    )
    joined = spread_join(
        lft.select(key, *carry, "user_id", F.col("entries").alias("u_entries"), "_salts"),
        rgt,
        key,
        "_salts",
        [key, "user_id"],
    )
    return joined.where("user_id != candidate_id").select(key, *carry, "user_id", "candidate_id", "u_entries", "c_entries")


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_id", "candidate_id").agg(
        F.sum(F.col("u_entries") * F.col("c_entries")).alias("n")
    )


def _slices(ids: str, block_entries: int) -> Column:
    """The array column ``ids`` cut into blocks of so many entries."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(ids), F.lit(1)), F.lit(block_entries))
    return F.transform(starts, lambda i: F.slice(ids, i, block_entries))


def _owner_lists(adjacency: DataFrame, block_entries: int) -> DataFrame:
    """A row for each owner: user_id, blocks of the merged list: how often (entries) the owner lists each of some ids, in order."""
    alike = friend_multiplicities(adjacency).groupBy("user_id", "entries").agg(F.sort_array(F.collect_list("friend_id")).alias("ids"))
    blocks = alike.select("user_id", "entries", F.explode(_slices("ids", block_entries)).alias("ids"))
    return blocks.groupBy("user_id").agg(F.collect_list(F.struct("entries", "ids")).alias("blocks"))


def _line_lists(adjacency: DataFrame, block_entries: int) -> DataFrame:
    """The same for each line by itself, its repeated entries staying repeated."""
    once = F.lit(1).cast("bigint").alias("entries")
    ordered = adjacency.select("user_id", F.sort_array("friends").alias("friends"))
    return ordered.select("user_id", F.transform(_slices("friends", block_entries), lambda ids: F.struct(once, ids.alias("ids"))).alias("blocks"))


def _list_length() -> Column:
    return F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, block: n + F.size(block["ids"]))


def _tasks(lists: DataFrame) -> int:
    """Enough tasks for each to make about ``PAIR_BUDGET`` pairs."""
    pairs = lists.agg(F.sum((_list_length() * _list_length()).cast("double"))).first()[0] or 0
    return max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIR_BUDGET))


def _busy_users(lists: DataFrame, pair_budget: int) -> DataFrame:
    """Users with more than ``pair_budget`` pairs, and how many tasks to deal each to: user_id, _parts."""
    held = lists.select(F.explode(F.flatten("blocks.ids")).alias("user_id"), _list_length().alias("_length"))
    parts = F.ceil(F.sum("_length") / pair_budget).cast("int").alias("_parts")
    return held.groupBy("user_id").agg(parts).where("_parts > 1")


def _two_blocks(lists: DataFrame) -> DataFrame:
    """Every two blocks of every list: _a, _b, weight of their pairs, and _same for a block with itself."""
    # They are dealt out by themselves, so that a very long list is sent by many tasks.
    two = lists.select("blocks", F.posexplode("blocks").alias("_i", "_a")).select("_i", "_a", F.posexplode("blocks").alias("_j", "_b"))
    dealt = two.repartition(F.xxhash64("_a", "_b"))
    return dealt.select("_a", "_b", (F.col("_a.entries") * F.col("_b.entries")).alias("weight"), F.expr("_i = _j").alias("_same"))


def _shares_with_own(lists: DataFrame) -> DataFrame:
    """user_id, weight, ids: each block of every list that holds the user, and with weight 0 those of the user's own list."""
    shares = _two_blocks(lists).select(F.explode("_a.ids").alias("user_id"), "weight", F.col("_b.ids").alias("ids"))
    return shares.unionByName(lists.select("user_id", F.lit(0).cast("bigint").alias("weight"), F.explode("blocks.ids").alias("ids")))


def _open_counts(shares: DataFrame) -> DataFrame:
    """user_id, candidate_id, n for different ids, without candidates whom the user lists."""
    rows = shares.select("user_id", "weight", F.explode("ids").alias("candidate_id")).where("user_id != candidate_id")
    counts = rows.groupBy("user_id", "candidate_id").agg(F.sum("weight").alias("n"), F.min("weight").alias("_least"))
    return counts.where("_least > 0").select("user_id", "candidate_id", "n")


def _counted_by_user(lists: DataFrame) -> DataFrame:
    """user_id, candidate_id, n for different ids on one of the stored ``lists``, without candidates whom the user lists.

    Every user gets the lists that hold the user, as arrays.  They are paired and
    counted in the task that they are sent to, so the pairs themselves, by far the most
    rows, are never shuffled.  A user's rows stay together, and what is then grouped by user
    needs no shuffle.
    """
    return _open_counts(_shares_with_own(lists).repartition(_tasks(lists), "user_id"))


def _counted(lists: DataFrame, pair_budget: int, open_only: bool) -> DataFrame:
    """user_id, candidate_id, n for different ids on one of the stored ``lists``; ``open_only`` leaves out candidates whom the user lists.

    Two users share as many lists one way as the other.  So only the one with the
    larger id gets the lists, of which only the smaller ids are sent, and both
    rows are made from one count.  A user with more than ``pair_budget`` pairs is dealt to several
    tasks, each for its own part of the candidates.
    """
    smaller = F.filter("ids", lambda i: i < F.col("user_id"))
    members = _two_blocks(lists).select("weight", "_same", F.col("_b.ids").alias("ids"), F.posexplode("_a.ids").alias("_at", "user_id"))
    # Blocks are in order of id, so in a user's own block the smaller ids are those before the user.
    shares = members.where("_at > 0 or not _same").select("user_id", "weight", F.when(F.col("_same"), F.slice("ids", 1, F.col("_at"))).otherwise(smaller).alias("ids"))
    if open_only:  # weight -1 marks those whom the user lists, -2 those who list the user
        own = lists.select("user_id", F.explode("blocks.ids").alias("ids"))
        larger = own.select(F.explode(F.filter("ids", lambda i: i > F.col("user_id"))).alias("_id"), F.array("user_id").alias("ids"))
        shares = shares.unionByName(own.select("user_id", F.lit(-1).cast("bigint").alias("weight"), smaller.alias("ids")))
        shares = shares.unionByName(larger.select(F.col("_id").alias("user_id"), F.lit(-2).cast("bigint").alias("weight"), "ids"))
    cut = F.when(F.col("_parts").isNull(), F.array("ids")).otherwise(F.transform("ids", lambda i: F.array(i)))
    part = F.coalesce(F.pmod(F.xxhash64("ids"), "_parts"), F.lit(0)).alias("_part")
    parted = shares.join(F.broadcast(_busy_users(lists, pair_budget)), "user_id", "left")
    dealt = parted.select("user_id", "weight", "_parts", F.explode(cut).alias("ids")).select("user_id", "weight", "ids", part)
    rows = dealt.repartition(_tasks(lists), "user_id", "_part").select("user_id", "_part", "weight", F.explode("ids").alias("candidate_id"))
    counts = rows.where("user_id != candidate_id").groupBy("user_id", "_part", "candidate_id").agg(
        F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("n"), F.max(F.col("weight") == -1).alias("_lists"), F.max(F.col("weight") == -2).alias("_listed")
    )
    ways = [
        F.struct(F.col(u).alias("user_id"), F.col(c).alias("candidate_id"), "n", F.col(known).alias("_known"))
        for u, c, known in (("user_id", "candidate_id", "_lists"), ("candidate_id", "user_id", "_listed"))
    ]
    return counts.where("n is not null").select(F.inline(F.array(*ways))).where("not _known").drop("_known")


def co_friend_pair_counts(adjacency: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Per ordered pair of different ids: user_id, candidate_id, n.

    Each owner's lines are merged; n sums m(user) * m(candidate) over owners.
    Existing friendships are kept.
    """
    return _counted(stored(_owner_lists(adjacency, BLOCK_ENTRIES)), pair_budget, open_only=False)


def co_friend_pairs(adjacency: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Every ordered co-friend pair row: via_id, user_id, candidate_id.

    An owner listing a twice and b three times yields six rows (a, b) and six
    (b, a).  The rows are generated from one joined row per distinct pair, so
    the repeats are produced inside the task that writes them.  Left entries
    are expanded before the join and spread by the owner's total pair rows.
    """
    m = stored(friend_multiplicities(adjacency).toDF("via_id", "user_id", "entries"))
    m = with_group_size(m, "via_id", "_bag", ["user_id"], weight="entries")
    m = m.withColumn("_salts", salt_count(F.col("_bag"), F.col("_bag"), pair_budget))
    left = m.select(
        "via_id", "user_id", "_salts", F.explode(F.sequence(F.lit(1), F.col("entries"))).alias("_k")
    )
    right = m.select("via_id", F.col("user_id").alias("candidate_id"), F.col("entries").alias("_ce"), "_salts")
    joined = spread_join(left, right, "via_id", "_salts", ["via_id", "user_id", "_k"])
    return joined.where(F.col("user_id") != F.col("candidate_id")).select(
        "via_id", "user_id", F.explode(F.array_repeat(F.col("candidate_id"), F.col("_ce").cast("int"))).alias("candidate_id")
    )


def drop_existing_friends(scores: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Remove every (user_id, candidate_id) where the user lists the candidate.

    An anti join: all copies of a listed pair go, all copies of the rest stay.
    Blocking is directed: u listing c blocks (u, c), not (c, u).
    """
    listed = friend_multiplicities(adjacency).select(
        "user_id", F.col("friend_id").alias("candidate_id")
    )
    return scores.join(listed, ["user_id", "candidate_id"], "left_anti")


def mutual_friend_scores(adjacency: DataFrame, pair_budget: int = PAIR_BUDGET, whole_users: bool = False) -> DataFrame:
    """user_id, candidate_id, mutual_count for every non-friend candidate; ``whole_users`` keeps a user's rows in one task."""
    lists = stored(_owner_lists(adjacency, BLOCK_ENTRIES))
    counts = _counted_by_user(lists) if whole_users else _counted(lists, pair_budget, open_only=True)
    return counts.withColumnRenamed("n", "mutual_count")


def mutual_friend_scores_by_load(adjacency: DataFrame, pair_budget: int = PAIR_BUDGET) -> tuple[DataFrame, DataFrame | None]:
    """:func:`mutual_friend_scores` of most users, with each user's rows in one task, and of users with more than ``pair_budget`` pairs.

    The latter are few.  Their rows are spread over all tasks; there is no second table without such users.
    """
    lists = stored(_owner_lists(adjacency, BLOCK_ENTRIES))
    shares, busy = _shares_with_own(lists), stored(_busy_users(lists, pair_budget).select("user_id"))
    if busy.isEmpty():
        return _counted_by_user(lists).withColumnRenamed("n", "mutual_count"), None
    others = shares.join(F.broadcast(busy), "user_id", "left_anti").repartition(_tasks(lists), "user_id")
    spread = shares.join(F.broadcast(busy), "user_id", "left_semi")
    return tuple(_open_counts(part).withColumnRenamed("n", "mutual_count") for part in (others, spread))


def asked_lists(adjacency: DataFrame, people: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """The stored lists of all owners, with what :func:`candidates_by_load` needs to know of those on them: user_id, blocks.

    ``people`` has user_id, asks (whether candidates are wanted for this user) and level, a small number that
    goes with the user as a candidate.  Ids that are missing there do not ask.
    """
    about = people.select(F.col("user_id").alias("friend_id"), "asks", "level")
    known = spread_lookup(stored(friend_multiplicities(adjacency)), about, "friend_id", ["user_id"], "left")
    alike = known.groupBy("user_id", "entries").agg(F.sort_array(F.collect_list(F.struct("friend_id", "asks", "level"))).alias("ids"))
    blocks = alike.select("user_id", "entries", F.explode(_slices("ids", block_entries)).alias("_members"))
    asking = F.filter("_members", lambda member: member["asks"])["friend_id"].alias("asking")
    block = F.struct("entries", F.col("_members.friend_id").alias("ids"), F.col("_members.level").alias("levels"), asking)
    return stored(blocks.groupBy("user_id").agg(F.collect_list(block).alias("blocks")))


def candidates_by_load(lists: DataFrame, further: DataFrame, pair_budget: int = PAIR_BUDGET) -> list[DataFrame]:
    """user_id, candidate_id, n, ties, level: whom the asking users of :func:`asked_lists` could befriend.

    ``n`` is the number of pairs under common owners, ``ties`` all bits that apply.  ``further`` gives
    candidates for other reasons: user_id, tie, ids, levels.  Whom a user lists is left out.

    All reasons are sent to the user as arrays and are put together in that task, so candidates,
    by far the most rows, are never shuffled.  The first table has each user's rows in one task.  There is a
    second one if some users have more than ``pair_budget`` pairs; their rows are spread over all tasks.
    """
    none = F.lit(0).cast("bigint").alias("weight")
    sharing = _two_blocks(lists).select(
        F.explode("_a.asking").alias("user_id"), "weight", F.lit(SHARED).alias("tie"), F.col("_b.ids").alias("ids"), F.col("_b.levels").alias("levels")
    )
    own = lists.select("user_id", F.explode("blocks").alias("_b")).select("user_id", none, F.lit(LISTED).alias("tie"), "_b.ids", "_b.levels")
    shares = sharing.unionByName(own).unionByName(further.select("user_id", none, "tie", "ids", "levels"))

    def put_together(part: DataFrame) -> DataFrame:
        rows = part.select("user_id", "weight", "tie", "levels", F.posexplode("ids").alias("_at", "candidate_id")).where("user_id != candidate_id")
        rows = rows.select("user_id", "candidate_id", "weight", "tie", F.get("levels", "_at").alias("level"))
        found = rows.groupBy("user_id", "candidate_id").agg(F.sum("weight").alias("n"), F.bit_or("tie").alias("ties"), F.max("level").alias("level"))
        return found.where(F.col("ties").bitwiseAND(LISTED) == 0)

    busy, tasks = stored(_busy_users(lists, pair_budget).select("user_id")), _tasks(lists)
    if busy.isEmpty():
        return [put_together(shares.repartition(tasks, "user_id"))]
    others = shares.join(F.broadcast(busy), "user_id", "left_anti").repartition(tasks, "user_id")
    return [put_together(others), put_together(shares.join(F.broadcast(busy), "user_id", "left_semi"))]


def target_joined_pairs(adjacency: DataFrame, targets: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """:func:`joined_pairs` under each owner, restricted to pairs whose user is a target.

    Only the lines of owners who list a target go further.  Their merged lists
    are stored once, as both sides of the join read them.  An owner's list
    is copied as often as its own targets call for, so the work scales with the
    targets' neighbourhoods.
    """
    t = targets.select("user_id").distinct().withColumn("_target", F.lit(True))
    entries = adjacency.select("line_id", F.col("user_id").alias("via_id"), F.explode("friends").alias("user_id"))
    owners = spread_lookup(entries, t, "user_id", ["line_id"], "left_semi").select(F.col("via_id").alias("user_id"))
    m = friend_multiplicities(lines_of(adjacency, owners)).toDF("via_id", "user_id", "entries")
    listed = stored(spread_lookup(m, t, "user_id", ["via_id"], "left"))
    salts = salt_count(F.count("_target"), F.count("*"), pair_budget).alias("_salts")
    # Few owners need more than one task, so that this is mostly an empty table.
    spread = listed.groupBy("via_id").agg(salts).where("_salts > 1")
    weights = spread_lookup(listed, spread, "via_id", ["user_id"], "left").fillna(1, ["_salts"])
    return joined_pairs(weights, "via_id", left=weights.where("_target"))


def target_pair_counts(adjacency: DataFrame, targets: DataFrame, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """co_friend_pair_counts restricted to pairs whose user is a target."""
    return _summed(target_joined_pairs(adjacency, targets, pair_budget))


def _line_blocks(adjacency: DataFrame, block_entries: int) -> DataFrame:
    """Every line cut into blocks of its entries: line_id, via_id, _block."""
    return adjacency.select("line_id", F.col("user_id").alias("via_id"), F.explode(_slices("friends", block_entries)).alias("_block"))


def line_pair_counts(adjacency: DataFrame, block_entries: int = BLOCK_ENTRIES, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Pair counts within single lines, never across an owner's lines.

    In each line every two positions with different ids add one to both
    orders, i.e. m_line(x) * m_line(y) per line.  user_id, candidate_id, n.
    """
    return _counted(stored(_line_lists(adjacency, block_entries)), pair_budget, open_only=False)


def open_line_pair_counts(adjacency: DataFrame, block_entries: int = BLOCK_ENTRIES, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """:func:`line_pair_counts` without candidates whom the user lists on any line; a user's rows stay in one task."""
    return _counted_by_user(stored(_line_lists(adjacency, block_entries)))


def target_line_pairs(adjacency: DataFrame, targets: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Raw co-listings of targets within single lines.

    For each line, each distinct target t in it and each entry c != t (repeats
    give repeated rows): line_id, via_id, user_id (= t), candidate_id.
    """
    t = targets.select("user_id").distinct()
    entries = adjacency.select("line_id", F.explode("friends").alias("user_id"))
    hits = spread_lookup(entries, t, "user_id", ["line_id"], "left_semi").distinct()
    # Lines without a target are not cut into blocks.
    lines = adjacency.join(hits.select("line_id").distinct(), "line_id", "left_semi")
    rows = hits.join(_line_blocks(lines, block_entries), "line_id")
    return rows.select("line_id", "via_id", "user_id", F.explode("_block").alias("candidate_id")).where(
        F.col("user_id") != F.col("candidate_id")
    )


def target_line_candidates(adjacency: DataFrame, targets: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Distinct (user_id, candidate_id) co-listed in one line, user a target."""
    return target_line_pairs(adjacency, targets, block_entries).select("user_id", "candidate_id").distinct()
