"""Operators against plain-Python versions on random dirty graphs.

A tiny pair budget forces the salted self-join to split every owner, so
these also check that spreading the work never changes a result.
"""

import random

import pytest
from pyspark.sql import functions as F

from friendmesh.operators import pairs, recommend
from tests import bruteforce as bf

BUDGETS = [1 << 22, 3]


def random_rows(seed, n_users=14, hub_entries=40):
    rnd = random.Random(seed)
    rows, line_id = [], 0
    for u in range(n_users):
        for _ in range(rnd.choice([0, 1, 1, 2, 3])):
            k = rnd.choice([0, 1, 2, 3, 5, 8])
            fs = [rnd.randrange(n_users + 4) for _ in range(k)]
            if fs and rnd.random() < 0.2:
                fs.append(u)  # the owner lists itself
            if fs and rnd.random() < 0.3:
                fs.append(fs[0])  # a repeated friend
            rows.append((line_id, u, fs))
            line_id += 1
    # a hub re-listed in many lines, with heavy repeats
    for _ in range(4):
        rows.append((line_id, 99, [rnd.randrange(6) for _ in range(hub_entries // 4)]))
        line_id += 1
    return rows


def adjacency_df(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, user_id bigint, friends array<bigint>")


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("budget", BUDGETS)
def test_scores_and_recommendations(spark, seed, budget):
    rows = random_rows(seed)
    adj = adjacency_df(spark, rows)
    got = {(r.user_id, r.candidate_id): r.mutual_count for r in pairs.mutual_friend_scores(adj, budget).collect()}
    assert got == bf.scores(rows)
    recs = {r.user_id: r.recommendations for r in recommend.recommend_friends(adj, budget).collect()}
    assert recs == bf.recommend(rows)
    top = {r.user_id: r.recommendations for r in recommend.recommend_friends_top(adj, 3, budget).collect()}
    assert top == {u: v[:3] for u, v in bf.recommend(rows).items()}
    targets = {0, 3, 5, 99, 1000}
    t_df = spark.createDataFrame([(t,) for t in targets], "user_id bigint")
    tr = {r.user_id: r.recommendations for r in recommend.recommend_for_targets(adj, t_df, budget).collect()}
    assert tr == {u: v for u, v in bf.recommend(rows).items() if u in targets}


@pytest.mark.parametrize("budget", BUDGETS)
def test_raw_pairs(spark, budget):
    rows = random_rows(3)
    adj = adjacency_df(spark, rows)
    got = pairs.co_friend_pairs(adj, budget).groupBy("via_id", "user_id", "candidate_id").count().collect()
    assert {(r.via_id, r.user_id, r.candidate_id): r["count"] for r in got} == dict(bf.co_friend_pairs(rows))
    counts = {(r.user_id, r.candidate_id): r.n for r in pairs.co_friend_pair_counts(adj, budget).collect()}
    expected = {}
    for (_, x, y), n in bf.co_friend_pairs(rows).items():
        expected[(x, y)] = expected.get((x, y), 0) + n
    assert counts == expected


@pytest.mark.parametrize("budget", BUDGETS)
def test_line_local_jobs(spark, budget):
    rows = random_rows(4)
    adj = adjacency_df(spark, rows)
    keep = {r.user_id: r.recommendations for r in recommend.recommend_friends_keep_empty(adj, min(budget, 256)).collect()}
    assert keep == bf.keep_empty(rows)
    targets = {0, 2, 4, 17, 99, 500}
    t_df = spark.createDataFrame([(t,) for t in targets], "user_id bigint")
    cand = {r.user_id: r.candidates for r in recommend.candidates_for_users(adj, t_df, min(budget, 256)).collect()}
    assert cand == bf.candidates(rows, targets)
    raw = pairs.target_line_pairs(adj, t_df, min(budget, 256)).groupBy("line_id", "via_id", "user_id", "candidate_id").count()
    assert {(r.line_id, r.via_id, r.user_id, r.candidate_id): r["count"] for r in raw.collect()} == dict(
        bf.target_pairs(rows, targets)
    )


def test_repartitioning_changes_nothing(spark):
    rows = random_rows(8)
    adj = adjacency_df(spark, rows)
    a = {r.user_id: r.recommendations for r in recommend.recommend_friends(adj).collect()}
    b = {r.user_id: r.recommendations for r in recommend.recommend_friends(adj.repartition(7, F.rand(3))).collect()}
    assert a == b


@pytest.mark.parametrize("block_entries", [1, 3, 256])
def test_line_pair_counts_short_and_long_lines(spark, block_entries):
    rows = random_rows(9, hub_entries=60)
    adj = adjacency_df(spark, rows)
    got = {(r.user_id, r.candidate_id): r.n for r in pairs.line_pair_counts(adj, block_entries).collect()}
    expected = {}
    for _, _, fs in rows:
        for i, x in enumerate(fs):
            for j, y in enumerate(fs):
                if i != j and x != y:
                    expected[(x, y)] = expected.get((x, y), 0) + 1
    assert got == expected


@pytest.mark.parametrize("block_entries", [1, 4, 256])
def test_target_jobs_short_and_long_lines(spark, block_entries):
    rows = random_rows(10, hub_entries=60)
    adj = adjacency_df(spark, rows)
    targets = {0, 1, 3, 5, 99, 700}
    t_df = spark.createDataFrame([(t,) for t in targets], "user_id bigint")
    cand = {r.user_id: r.candidates for r in recommend.candidates_for_users(adj, t_df, block_entries).collect()}
    assert cand == bf.candidates(rows, targets)
    raw = pairs.target_line_pairs(adj, t_df, block_entries).groupBy("line_id", "via_id", "user_id", "candidate_id").count()
    assert {(r.line_id, r.via_id, r.user_id, r.candidate_id): r["count"] for r in raw.collect()} == dict(
        bf.target_pairs(rows, targets)
    )
