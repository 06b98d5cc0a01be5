"""Estimates against exact brute-force values on built graphs."""

import random

from friendmesh.operators import approx
from tests import bruteforce as bf
from tests.test_bruteforce import adjacency_df, random_rows


def hub_rows(seed=11, n=400, hub=300):
    """A graph with one hub listing `hub` distinct ids and many small lists."""
    rnd = random.Random(seed)
    rows = [(0, 100000, rnd.sample(range(n), hub))]
    for line_id in range(1, 200):
        rows.append((line_id, rnd.randrange(n), [rnd.randrange(n) for _ in range(rnd.randrange(1, 6))]))
    return rows


def test_no_pair_of_a_long_list_is_lost(spark):
    rows = hub_rows(n=1500, hub=1200)
    got = {(r.user_id, r.candidate_id): r.approx_mutual_count for r in approx.approx_mutual_friend_scores(adjacency_df(spark, rows)).collect()}
    assert got == {k: float(v) for k, v in bf.scores(rows).items()}


def test_distinct_users_and_list_sizes(spark):
    rows = hub_rows(seed=13)
    adj = adjacency_df(spark, rows)
    exact_users = len({u for _, u, _ in rows} | {f for _, _, fs in rows for f in fs})
    got = approx.approx_distinct_users(adj).collect()[0].approx_users
    assert abs(got - exact_users) <= 0.02 * exact_users
    sizes = {r.user_id: r.approx_candidates for r in approx.approx_candidate_list_sizes(adj).collect()}
    assert sizes == {u: float(len(v)) for u, v in bf.recommend(rows).items()}


def test_list_sizes_from_small_sketches(spark):
    rows = hub_rows(seed=17, n=1500, hub=1200)
    # This user lists nearly everyone who shares the hub's list, so that few candidates remain.
    listed = rows[0][2]
    rows.append((999, listed[0], listed[5:]))
    exact = {u: len(v) for u, v in bf.recommend(rows).items()}
    got = {r.user_id: r.approx_candidates for r in approx.approx_candidate_list_sizes(adjacency_df(spark, rows), lg_entries=9).collect()}
    assert got.keys() == exact.keys()
    assert got[listed[0]] == exact[listed[0]] < 100
    assert all(abs(got[u] - n) <= (0.2 * n if n >= 256 else 0) for u, n in exact.items())
    assert any(got[u] != n for u, n in exact.items())
