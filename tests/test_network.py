"""Distances, communities, influence and the backtest against plain-Python versions on random graphs."""

from collections import Counter, defaultdict

import pytest

from friendmesh.operators import backtest
from tests import bruteforce as bf
from tests.test_bruteforce import adjacency_df, random_rows

CHAIN = [(100 + i, 200 + i, [201 + i]) for i in range(9)]  # 200 -> 201 -> ... -> 209
ALONE = [(120, 300, []), (121, 301, [301])]


def links_of(rows):
    out = defaultdict(set)
    for _, u, fs in rows:
        out[u].update(f for f in fs if f != u)
    return out


def users_of(rows):
    return {u for _, u, _ in rows} | {f for _, _, fs in rows for f in fs}


def steps(links, a, b):
    seen, front, n = {a}, {a}, 0
    while front:
        if b in front:
            return n
        front = {v for u in front for v in links.get(u, ())} - seen
        seen |= front
        n += 1
    return None


def communities(rows, rounds):
    near = defaultdict(set)
    for u, fs in links_of(rows).items():
        for f in fs:
            near[u].add(f)
            near[f].add(u)
    home = {u: u for u in users_of(rows)}
    for _ in range(rounds):
        moved = dict(home)
        for u in near:
            total = Counter()
            for v in near[u]:
                total[home[v]] += 1 + len(near[u] & near[v])
            moved[u] = min(total, key=lambda c: (-total[c], c))
        home = moved
    return home


@pytest.mark.parametrize(("top", "pair_budget"), [(1, 1 << 22), (10, 1 << 22), (10, 60)])
def test_backtest(spark, top, pair_budget):
    past, later = random_rows(5), random_rows(6) + ALONE + [(130, 400, [1, 2])]
    lists, own = bf.recommend(past), bf.own_sets(past)
    expected = set()
    for u, fs in links_of(later).items():
        if new := fs - own.get(u, set()):
            ranks = [i for i, c in enumerate(lists.get(u, []), 1) if c in new]
            expected.add((u, len(new), len(lists.get(u, [])), len(ranks), sum(r <= top for r in ranks), min(ranks, default=None)))
    got = backtest.backtest_recommendations(adjacency_df(spark, past), adjacency_df(spark, later), top, pair_budget)
    if pair_budget > 60:  # candidates are dealt out once, by a number of tasks that is asked for
        assert "ENSURE_REQUIREMENTS" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.columns == ["user_id", "new_friends", "candidates", "hits", "hits_top10", "best_rank"]
    assert {tuple(r) for r in got.collect()} == expected
    assert any(row[3] for row in expected) and any(row[2] == 0 for row in expected)
