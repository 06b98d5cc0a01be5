"""Properties of the recommenders on symmetric simple graphs, and file round trips."""

import os
import tempfile

import pytest
from hypothesis import strategies as st

from friendmesh.operators import profiles, recommend
from tests.tables import write_tables


@st.composite
def symmetric_graphs(draw):
    n = draw(st.integers(min_value=2, max_value=9))
    edges = draw(st.sets(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1)).filter(lambda e: e[0] < e[1]), max_size=20))
    friends = {u: set() for u in range(n)}
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)
    return {u: sorted(fs) for u, fs in friends.items()}


def graph_df(spark, g):
    rows = [(i, u, fs) for i, (u, fs) in enumerate(sorted(g.items()))]
    return spark.createDataFrame(rows, "line_id bigint, user_id bigint, friends array<bigint>")


def test_profile_ages_can_fail_on_bad_dates(spark):
    d = write_tables(spark, ["1\t2"], ["2,A,x,s,c,st,z,x,x,1990", "3,B,x,s,c,st,z,x,x,1/1/1990"])
    from friendmesh.plans import jobs

    rows = jobs.read_profiles(spark, d)
    assert sorted(r.age for r in profiles.profile_ages(rows).collect()) == [26]
    with pytest.raises(Exception, match="unusable birth date"):
        profiles.profile_ages(rows, on_error="fail").collect()
