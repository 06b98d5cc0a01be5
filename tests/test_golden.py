"""Jobs on small graphs whose results were worked out by hand."""

import datetime

import pytest

from friendmesh.plans import jobs
from tests.fixtures import (
    CLEAN_AGES,
    CLEAN_GRAPH,
    CLEAN_INT_MEANS,
    CLEAN_MEANS,
    CLEAN_PROFILES,
    CLEAN_RECOMMENDATIONS,
    DIRTY_GRAPH,
)
from tests.tables import write_tables

BASE = datetime.datetime(2016, 1, 1)
MIDDLE = datetime.datetime(2016, 1, 15)
LATER = datetime.datetime(2016, 2, 1)


@pytest.fixture(scope="module")
def clean(spark):
    return write_tables(
        spark,
        CLEAN_GRAPH,
        CLEAN_PROFILES,
        pairs=[("0", "1"), ("0", "4"), ("0", "0"), ("0", "5"), ("0", "99"), (" 00", "1 "), ("x", "1")],
        targets=["0, 5,20,99,x,"],
    )


@pytest.fixture(scope="module")
def dirty(spark):
    return write_tables(spark, DIRTY_GRAPH, pairs=[("1", "6")])


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_recommend_friends(spark, clean):
    assert as_map(jobs.recommend_friends(spark, clean), "user_id", "recommendations") == CLEAN_RECOMMENDATIONS


def test_recommendation_text_exports(spark, clean):
    lines = {r.line for r in jobs.write_recommendations(spark, clean).collect()}
    assert lines == {"0\t4,10", "1\t10", "2\t3", "3\t2,4", "4\t0,3,10", "10\t0,1,4"}
    keep = as_map(jobs.recommend_friends_keep_empty_text(spark, clean), "user_id", "line")
    assert keep[4] == "4\t0, 3, 10" and keep[20] == "20\t" and 5 not in keep


def test_keep_empty(spark, clean):
    got = as_map(jobs.recommend_friends_keep_empty(spark, clean), "user_id", "recommendations")
    assert got == {**CLEAN_RECOMMENDATIONS, 20: [], 21: []}


def test_candidates_for_targets(spark, clean):
    assert as_map(jobs.candidates_for_users(spark, clean), "user_id", "candidates") == {0: [4, 10], 20: []}
    assert as_map(jobs.candidates_for_users_text(spark, clean), "user_id", "line") == {0: "0\t4,10", 20: "20\t"}
    assert as_map(jobs.recommend_for_targets(spark, clean), "user_id", "recommendations") == {0: [4, 10]}


def test_recommendation_reasons(spark, clean):
    got = {(r.user_id, r.candidate_id): (r.mutual_count, r.via_ids) for r in jobs.recommendation_reasons(spark, clean).collect()}
    assert got == {(0, 4): (2, [1, 2]), (0, 10): (1, [2])}


def test_top10_cut(spark, clean):
    assert as_map(jobs.recommend_friends_top10(spark, clean), "user_id", "recommendations") == CLEAN_RECOMMENDATIONS


def test_mutual_friends_reports(spark, clean):
    got = as_map(jobs.mutual_friends_report(spark, clean), "request_id", "mutual_friends")
    assert got == {0: [2, 3], 1: [1, 2], 2: [1, 2, 3], 3: [], 4: [], 5: [2, 3]}
    text = as_map(jobs.mutual_friends_report_text(spark, clean), "request_id", "line")
    assert text[0] == "0 1 [2,3]" and text[3] == "0 5 []" and text[5] == "0 1 [2,3]"
    details = as_map(jobs.mutual_friend_details_text(spark, clean), "request_id", "line")
    assert details[0] == "0 1 [Cam:02103,Dev:10004]" and details[4] == "0 99 []"


def test_string_id_report(spark, clean):
    got = as_map(jobs.mutual_friends_report_string_ids(spark, clean), "request_id", "mutual_friends")
    assert got[0] == ["2", "3"] and got[5] == [] and got[6] == []


def test_fixed_pair_zips(spark, clean):
    z = jobs.mutual_friend_zips(spark, clean).collect()[0]
    assert (z.user_a, z.user_b, z.n_profiles) == (0, 1, 2)
    assert [(e.friend_id, e.zip) for e in z.zips] == [(2, "02103"), (3, "10004")]
    lines = as_map(jobs.mutual_friend_zips_text(spark, clean), "line_no", "line")
    assert lines == {1: "2", 2: "0, 1: (2,02103)(3,10004)"}


def test_ages_and_means(spark, clean):
    assert as_map(jobs.profile_ages(spark, clean), "user_id", "age") == CLEAN_AGES
    means = as_map(jobs.avg_friend_age(spark, clean), "user_id", "avg_age")
    assert means.keys() == CLEAN_MEANS.keys()
    for u, m in CLEAN_MEANS.items():
        assert means[u] == pytest.approx(m)
    assert as_map(jobs.avg_friend_age_int(spark, clean), "user_id", "avg_age") == CLEAN_INT_MEANS


def test_top_k_orders(spark, clean):
    numeric = [r.user_id for r in jobs.top_k_numeric(spark, clean, k=6).orderBy("position").collect()]
    assert numeric == [21, 0, 1, 2, 3, 4]
    text = [r.user_id for r in jobs.top_k_text(spark, clean, k=3).orderBy("position").collect()]
    assert text == [10, 0, 1]


def test_top_by_friend_age_lists_by_address(spark, clean):
    rows = jobs.top_by_friend_age(spark, clean, k=3).orderBy("position").collect()
    assert [r.user_id for r in rows] == [1, 21, 0]
    lines = jobs.top_by_friend_age_text(spark, clean, k=3).orderBy("position").collect()
    assert lines[0].line == " Zan,2 Elm St,Brook,CA,43.75 "
    assert lines[2].line == " Ari,1 Oak St,Alton,TX,46.666668 "


def test_top_by_friend_age_int_text(spark, clean):
    rows = jobs.top_by_friend_age_int(spark, clean, k=3).collect()
    assert sorted(r.user_id for r in rows) == [0, 1, 10]
    lines = {r.line for r in jobs.top_by_friend_age_int_text(spark, clean, k=3).collect()}
    assert "0, 1 Oak St, Alton, TX, 46" in lines


def test_dirty_graph_jobs(spark, dirty):
    scores = {(r.user_id, r.candidate_id): r.mutual_count for r in jobs.mutual_friend_scores(spark, dirty).collect()}
    assert scores == {(2, 4): 1, (3, 2): 3}
    assert as_map(jobs.recommend_friends(spark, dirty), "user_id", "recommendations") == {2: [4], 3: [2]}
    keep = as_map(jobs.recommend_friends_keep_empty(spark, dirty), "user_id", "recommendations")
    assert keep == {2: [4], 3: [2], 1: [], 4: [], 6: [], 7: []}
    assert as_map(jobs.mutual_friends_report(spark, dirty), "request_id", "mutual_friends") == {0: [2, 3]}
    assert jobs.friend_edges(spark, dirty).count() == 8


def test_dirty_graph_quality_reports(spark, dirty):
    kinds = {(r.line_id, r.friend_id): (r.kind, r.occurrences) for r in jobs.dirty_list_entries(spark, dirty).collect()}
    assert kinds == {(0, 3): ("repeat", 2), (2, 4): ("self", 1)}
    one_way = {(r.user_id, r.friend_id) for r in jobs.asymmetric_edges(spark, dirty).collect()}
    assert one_way == {(1, 2), (1, 3), (2, 3), (4, 2), (6, 2), (6, 3)}
    listed = {r.user_id: (r.owners, r.entries) for r in jobs.listed_by(spark, dirty).collect()}
    assert listed == {2: ([1, 4, 6], 3), 3: ([1, 2, 6], 4)}
    deg = {r.user_id: (r.lines, r.entries, r.distinct_friends, r.listed, r.pair_volume) for r in jobs.user_degrees(spark, dirty).collect()}
    assert deg[1] == (1, 3, 2, 0, 6) and deg[3] == (0, 0, 0, 4, 0) and deg[4] == (1, 2, 2, 0, 2) and deg[9] == (1, 0, 0, 0, 0)


def test_profile_quality_reports(spark):
    d = write_tables(
        spark,
        ["1\t2,3,50"],
        [
            ("users/2016-01-01/a.csv", BASE, "2,Al,x,s,c,st,z,x,x,1990"),
            ("users/2016-01-01/a.csv", BASE, "3,Bo,x,s,c,st,z,x,x,1/2/"),
            ("users/2016-01-01/a.csv", BASE, "4,Cy,x,s,c,st,z,x,x,1/2/1990/x"),
            ("users/2016-01-01/a.csv", BASE, "5,Di,x,s,c,st,z,x,x,99/99/1990"),
            ("users/2016-01-01/a.csv", BASE, "6,Ed,x,s,c,st,z,x,x,1/2/abc"),
            ("users/2016-01-01/a.csv", BASE, "7,Fa,x,s,c,st,z,x,x,1990-01-02"),
            ("users/2016-01-01/a.csv", BASE, "8,Gi,x,s"),
            ("users/2016-01-01/a.csv", BASE, "9,Ha,x,s,c,st,z,x,x,1/2/90"),
            ("users/2016-02-01/b.csv", LATER, "2,Al,x,new,c,st,z,x,x,1/1/1980"),
            ("users/2016-02-01/b.csv", LATER, "2,Al,x,newer,c,st,z,x,x,1/1/1980"),
            ("users/2016-01-15/c.csv", MIDDLE, "2,Al,x,s,c,st,z,x,x,1990"),
        ],
    )
    malformed = {r.user_id for r in jobs.malformed_birth_dates(spark, d).collect()}
    assert malformed == {2, 3, 4, 7, 8}
    ages = {r.line_id: r.age for r in jobs.profile_ages(spark, d).collect()}
    assert ages == {2: 26, 3: 26, 7: 1926, 8: 36, 9: 36}
    assert {r.user_id: r.n_fields for r in jobs.incomplete_profiles(spark, d).collect()} == {8: 4}
    dup = {r.user_id: (r.n_rows, r.n_variants) for r in jobs.duplicate_profiles(spark, d).collect()}
    assert dup == {2: (4, 3)}
    latest = {r.user_id: r.street for r in jobs.latest_profiles(spark, d).collect()}
    assert latest[2] == "newer" and latest[8] == "s"
    assert {r.friend_id: r.entries for r in jobs.dangling_friend_ids(spark, d).collect()} == {50: 1}

