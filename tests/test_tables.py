"""Loading the raw tables and storing what jobs reject or write."""

import pytest

from friendmesh.plans import jobs
from friendmesh.sources.profiles import load_profiles
from tests.tables import write_tables

LINES = ["1\t2,3", "2\t1,x", "3\t1,2,4", "007\t2"]
PROFILES = ["007,Ari,x,1 Oak St", "7,Zan", ",,", ",No id", "id,name"]


@pytest.mark.parametrize(("job", "rejected"), [("read_adjacency", 1), ("read_adjacency_lenient", 1), ("read_profiles", 3)])
def test_lines_are_stored_once_with_rejected_ones_apart(spark, tmp_path, job, rejected):
    tables_dir, path = write_tables(spark, LINES, PROFILES), str(tmp_path / "lines")
    accepted = getattr(jobs, job)(spark, tables_dir, store_dir=path).count()
    stored = spark.read.parquet(path)
    assert (stored.where("not cast(rejected as boolean)").count(), stored.where("cast(rejected as boolean)").count()) == (accepted, rejected)
    assert stored.where("rejected = 'true' and line is null or rejected = 'false' and line is not null").isEmpty()


@pytest.mark.parametrize("job", ["mutual_friends_report", "mutual_friend_details", "mutual_friend_zips_for_pairs"])
def test_jobs_store_what_they_reject(spark, tmp_path, job):
    tables_dir = write_tables(spark, LINES, PROFILES, pairs=[("1", "3"), ("a", "1"), ("1", "")])
    getattr(jobs, job)(spark, tables_dir, quarantine_dir=str(tmp_path / "bad")).collect()
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 2


@pytest.mark.parametrize("job", ["recommend_friends_keep_empty", "candidates_for_users", "recommend_friends_for_pairs_text"])
def test_a_second_run_replaces_the_text_and_deletes_nothing(spark, tmp_path, job):
    path, texts = tmp_path / "text", []
    for lines in (LINES, [*LINES, "4\t1,9"]):
        getattr(jobs, job)(spark, write_tables(spark, lines, targets=["1,2", "3"]), out_dir=str(path)).collect()
        texts.append(sorted(r.value for r in spark.read.text(str(path)).collect()))
    (replaced,) = tmp_path.glob("text.replaced-*")
    assert sorted(r.value for r in spark.read.text(str(replaced)).collect()) == texts[0] != texts[1]
    assert sorted(p.name for p in tmp_path.iterdir()) == sorted(["text", replaced.name])


def test_profiles_keep_ids_as_written(spark, tmp_path):
    (tmp_path / "users.csv").write_text("\n".join(PROFILES))
    rows = load_profiles(spark, str(tmp_path), "string").collect()
    assert sorted((r.user_id, r.name) for r in rows) == [("", "No id"), ("007", "Ari"), ("7", "Zan"), ("id", "name")]
    assert [r.user_id for r in load_profiles(spark, str(tmp_path)).collect()] == [7, 7]


def test_only_users_of_the_latest_export_are_new(spark):
    import datetime

    old, new = datetime.datetime(2016, 1, 1), datetime.datetime(2016, 2, 1)
    lines = [("a", old, "1\t2,3"), ("a", old, "9\t5,6"), ("b", new, "5\t7"), ("b", new, "1\t4"), ("b", new, "6\tx")]
    got = jobs.recommend_friends_for_new_users(spark, write_tables(spark, lines)).collect()
    assert [(r.user_id, r.recommendations) for r in got] == [(5, [6])]
