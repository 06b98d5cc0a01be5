"""Streaming jobs on small landing folders, including stops and restarts."""

import os
import tempfile

import pytest

from friendmesh.operators.profiles import profile_ages
from friendmesh.plans import jobs
from friendmesh.sources.profiles import profile_rows, read_profiles
from friendmesh.streaming.profiles import stream_latest_profiles
from friendmesh.streaming.reports import run_mutual_friends_report
from tests.tables import BASE_TS, write_tables

import datetime

SCHEMA = "line_id bigint, file_name string, file_modified_at timestamp, line string"

# Three export files; the third lands late, and the second is re-listed.
EXPORTS = [
    ("friends/2016-01-01/a.txt", ["0\t1,2,3", "1\t0,2", "2\t0,1,4", "x\t1"]),
    ("friends/2016-01-02/b.txt", ["3\t0", "4\t2,5", "1\t3", "0\t1,2,3"]),
    ("friends/2016-01-03/c.txt", ["5\t4,0", "2\t5", "3\t1,,2"]),
]


def land(spark, landing, exports, start_id=0):
    """Write each export as one Parquet file stamped with its modification time."""
    line_id = start_id
    for i, (name, lines) in enumerate(exports):
        ts = BASE_TS + datetime.timedelta(days=i + start_id)
        rows = [(line_id + k, name, ts, text) for k, text in enumerate(lines)]
        line_id += len(lines)
        out = os.path.join(landing, f"export{line_id}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (ts.timestamp(), ts.timestamp()))
    return line_id


def all_lines(exports):
    return [text for _, lines in exports for text in lines]


def as_sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="friendmesh-stream-")


def batch_dir(spark, exports):
    return write_tables(spark, [(n, BASE_TS, t) for n, lines in exports for t in lines])


REQUESTS = "request_id bigint, user_a string, user_b string, requested_at timestamp"


def test_mutual_friends_report_follows_lines_and_requests(spark, scratch):
    lines, asked, state, ck = (os.path.join(scratch, name) for name in ("lines", "requests", "state", "ck"))
    first = [(1, "0", "2", BASE_TS), (2, " 2", "0", BASE_TS), (3, "x", "1", BASE_TS), (4, "3", "0", BASE_TS), (5, "0", "2", BASE_TS)]
    second = [(6, "1", "2", BASE_TS), (7, "77", "1", BASE_TS), (8, "4", "", BASE_TS)]
    os.makedirs(lines)
    spark.createDataFrame(first, REQUESTS).coalesce(1).write.parquet(os.path.join(asked, "first"))
    store = run_mutual_friends_report(spark, lines, asked, state, ck)  # requests land before any line
    assert {r.request_id: r.mutual_friends for r in store.read().collect()} == {1: [], 2: [], 4: [], 5: []}
    nxt = land(spark, lines, EXPORTS[:2])
    run_mutual_friends_report(spark, lines, asked, state, ck)
    spark.createDataFrame(second, REQUESTS).coalesce(1).write.parquet(os.path.join(asked, "second"))
    land(spark, lines, EXPORTS[2:], start_id=nxt)
    store = run_mutual_friends_report(spark, lines, asked, state, ck)
    got = {r.request_id: r.mutual_friends for r in store.read().collect()}
    # 0 lists 1 2 3; 1 lists 0 2 3; 2 lists 0 1 4 5; 3 lists 0 (its other line has an empty entry)
    assert got == {1: [1], 2: [1], 4: [], 5: [1], 6: [0], 7: []}
    assert sorted((r.request_id, r.user_a, r.user_b) for r in store.quarantine().collect()) == [(3, "x", "1"), (8, "4", "")]


def batches(checkpoint):
    return len([name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()])


@pytest.fixture()
def landed(spark, scratch):
    """A folder with three small exports, and folders for a stream's table and progress."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, EXPORTS)
    return landing, os.path.join(scratch, "table"), os.path.join(scratch, "ck")


def test_small_profile_exports_are_loaded_together(spark, scratch):
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    os.makedirs(landing)
    # Profile lines made up for this test.
    land(spark, landing, [("users/a.csv", ["1,Old,,,,,,,,1/2/1990"]), ("users/b.csv", ["1,New,,,,,,,,1/2/1990"])])
    assert [r.name for r in stream_latest_profiles(spark, landing, os.path.join(scratch, "table"), ck).collect()] == ["New"]
    assert batches(ck) == 1


def test_a_report_takes_small_exports_together(spark, landed, tmp_path):
    landing, state, ck = landed
    asked = str(tmp_path / "asked")
    spark.createDataFrame([(1, "0", "2", BASE_TS)], REQUESTS).coalesce(1).write.parquet(asked)
    assert [r.mutual_friends for r in run_mutual_friends_report(spark, landing, asked, state, ck).read().collect()] == [[1]]
    assert batches(ck) == 1
