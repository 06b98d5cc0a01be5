from friendmesh.sources import adjacency as adj
from friendmesh.sources import profiles as prof
from friendmesh.sources import requests as req
from friendmesh.sources.validation import load_validation_summary
from tests.conftest import collect_map, line_table
from tests.fixtures import DIRTY_GRAPH


def _by_line(df):
    return {r.line_id: r for r in df.collect()}


def test_strict_and_lenient_readers_on_dirty_lines(spark):
    lines = line_table(spark, DIRTY_GRAPH)
    strict = {r.user_id: r.friends for r in adj.read_adjacency(lines).collect()}
    assert strict == {1: [2, 3, 3], 2: [3], 4: [4, 2], 6: [2, 3], 9: []}
    lenient = {r.user_id: r.friends for r in adj.read_adjacency_lenient(lines).collect()}
    assert lenient == {**strict, 7: [2]}
    assert adj.adjacency_line_quarantine(lines).count() == 0


def test_id_forms_and_quarantine_reasons(spark):
    lines = line_table(
        spark,
        [
            "007\t1, 2 ,3",  # leading zeros and spaces
            "5\t1,2\r",  # Windows line end
            "5\t1,2\r\r",  # only one carriage return is removed
            "1\t1,,2",  # interior empty token
            "1\tx",
            "1\t12a",
            "1\t1e5",
            "user_id\tfriend_ids",  # header
            "1 2,3",  # space typed instead of the tab
            "",
            "3\t99999999999999999999",  # does not fit 64 bits
            "x\t1\t2",  # extra field and a bad owner
            "12345678901\t2",  # beyond 32 bits
            "\t\t",
        ],
    )
    rows = _by_line(adj.classify_adjacency_lines(lines))
    assert rows[0].user_id == 7 and rows[0].friends == [1, 2, 3] and rows[0].reason is None
    assert rows[1].friends == [1, 2] and rows[1].reason is None
    assert rows[2].reason == "bad_friend"
    assert [rows[i].reason for i in (3, 4, 5, 6)] == ["bad_friend"] * 4
    assert rows[7].reason == "bad_user"
    assert rows[8].n_fields == 1 and rows[8].reason is None
    assert rows[9].n_fields < 2 and rows[9].reason is None
    assert rows[10].reason == "bad_friend"
    assert rows[11].reason == "bad_user" and rows[11].n_fields == 3
    assert rows[12].user_id == 12345678901
    q = {r.line_id: r.reason for r in adj.adjacency_line_quarantine(lines).collect()}
    assert q == {2: "bad_friend", 3: "bad_friend", 4: "bad_friend", 5: "bad_friend", 6: "bad_friend",
                 7: "bad_user", 10: "bad_friend", 11: "bad_user"}
    accepted = {r.line_id for r in adj.read_adjacency(lines).collect()}
    assert accepted == {0, 1, 12}


def test_string_ids_keep_text(spark):
    lines = line_table(spark, ["007\t7, 8,,x", "7\t1,2,", "8"])
    rows = {r.user_id: r.friends for r in adj.read_adjacency_string_ids(lines).collect()}
    assert rows == {"007": ["7", " 8", "", "x"], "7": ["1", "2"]}


def test_profiles_by_position(spark):
    lines = line_table(
        spark,
        [
            "id,first_name,last_name,street,city,state,zip,country,username,birth_date",
            "",
            ",,,",
            '5,Al,"Smith, Jr",1 Oak St,Alton,TX,01234,US,al,1/2/1990',
            "6,Bo,Li,2 Elm,,CA,,US",
            " 007,Cy,Xu,3 Ash,Cove,MA,02103-1234,US,cy,3/4/1980,extra",
        ],
        file_name="users/2016-01-01/u.csv",
    )
    rows = {r.user_id: r for r in prof.read_profiles(lines).collect()}
    assert set(rows) == {5, 6, 7}
    assert rows[5].field_2 == '"Smith' and rows[5].street == ' Jr"' and rows[5].birth_date == "al"
    assert rows[6].city == "" and rows[6].zip == "" and rows[6].field_8 is None and rows[6].birth_date is None
    assert rows[7].zip == "02103-1234" and rows[7].birth_date == "3/4/1980"
    assert {r.line_id for r in prof.profile_line_quarantine(lines).collect()} == {0, 1, 2}
    n_fields = collect_map(prof.profile_rows(lines), "user_id", "n_fields")
    assert n_fields == {5: 11, 6: 8, 7: 11}


def test_requests_and_targets(spark):
    pairs = spark.createDataFrame(
        [(0, "0", "1"), (1, " 0123 ", "7"), (2, "abc", "1"), (3, "1,2", "3"), (4, "", "5"), (5, "4", "4")],
        "request_id bigint, user_a string, user_b string",
    )
    parsed = {r.request_id: (r.user_a, r.user_b, r.valid) for r in req.parse_pair_requests(pairs).collect()}
    assert parsed == {0: (0, 1, True), 1: (123, 7, True), 2: (None, 1, False), 3: (None, 3, False),
                      4: (None, 5, False), 5: (4, 4, True)}
    targets = spark.createDataFrame([(0, "0,1, 2,2,,x,3,"), (1, ""), (2, "9")], "list_id bigint, targets string")
    got = sorted((r.list_id, r.user_id) for r in req.parse_target_lists(targets).collect())
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (2, 9)]


def test_validation_summary_adds_up(spark):
    friends = line_table(spark, DIRTY_GRAPH + ["1\tx"], file_name="friends/a.txt")
    profiles = line_table(spark, ["id,name", "1,A,x,s,c,st,z,x,x,1/1/1990"], file_name="users/a.csv")
    rows = {r.source: r for r in load_validation_summary(friends, profiles).collect()}
    f = rows["friends"]
    assert (f.lines, f.accepted, f.quarantined, f.skipped) == (8, 5, 1, 2)
    u = rows["users"]
    assert (u.lines, u.accepted, u.quarantined, u.skipped) == (2, 1, 1, 0)
