"""One function per job.  Each takes the session and a folder holding the raw
tables (``friend_lines``, ``profile_lines``, ``pair_requests``,
``target_lists`` as Parquet) and returns the job's result as a DataFrame.

Jobs that write files (text exports, quarantine tables) take the folder as an
optional argument; by default they use a fresh folder under the session's
checkpoint directory.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.functions.text import tab_line
from friendmesh.operators import ages as ages_ops
from friendmesh.operators import approx as approx_ops
from friendmesh.operators import backtest, erasure, graph, growth, mutual, network, pairs, prediction, profiles as profile_ops, ranking, recommend
from friendmesh.sources import adjacency as adj
from friendmesh.sources import profiles as prof
from friendmesh.sources import requests as req
from friendmesh.sources import tables
from friendmesh.sources.intake import store_adjacency, store_profiles
from friendmesh.sources.sinks import read_text_folder, replace_text_folder, require_new_folder, write_text_folder
from friendmesh.sources.text_exports import tables_from_text
from friendmesh.sources.validation import load_validation_summary as _summary
from friendmesh.plans.workspace import fresh_dir, materialize, stored

# Year the age reports are measured in, and the report length.
AS_OF_YEAR = 2016
TOP_K = 20
# The pair the original zip-code report was fixed to.
FIXED_PAIR = (0, 1)
# Recommendations are tested on what the exports from this moment on bring.
BACKTEST_FROM = "2016-06-01 00:00:00"
# New friendships are learned from the export in which this share of the past lines is reached, and from later ones.
LEARNING_START = 0.8


# ---------------------------------------------------------------- inputs

def _adjacency(spark: SparkSession, tables_dir: str, reused: bool = True) -> DataFrame:
    """Accepted two-field lines; checkpointed when the job reads them in several branches."""
    a = adj.read_adjacency(tables.friend_lines(spark, tables_dir))
    return stored(a) if reused else a


def _lenient(spark: SparkSession, tables_dir: str, reused: bool = True) -> DataFrame:
    a = adj.read_adjacency_lenient(tables.friend_lines(spark, tables_dir))
    return stored(a) if reused else a


def _profiles(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    p = prof.read_profiles(tables.profile_lines(spark, tables_dir))
    return stored(p) if reused else p


def _ages(spark: SparkSession, tables_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return profile_ops.profile_ages(_profiles(spark, tables_dir), as_of_year)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.valid_pair_requests(tables.pair_requests(spark, tables_dir))


def _targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.all_targets(tables.target_lists(spark, tables_dir))


def _quarantine(rejected: DataFrame, quarantine_dir: str | None) -> None:
    """Store what a job rejects, in a new folder of its own if none is named."""
    rejected.write.mode("errorifexists").parquet(quarantine_dir or fresh_dir(rejected.sparkSession, "quarantine"))


def read_adjacency(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Valid two-field adjacency lines: line_id, user_id, friends.

    They are stored in the new folder ``store_dir``, and lines whose ids do not parse
    beside them, with the reason.
    """
    return store_adjacency(tables.friend_lines(spark, tables_dir), store_dir or fresh_dir(spark, "adjacency"))[0]


def read_adjacency_lenient(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Adjacency lines keeping extra tab fields' lines: line_id, user_id, friends.

    They are stored in the new folder ``store_dir``, and lines whose ids do not parse
    beside them, with the reason.
    """
    return store_adjacency(tables.friend_lines(spark, tables_dir), store_dir or fresh_dir(spark, "adjacency"), "ignore")[0]


def read_adjacency_string_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-field adjacency lines with ids as exact text."""
    return adj.read_adjacency_string_ids(tables.friend_lines(spark, tables_dir))


def adjacency_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines with unparsable ids, with the reason."""
    return adj.adjacency_line_quarantine(tables.friend_lines(spark, tables_dir))


def read_profiles(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed profile rows by position, stored in the new folder ``store_dir`` beside the lines without a usable id."""
    return store_profiles(tables.profile_lines(spark, tables_dir), store_dir or fresh_dir(spark, "profiles"))[0]


def read_profiles_string_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows with ids as exact text."""
    return prof.read_profiles_string_ids(tables.profile_lines(spark, tables_dir))


def profile_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines whose id is missing or unparsable."""
    return prof.profile_line_quarantine(tables.profile_lines(spark, tables_dir))


def parse_pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user pairs with a validity flag."""
    return req.parse_pair_requests(tables.pair_requests(spark, tables_dir))


def pair_request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pair requests whose ids do not parse, verbatim."""
    return req.pair_request_quarantine(tables.pair_requests(spark, tables_dir))


def parse_target_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per target list and distinct valid target id."""
    return req.parse_target_lists(tables.target_lists(spark, tables_dir))


def load_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines accepted, quarantined and skipped."""
    return _summary(tables.friend_lines(spark, tables_dir), tables.profile_lines(spark, tables_dir))


# ---------------------------------------------------------------- graph operators

def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per list entry: line_id, position, user_id, friend_id."""
    return graph.friend_edges(_adjacency(spark, tables_dir, reused=False))


def friends_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends (with entry counts) of every user named in a valid request."""
    r = _requests(spark, tables_dir)
    users = r.select(F.col("user_a").alias("user_id")).unionByName(r.select(F.col("user_b").alias("user_id")))
    return graph.friends_of(_adjacency(spark, tables_dir), users)


def co_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered co-friend pair row with its mutual friend: via_id, user_id, candidate_id."""
    return pairs.co_friend_pairs(_adjacency(spark, tables_dir))


def co_friend_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-friend pair rows counted per ordered pair: user_id, candidate_id, n."""
    return pairs.co_friend_pair_counts(_adjacency(spark, tables_dir))


def mutual_friend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-friend candidates with their mutual-friend counts, one row per pair."""
    return pairs.mutual_friend_scores(_adjacency(spark, tables_dir))


def target_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-listings of every target within single lines: line_id, via_id, user_id, candidate_id."""
    return pairs.target_line_pairs(_lenient(spark, tables_dir), _targets(spark, tables_dir))


def listed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverse adjacency: the owners listing each id."""
    return graph.listed_by(_adjacency(spark, tables_dir, reused=False))


def listed_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverse adjacency with a row for each listed id and owner."""
    return graph.listed_by_rows(_adjacency(spark, tables_dir, reused=False))


def asymmetric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way friendships."""
    return graph.asymmetric_edges(_adjacency(spark, tables_dir))


def dirty_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines listing their owner or repeating a friend."""
    return graph.dirty_list_entries(_adjacency(spark, tables_dir, reused=False))


def users_on_several_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose list is split over several lines."""
    return graph.users_on_several_lines(adj.adjacency_rows(tables.friend_lines(spark, tables_dir), "drop"))


def dangling_friend_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids with neither a profile nor a line of their own."""
    return graph.dangling_friend_ids(_adjacency(spark, tables_dir), _profiles(spark, tables_dir))


def user_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id list sizes, popularity and pair volume."""
    return graph.user_degrees(_adjacency(spark, tables_dir))


# ---------------------------------------------------------------- recommendations

def recommend_friends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked recommendations for every user with a candidate.

    Writes, under ``out_dir``: ``adjacency`` (accepted and rejected lines, apart),
    ``result`` (Parquet) and ``text`` (``user<TAB>c1,c2`` lines; fails if it exists).
    Returns the stored result.  The recommendation plan reads the stored adjacency, so
    the raw text is parsed once however many times the plan scans the graph.
    """
    out_dir = out_dir or fresh_dir(spark, "recommend_friends")
    require_new_folder(spark, posixpath.join(out_dir, "text"))
    accepted, _ = store_adjacency(tables.friend_lines(spark, tables_dir), posixpath.join(out_dir, "adjacency"))
    result = materialize(recommend.recommend_friends(accepted), posixpath.join(out_dir, "result"))
    write_text_folder(
        result.select(tab_line(F.col("user_id"), F.col("recommendations"), ",").alias("line")),
        posixpath.join(out_dir, "text"),
    )
    return result


def write_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write recommend_friends as ``user<TAB>c1,c2`` text into a new folder; return the lines read back."""
    out_dir = out_dir or fresh_dir(spark, "recommendations_text")
    recs = recommend.recommend_friends(_adjacency(spark, tables_dir))
    write_text_folder(
        recs.select(tab_line(F.col("user_id"), F.col("recommendations"), ",").alias("line")),
        out_dir,
    )
    return read_text_folder(spark, out_dir)


def recommendation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked recommendations with a row for each user and candidate, however many a user has."""
    return ranking.recommendation_rows(_adjacency(spark, tables_dir))


def recommend_friends_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most ten recommendations per user, the highest-ranked."""
    return recommend.recommend_friends_top(_adjacency(spark, tables_dir), 10)


def recommend_for_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """recommend_friends rows for submitted targets only."""
    return recommend.recommend_for_targets(_adjacency(spark, tables_dir), _targets(spark, tables_dir))


def recommend_friends_for_pairs_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """recommend_for_targets as ``user<TAB>c1,c2`` lines, written and read back; replaces ``out_dir``."""
    lines = recommend_for_targets(spark, tables_dir).select(tab_line(F.col("user_id"), F.col("recommendations"), ",").alias("line"))
    return _text_round_trip(spark, lines, out_dir or fresh_dir(spark, "targets_text"))


def recommend_friends_for_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """recommend_friends rows of users whose first line came with the latest export."""
    lines = tables.friend_lines(spark, tables_dir)
    latest = lines.agg(F.max("file_modified_at").alias("_latest"))
    dated = stored(adj.adjacency_rows(lines))
    first = dated.groupBy("user_id").agg(F.min("file_modified_at").alias("_first"))
    new = first.join(latest, F.col("_first") == F.col("_latest")).select("user_id")
    return recommend.recommend_for_targets(dated.select("line_id", "user_id", "friends"), new)


def recommendation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every target and recommended candidate: the mutual count and the owners listing both."""
    return recommend.recommendation_reasons(_adjacency(spark, tables_dir), _targets(spark, tables_dir))


def backtest_recommendations(spark: SparkSession, tables_dir: str, since: str = BACKTEST_FROM) -> DataFrame:
    """How many friends gained in exports since a date were recommended before it, per user."""
    lines = tables.friend_lines(spark, tables_dir)
    is_past = F.coalesce(F.col("file_modified_at") < F.lit(since), F.lit(False))
    past, later = (stored(adj.read_adjacency(lines.where(part))) for part in (is_past, ~is_past))
    return backtest.backtest_recommendations(past, later)


def _predicted(spark: SparkSession, tables_dir: str, since: str) -> tuple[DataFrame, DataFrame]:
    """Friendships predicted from the exports before ``since``, and those exports' lines."""
    lines = tables.friend_lines(spark, tables_dir).where(F.col("file_modified_at") < F.lit(since))
    early = F.col("file_modified_at") < lines.agg(F.percentile_approx("file_modified_at", LEARNING_START)).scalar()
    before, after = (stored(adj.read_adjacency(lines.where(part))) for part in (early, ~early))
    past = before.unionByName(after)
    if before.isEmpty():  # all came in one export
        before, after = prediction.hold_back(after)
    return prediction.predict_friendships(past, prediction.learn_friendships(before, after)), past


def predict_friendships(spark: SparkSession, tables_dir: str, since: str = BACKTEST_FROM) -> DataFrame:
    """The ten users whom each user will most likely befriend next, learned from the exports before ``since``."""
    return _predicted(spark, tables_dir, since)[0]


def friendship_prediction_hits(spark: SparkSession, tables_dir: str, since: str = BACKTEST_FROM) -> DataFrame:
    """How many predicted friendships the exports from ``since`` on bring, beside those of the recommendations."""
    predicted, past = _predicted(spark, tables_dir, since)
    later = adj.read_adjacency(tables.friend_lines(spark, tables_dir).where(F.col("file_modified_at") >= F.lit(since)))
    return prediction.prediction_hits(predicted, past, later)


def _text_round_trip(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    replace_text_folder(lines, path)
    back = read_text_folder(spark, path)
    return back.select(F.split("line", "\t", 2).getItem(0).cast("bigint").alias("user_id"), "line")


def recommend_friends_keep_empty(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line-local ranked recommendations with empty lists kept.

    Writes ``user<TAB>c1, c2`` text as the folder ``out_dir``, in place of any that is there.
    """
    recs = recommend.recommend_friends_keep_empty(_lenient(spark, tables_dir))
    result = materialize(recs, fresh_dir(spark, "recommend_keep_empty"))
    lines = result.select(tab_line(F.col("user_id"), F.col("recommendations"), ", ").alias("line"))
    replace_text_folder(lines, out_dir or fresh_dir(spark, "recommend_keep_empty_text"))
    return result


def recommend_friends_keep_empty_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """recommend_friends_keep_empty as ``user<TAB>c1, c2`` lines, written and read back; replaces ``out_dir``."""
    recs = recommend.recommend_friends_keep_empty(_lenient(spark, tables_dir))
    lines = recs.select(tab_line(F.col("user_id"), F.col("recommendations"), ", ").alias("line"))
    return _text_round_trip(spark, lines, out_dir or fresh_dir(spark, "recommend_keep_empty_text"))


def candidates_for_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unranked candidate sets for submitted targets; writes ``user<TAB>c1,c2`` text as ``out_dir``, replacing it."""
    candidates = recommend.candidates_for_users(_lenient(spark, tables_dir), _targets(spark, tables_dir))
    result = materialize(candidates, fresh_dir(spark, "candidates_for_users"))
    lines = result.select(tab_line(F.col("user_id"), F.col("candidates"), ",").alias("line"))
    replace_text_folder(lines, out_dir or fresh_dir(spark, "candidates_text"))
    return result


def candidates_for_users_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """candidates_for_users as ``user<TAB>c1,c2`` lines, written and read back; replaces ``out_dir``."""
    c = recommend.candidates_for_users(_lenient(spark, tables_dir), _targets(spark, tables_dir))
    lines = c.select(tab_line(F.col("user_id"), F.col("candidates"), ",").alias("line"))
    return _text_round_trip(spark, lines, out_dir or fresh_dir(spark, "candidates_text"))


# ---------------------------------------------------------------- mutual friends

def mutual_friends_report(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Mutual friends of every valid requested pair; the others are stored in ``quarantine_dir``."""
    _quarantine(pair_request_quarantine(spark, tables_dir), quarantine_dir)
    return mutual.mutual_friends_report(_adjacency(spark, tables_dir), _requests(spark, tables_dir))


def mutual_friends_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a b [f1,f2]`` per valid request."""
    r = mutual_friends_report(spark, tables_dir)
    return r.select(
        "request_id",
        F.concat_ws(
            " ",
            F.col("user_a").cast("string"),
            F.col("user_b").cast("string"),
            F.concat(F.lit("["), F.array_join(F.transform("mutual_friends", lambda x: x.cast("string")), ","), F.lit("]")),
        ).alias("line"),
    )


def mutual_friends_report_string_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends comparing ids as exact typed text."""
    s = adj.read_adjacency_string_ids(tables.friend_lines(spark, tables_dir))
    r = tables.pair_requests(spark, tables_dir).select("request_id", "user_a", "user_b")
    return mutual.mutual_friends_string_ids(s, r)


def mutual_friend_details(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Names and zips of each valid request's profiled mutual friends; the others are stored in ``quarantine_dir``."""
    _quarantine(pair_request_quarantine(spark, tables_dir), quarantine_dir)
    return mutual.mutual_friend_details(
        _adjacency(spark, tables_dir), _profiles(spark, tables_dir), _requests(spark, tables_dir)
    )


def mutual_friend_details_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a b [name:zip,name:zip]`` per valid request."""
    d = mutual_friend_details(spark, tables_dir)
    items = F.transform(
        "details",
        lambda e: F.concat(F.coalesce(e["name"], F.lit("")), F.lit(":"), F.coalesce(e["zip"], F.lit(""))),
    )
    return d.select(
        "request_id",
        F.concat(
            F.col("user_a").cast("string"), F.lit(" "), F.col("user_b").cast("string"), F.lit(" ["),
            F.array_join(items, ","), F.lit("]"),
        ).alias("line"),
    )


def mutual_friend_zips_for_pairs(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Count and zips of each valid request's profiled mutual friends; the others are stored in ``quarantine_dir``."""
    _quarantine(pair_request_quarantine(spark, tables_dir), quarantine_dir)
    return mutual.mutual_friend_zips(
        _adjacency(spark, tables_dir), _profiles(spark, tables_dir), _requests(spark, tables_dir)
    )


def mutual_friend_zips(spark: SparkSession, tables_dir: str, user_a: int = FIXED_PAIR[0], user_b: int = FIXED_PAIR[1]) -> DataFrame:
    """Count and zips of the profiled mutual friends of one pair (default 0 and 1)."""
    return mutual.mutual_friend_zips_of(_adjacency(spark, tables_dir, reused=False), _profiles(spark, tables_dir), user_a, user_b)


def mutual_friend_zips_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two printed lines of the fixed-pair zip report: the count, then ``0, 1: (id,zip)...``."""
    z = mutual_friend_zips(spark, tables_dir)
    items = F.transform(
        "zips",
        lambda e: F.concat(F.lit("("), e["friend_id"].cast("string"), F.lit(","), F.coalesce(e["zip"], F.lit("")), F.lit(")")),
    )
    second = F.concat(
        F.col("user_a").cast("string"), F.lit(", "), F.col("user_b").cast("string"), F.lit(": "), F.array_join(items, "")
    )
    return z.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.col("n_profiles").cast("string").alias("line")),
                F.struct(F.lit(2).alias("line_no"), second.alias("line")),
            )
        ).alias("_r")
    ).select("_r.line_no", "_r.line")


def mutual_friends_of_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends of the two ends of every friendship edge."""
    return mutual.mutual_friends_of_friend_pairs(_adjacency(spark, tables_dir))


# ---------------------------------------------------------------- the whole network

def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps in the shortest chain of friends between the users of every valid request."""
    return network.degrees_of_separation(_adjacency(spark, tables_dir, reused=False), _requests(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of every user: people who share many friends."""
    return network.friend_communities(_adjacency(spark, tables_dir))


def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's share of influence, which counts for more when it comes from influential users."""
    return network.user_influence(_adjacency(spark, tables_dir))


def network_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and total users, friendships and mutual friendships for every month."""
    return growth.network_growth(adj.adjacency_rows(tables.friend_lines(spark, tables_dir)))


def campaign_seeds(spark: SparkSession, tables_dir: str, seeds: int = TOP_K) -> DataFrame:
    """The users who together reach the most others, in order of choice."""
    return growth.campaign_seeds(_adjacency(spark, tables_dir, reused=False), seeds)


def forget_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase the submitted targets from the graph and the profiles; return the lines that stay.

    What stays is written under ``out_dir`` as the new tables ``adjacency`` and ``profiles``.
    """
    out_dir, gone = out_dir or fresh_dir(spark, "forget_users"), stored(_targets(spark, tables_dir).select("user_id").distinct())
    kept = _profiles(spark, tables_dir).join(gone, "user_id", "left_anti").select(*prof.PROFILE_COLUMNS)
    kept.write.mode("errorifexists").parquet(posixpath.join(out_dir, "profiles"))
    return materialize(erasure.without_users(_adjacency(spark, tables_dir), gone), posixpath.join(out_dir, "adjacency"))


# ---------------------------------------------------------------- profiles and ages

def profile_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age in 2016 of each profile row with a usable birth year."""
    return _ages(spark, tables_dir)


def malformed_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows whose birth date does not have three slash parts."""
    return profile_ops.malformed_birth_dates(_profiles(spark, tables_dir))


def profiles_for_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows of every submitted target."""
    return profile_ops.profiles_for(_profiles(spark, tables_dir), _targets(spark, tables_dir))


def duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with several profile rows and how many distinct texts they have."""
    return profile_ops.duplicate_profiles(prof.profile_rows(tables.profile_lines(spark, tables_dir)))


def incomplete_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows with fewer than ten fields."""
    return profile_ops.incomplete_profiles(prof.profile_rows(tables.profile_lines(spark, tables_dir)))


def latest_profiles(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current profile per user, upserted into a keyed table.

    The export is upserted as one batch into the table at ``table_dir`` (a
    fresh folder by default); see :mod:`friendmesh.streaming.profiles` for
    file-at-a-time loading.
    """
    from friendmesh.streaming.profiles import upsert_latest_profiles
    from friendmesh.streaming.snapshots import SnapshotTable

    table = SnapshotTable(spark, table_dir or fresh_dir(spark, "latest_profiles"))
    rows = prof.profile_rows(tables.profile_lines(spark, tables_dir))
    stored = upsert_latest_profiles(table, rows, version=0)
    return stored.select(
        "user_id", "line_id", *prof.PROFILE_FIELDS
    )


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user's profile, with the time it was valid."""
    return profile_ops.profile_history(prof.profile_rows(tables.profile_lines(spark, tables_dir)))


def friend_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with each of the friend's ages."""
    return ages_ops.friend_ages(_adjacency(spark, tables_dir), _ages(spark, tables_dir))


def avg_friend_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friend age per user, in double, with the number of joined rows."""
    return ages_ops.avg_friend_age(_adjacency(spark, tables_dir, reused=False), _ages(spark, tables_dir))


def avg_friend_age_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated whole-number mean friend age per user."""
    return ages_ops.avg_friend_age_int(_adjacency(spark, tables_dir, reused=False), _ages(spark, tables_dir))


def top_k_numeric(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k highest mean friend ages."""
    return ages_ops.top_k_numeric(avg_friend_age(spark, tables_dir), k)


def top_k_text(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k highest whole-number means compared as text."""
    return ages_ops.top_k_text(avg_friend_age_int(spark, tables_dir), k)


def _profiles_and_ages(spark: SparkSession, tables_dir: str, as_of_year: int):
    """Profiles parsed once (they are read for ages and for addresses) and their ages."""
    p = _profiles(spark, tables_dir, reused=True)
    return p, profile_ops.profile_ages(p, as_of_year)


def top_by_friend_age(spark: SparkSession, tables_dir: str, k: int = TOP_K, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Top k by mean friend age with name and address, listed by address descending."""
    p, a = _profiles_and_ages(spark, tables_dir, as_of_year)
    averages = ages_ops.avg_friend_age(_adjacency(spark, tables_dir, reused=False), a)
    return ages_ops.top_by_friend_age(averages, p, k)


def top_by_friend_age_text(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """`` name,street,city,state,mean `` lines, parentheses turned into spaces."""
    t = top_by_friend_age(spark, tables_dir, k)
    body = F.concat_ws(
        ",",
        *[F.coalesce(F.col(c), F.lit("")) for c in ("name", "street", "city", "state")],
        F.col("avg_age").cast("float").cast("string"),
    )
    line = F.translate(F.concat(F.lit(" "), body, F.lit(" ")), "()", "  ")
    return t.select("position", line.alias("line"))


def _top_by_int_age(spark: SparkSession, tables_dir: str, k: int, order: str, as_of_year: int) -> DataFrame:
    p, a = _profiles_and_ages(spark, tables_dir, as_of_year)
    averages = ages_ops.avg_friend_age_int(_adjacency(spark, tables_dir, reused=False), a)
    return ages_ops.top_by_friend_age_int(averages, p, k, order)


def top_by_friend_age_int(spark: SparkSession, tables_dir: str, k: int = TOP_K, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Top k whole-number means compared as text, one row per profile row."""
    return _top_by_int_age(spark, tables_dir, k, "text", as_of_year)


def top_by_friend_age_int_numeric(spark: SparkSession, tables_dir: str, k: int = TOP_K, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Top k whole-number means compared as numbers, one row per profile row."""
    return _top_by_int_age(spark, tables_dir, k, "numeric", as_of_year)


def top_by_friend_age_int_text(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """``id, street, city, state, mean`` lines."""
    t = top_by_friend_age_int(spark, tables_dir, k)
    return t.select(
        F.concat_ws(
            ", ",
            *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("user_id", "street", "city", "state", "avg_age")],
        ).alias("line")
    )


# ---------------------------------------------------------------- text exports

def reports_from_text_files(
    spark: SparkSession, tables_dir: str, friends: str, profiles: str, out_dir: str | None = None
) -> DataFrame:
    """The four printed reports from plain-text exports: report, line.

    ``friends`` and ``profiles`` name the text files or folders, ``tables_dir`` the folder of
    ``pair_requests``.  Recommendations are also written as the new text folder ``out_dir``.
    """
    exports = tables_from_text(spark, friends, profiles, tables.pair_requests(spark, tables_dir))
    reports = {
        "recommendations": write_recommendations(spark, exports, out_dir),
        "mutual_friends": mutual_friends_report_text(spark, exports),
        "mutual_friend_details": mutual_friend_details_text(spark, exports),
        "top_by_friend_age": top_by_friend_age_text(spark, exports),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("report"), "line") for name, rows in reports.items()])


# ---------------------------------------------------------------- estimates

def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct ids in the graph."""
    return approx_ops.approx_distinct_users(_adjacency(spark, tables_dir, reused=False))


def approx_candidate_list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated length of each user's recommendation list."""
    return approx_ops.approx_candidate_list_sizes(_adjacency(spark, tables_dir))


def approx_mutual_friend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual-friend counts as numbers with a fraction, for every pair that shares a list."""
    return approx_ops.approx_mutual_friend_scores(_adjacency(spark, tables_dir))
