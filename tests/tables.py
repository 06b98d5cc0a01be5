"""Writing small invented tables in the raw-input layout the jobs read."""

import datetime
import posixpath
import tempfile

BASE_TS = datetime.datetime(2016, 1, 1)


def write_tables(spark, friend_lines, profile_lines=(), pairs=(), targets=()):
    """Write the four raw tables under a fresh folder and return its path.

    ``friend_lines`` and ``profile_lines`` are raw text lines (or
    ``(file_name, modified, line)`` tuples); ``pairs`` are typed
    ``(user_a, user_b)`` strings; ``targets`` are comma-separated strings.
    """
    d = tempfile.mkdtemp(prefix="friendmesh-tables-")

    def lines_rows(lines, prefix):
        rows = []
        for i, item in enumerate(lines):
            if isinstance(item, tuple):
                name, ts, text = item
            else:
                name, ts, text = f"{prefix}/2016-01-01/part-0", BASE_TS, item
            rows.append((i, name, ts, text))
        return rows

    schema = "line_id bigint, file_name string, file_modified_at timestamp, line string"
    spark.createDataFrame(lines_rows(friend_lines, "friends"), schema).write.parquet(posixpath.join(d, "friend_lines.parquet"))
    spark.createDataFrame(lines_rows(profile_lines, "users"), schema).write.parquet(posixpath.join(d, "profile_lines.parquet"))
    spark.createDataFrame(
        [(i, a, b, BASE_TS) for i, (a, b) in enumerate(pairs)],
        "request_id bigint, user_a string, user_b string, requested_at timestamp",
    ).write.parquet(posixpath.join(d, "pair_requests.parquet"))
    spark.createDataFrame(
        [(i, t, BASE_TS) for i, t in enumerate(targets)], "list_id bigint, targets string, submitted_at timestamp"
    ).write.parquet(posixpath.join(d, "target_lists.parquet"))
    return d
