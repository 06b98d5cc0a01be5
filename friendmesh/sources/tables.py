"""Loading the four raw inputs from a folder of Parquet tables.

Each input keeps its raw text exactly as the jobs receive it, together with
where it came from.  Only the columns a plan uses are read: Catalyst prunes
the scan to them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

FRIEND_LINES_SCHEMA = (
    "line_id bigint, file_name string, file_modified_at timestamp, line string"
)
PROFILE_LINES_SCHEMA = FRIEND_LINES_SCHEMA
PAIR_REQUESTS_SCHEMA = (
    "request_id bigint, user_a string, user_b string, requested_at timestamp"
)
TARGET_LISTS_SCHEMA = "list_id bigint, targets string, submitted_at timestamp"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency export lines: line_id, file_name, file_modified_at, line."""
    return load_table(spark, tables_dir, "friend_lines")


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile export lines: line_id, file_name, file_modified_at, line."""
    return load_table(spark, tables_dir, "profile_lines")


def pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User pairs typed at a prompt: request_id, user_a, user_b, requested_at."""
    return load_table(spark, tables_dir, "pair_requests")


def target_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted target batches: list_id, targets, submitted_at."""
    return load_table(spark, tables_dir, "target_lists")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text export files into the line-table shape.

    ``line_id`` is unique per line but, unlike the Parquet exports, is not a
    position within the file: text files carry no line numbers, so it comes
    from ``monotonically_increasing_id``.
    """
    from pyspark.sql import functions as F

    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("value").alias("line"),
    )
