"""Parsing adjacency export lines (``user<TAB>f1,f2,...``).

One pass classifies every line:

* ``n_fields``: tab fields after removing one trailing ``\\r`` and trailing
  empty fields.  Strict readers need exactly two, lenient ones two or more
  (extra fields are ignored).
* ``reason``: for lines with two or more fields, ``bad_user`` when the owner
  is not a 64-bit decimal integer, ``bad_friend`` when some list token is not
  (an empty token between commas counts).  Such lines are quarantined.

Lines with fewer than two fields (no tab, empty list, blank) are skipped
without being quarantined.  Ids keep leading zeros' numeric meaning
(``007`` is 7); :func:`read_adjacency_string_ids` keeps them as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.functions.ids import (
    parse_long_id,
    split_dropping_trailing,
    strip_one_trailing_cr,
    strip_trailing,
)


# Characters a parsable friend list may hold.  Each comma-separated token
# must then cast to a 64-bit integer: spaces around it, an optional sign
# and digits.  A token the cast rejects (empty, "1 2", "+-3", too large)
# becomes null.
LIST_CHARACTERS = r"^[0-9 ,+-]*\z"


def classify_adjacency_lines(friend_lines: DataFrame) -> DataFrame:
    """Every line with its parse: n_fields, user_id, friends, reason.

    Keeps line_id, file_name, file_modified_at and line so that quarantine and validation
    reports can point back at the export.  The parse uses only simple
    string functions, one character-class check and an array cast, so it
    stays inside whole-stage code generation.
    """
    text = strip_trailing(strip_one_trailing_cr(F.col("line")), "\t")
    parts = friend_lines.select(
        "line_id", "file_name", "file_modified_at", "line", F.split(text, "\t", -1).alias("_fields")
    ).select(
        "line_id",
        "file_name",
        "file_modified_at",
        "line",
        F.size("_fields").alias("n_fields"),
        parse_long_id(F.get("_fields", 0)).alias("user_id"),
        strip_trailing(F.get("_fields", 1), ",").alias("_list"),
    )
    tokens = F.when(F.col("_list") == "", F.array().cast("array<string>")).otherwise(
        F.split("_list", ",", -1)
    )
    parsed = parts.select(
        "line_id",
        "file_name",
        "file_modified_at",
        "line",
        "n_fields",
        "user_id",
        tokens.try_cast("array<bigint>").alias("friends"),
        F.col("_list").rlike(LIST_CHARACTERS).alias("_chars_ok"),
    )
    # The cast array holds a null exactly when dropping nulls shrinks its
    # distinct set; unlike array_compact, neither function takes a lambda,
    # so the predicate stays in generated code.
    rejected = F.size(F.array_distinct("friends")) > F.size(
        F.array_except("friends", F.array(F.lit(None).cast("bigint")))
    )
    reason = (
        F.when(F.col("n_fields") < 2, F.lit(None))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(~F.col("_chars_ok") | rejected, F.lit("bad_friend"))
    )
    return parsed.withColumn("reason", reason).drop("_chars_ok")


def adjacency_rows(friend_lines: DataFrame, extra_fields: str = "drop") -> DataFrame:
    """Accepted lines with provenance: line_id, file_name, file_modified_at, user_id, friends.

    ``extra_fields="drop"`` skips lines with more than two tab fields;
    ``"ignore"`` keeps them and uses their first two.
    """
    if extra_fields not in ("drop", "ignore"):
        raise ValueError("extra_fields must be 'drop' or 'ignore'")
    c = classify_adjacency_lines(friend_lines)
    enough = F.col("n_fields") == 2 if extra_fields == "drop" else F.col("n_fields") >= 2
    return c.where(enough & F.col("reason").isNull()).select(
        "line_id", "file_name", "file_modified_at", "user_id", "friends"
    )


def read_adjacency(friend_lines: DataFrame) -> DataFrame:
    """Valid two-field lines: line_id, user_id, friends (line order, repeats kept)."""
    return adjacency_rows(friend_lines, "drop").select("line_id", "user_id", "friends")


def read_adjacency_lenient(friend_lines: DataFrame) -> DataFrame:
    """Like :func:`read_adjacency`, but lines with extra tab fields keep their first two."""
    return adjacency_rows(friend_lines, "ignore").select("line_id", "user_id", "friends")


def adjacency_line_quarantine(friend_lines: DataFrame) -> DataFrame:
    """Lines with two or more fields whose ids do not parse: line_id, file_name, line, reason."""
    return classify_adjacency_lines(friend_lines).where(
        F.col("reason").isNotNull()
    ).select("line_id", "file_name", "line", "reason")


def read_adjacency_string_ids(friend_lines: DataFrame) -> DataFrame:
    """Two-field lines with ids as exact text; no line is rejected.

    ``007`` and ``7`` are different users, and spaces are part of an id.
    """
    fields = split_dropping_trailing(strip_one_trailing_cr(F.col("line")), "\t")
    return (
        friend_lines.select("line_id", fields.alias("_fields"))
        .where(F.size("_fields") == 2)
        .select(
            "line_id",
            F.get("_fields", 0).alias("user_id"),
            split_dropping_trailing(F.get("_fields", 1), ",").alias("friends"),
        )
    )


def load_adjacency(
    spark, path: str, extra_fields: str = "drop", id_type: str = "long", fmt: str = "parquet"
) -> DataFrame:
    """Read adjacency lines from ``path`` and parse them in one call.

    ``fmt="parquet"`` reads a line table (line_id, file_name,
    file_modified_at, line); ``fmt="text"`` reads plain export files.
    ``extra_fields`` is ``"drop"`` (exactly two tab fields) or ``"ignore"``
    (first two of two or more); ``id_type`` is ``"long"`` or ``"string"``
    (exact text, two-field lines only).
    """
    from friendmesh.sources.tables import text_lines

    lines = spark.read.parquet(path) if fmt == "parquet" else text_lines(spark, path)
    if id_type == "string":
        if extra_fields != "drop":
            raise ValueError("string ids are read from two-field lines only")
        return read_adjacency_string_ids(lines)
    if id_type != "long":
        raise ValueError("id_type must be 'long' or 'string'")
    return adjacency_rows(lines, extra_fields).select("line_id", "user_id", "friends")
