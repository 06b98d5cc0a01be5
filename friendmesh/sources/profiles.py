"""Parsing profile export lines: ten comma-separated fields read by position.

Quotes mean nothing, so ``"Name, Jr"`` shifts every later field by one, as it
did for the original consumers.  Trailing empty fields are dropped; a field
past the end of the line is null.  Field 0 must be a 64-bit decimal id;
other lines (headers, blanks, junk) are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.functions.ids import parse_long_id, split_dropping_trailing
from friendmesh.sources.tables import text_lines

PROFILE_FIELDS = [
    "name",
    "field_2",
    "street",
    "city",
    "state",
    "zip",
    "field_7",
    "field_8",
    "birth_date",
]

PROFILE_COLUMNS = ["line_id", "user_id"] + PROFILE_FIELDS


def classify_profile_lines(profile_lines: DataFrame) -> DataFrame:
    """Every line with its parse, plus file_name, file_modified_at, line and n_fields."""
    fields = split_dropping_trailing(F.col("line"), ",")
    parsed = profile_lines.select(
        "line_id", "file_name", "file_modified_at", "line", fields.alias("_f")
    )
    return parsed.select(
        "line_id",
        "file_name",
        "file_modified_at",
        "line",
        F.size("_f").alias("n_fields"),
        parse_long_id(F.get("_f", 0)).alias("user_id"),
        *[F.get("_f", i + 1).alias(name) for i, name in enumerate(PROFILE_FIELDS)],
    )


def profile_rows(profile_lines: DataFrame) -> DataFrame:
    """Accepted profile rows with provenance (file_name, file_modified_at, line, n_fields)."""
    return classify_profile_lines(profile_lines).where(F.col("user_id").isNotNull())


def read_profiles(profile_lines: DataFrame) -> DataFrame:
    """Typed profile rows: line_id, user_id and the nine text fields; repeats kept."""
    return profile_rows(profile_lines).select(*PROFILE_COLUMNS)


def profile_line_quarantine(profile_lines: DataFrame) -> DataFrame:
    """Lines whose field 0 is missing or not an id: line_id, file_name, line."""
    return classify_profile_lines(profile_lines).where(
        F.col("user_id").isNull()
    ).select("line_id", "file_name", "line")


def read_profiles_string_ids(profile_lines: DataFrame) -> DataFrame:
    """Profile rows with ids as written, so 007 and 7 differ: line_id, user_id and the nine text fields.

    Every line with a field gives a row, headers and junk included.
    """
    fields = profile_lines.select("line_id", split_dropping_trailing(F.col("line"), ",").alias("_f"))
    return fields.where((F.size("_f") > 1) | (F.get("_f", F.lit(0)) != "")).select(
        "line_id",
        F.get("_f", F.lit(0)).alias("user_id"),
        *[F.get("_f", F.lit(i + 1)).alias(name) for i, name in enumerate(PROFILE_FIELDS)],
    )


def load_profiles(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Profiles from text files at ``path``, with ``long`` or ``string`` ids."""
    if id_type not in ("long", "string"):
        raise ValueError("id_type must be 'long' or 'string'")
    lines = text_lines(spark, path)
    return read_profiles(lines) if id_type == "long" else read_profiles_string_ids(lines)
