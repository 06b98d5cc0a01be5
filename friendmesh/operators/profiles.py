"""Profile operators: ages, data-quality checks and the current profile per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendmesh.functions.ids import split_dropping_trailing
from friendmesh.sources.profiles import PROFILE_COLUMNS

# Year the original reports measured ages in.
DEFAULT_AS_OF_YEAR = 2016

# A year is a decimal integer with an optional sign.
YEAR_PATTERN = r"^[+-]?[0-9]+\z"


def birth_year(birth_date) -> F.Column:
    """Third slash-separated part as an int; null without three parts or a numeric year.

    Day and month are ignored, so ``99/99/1990`` and ``1/2/1990/x`` give 1990
    and a two-digit year is taken as written.
    """
    parts = split_dropping_trailing(F.coalesce(birth_date, F.lit("")), "/")
    third = F.trim(F.get(parts, 2))
    return F.when(
        birth_date.isNotNull() & (F.size(parts) >= 3) & third.rlike(YEAR_PATTERN),
        third.try_cast("int"),
    )


def profile_ages(profiles: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, on_error: str = "drop") -> DataFrame:
    """line_id, user_id, age for every profile row with a usable year; repeats kept.

    ``on_error="drop"`` leaves rows without a usable year out;
    ``on_error="fail"`` makes the job fail on the first such row instead.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    year = birth_year(F.col("birth_date"))
    rows = profiles.select("line_id", "user_id", "birth_date", year.alias("_year"))
    if on_error == "fail":
        checked = F.when(
            F.col("_year").isNull(),
            F.raise_error(F.concat(F.lit("unusable birth date: "), F.coalesce("birth_date", F.lit("null")))),
        ).otherwise(F.col("_year"))
        rows = rows.withColumn("_year", checked.cast("int"))
    else:
        rows = rows.where(F.col("_year").isNotNull())
    return rows.select("line_id", "user_id", (F.lit(as_of_year) - F.col("_year")).cast("int").alias("age"))


def malformed_birth_dates(profiles: DataFrame) -> DataFrame:
    """Rows whose birth_date is null or has other than three slash parts."""
    parts = F.size(F.split(F.regexp_replace("birth_date", r"/+\z", ""), "/", -1))
    return profiles.where(F.col("birth_date").isNull() | (parts != 3)).select(
        "line_id", "user_id", "birth_date"
    )


def profiles_for(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """Profile rows whose user_id is in ``ids`` (column user_id); all columns."""
    cols = profiles.columns
    return profiles.join(ids.select("user_id").distinct(), "user_id", "left_semi").select(*cols)


def duplicate_profiles(profile_rows: DataFrame) -> DataFrame:
    """Ids with two or more rows: user_id, n_rows, n_variants (distinct line texts)."""
    return (
        profile_rows.groupBy("user_id")
        .agg(F.count("*").alias("n_rows"), F.countDistinct("line").alias("n_variants"))
        .where(F.col("n_rows") >= 2)
    )


def incomplete_profiles(profile_rows: DataFrame) -> DataFrame:
    """Rows with fewer than ten fields: line_id, user_id, n_fields."""
    return profile_rows.where(F.col("birth_date").isNull()).select(
        "line_id", "user_id", F.col("n_fields").cast("int").alias("n_fields")
    )


def latest_profiles(profile_rows: DataFrame) -> DataFrame:
    """One row per user: the profile from the latest file, ties by higher line_id.

    ``profile_rows`` carries file_modified_at.  ``max_by`` aggregates
    partially before the shuffle.  The rule is commutative and associative,
    so applying it to files one at a time, in any order, gives the same table.
    """
    payload = F.struct(*[c for c in PROFILE_COLUMNS if c != "user_id"], "file_modified_at")
    order = F.struct("file_modified_at", "line_id")
    return (
        profile_rows.groupBy("user_id")
        .agg(F.max_by(payload, order).alias("_p"))
        .select("user_id", "_p.*")
    )


def profile_history(profile_rows: DataFrame) -> DataFrame:
    """Every version of each user's profile: user_id, version (from 1), valid_from, valid_to and the fields.

    ``profile_rows`` carries file_modified_at.  Of a user's rows from one moment the
    highest line_id counts.  A row that repeats all fields of the one before starts
    no version.  valid_to is when the next version starts, null for the current one.
    """
    fields = [c for c in PROFILE_COLUMNS if c not in ("line_id", "user_id")]
    moments = profile_rows.groupBy("user_id", "file_modified_at").agg(F.max_by(F.struct(*fields), "line_id").alias("_fields"))
    in_time = Window.partitionBy("user_id").orderBy("file_modified_at")
    changed = moments.withColumn("_before", F.lag("_fields").over(in_time)).where(~F.col("_fields").eqNullSafe(F.col("_before")))
    return changed.select(
        "user_id",
        F.row_number().over(in_time).alias("version"),
        F.col("file_modified_at").alias("valid_from"),
        F.lead("file_modified_at").over(in_time).alias("valid_to"),
        "_fields.*",
    )
