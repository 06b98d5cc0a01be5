"""Validating user input: typed user pairs and submitted target lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.functions.ids import parse_long_id


def parse_pair_requests(pair_requests: DataFrame) -> DataFrame:
    """request_id, user_a, user_b (null when unusable) and valid.

    Repeated and reversed requests stay separate rows.
    """
    return pair_requests.select(
        "request_id",
        parse_long_id(F.col("user_a")).alias("user_a"),
        parse_long_id(F.col("user_b")).alias("user_b"),
    ).withColumn("valid", F.col("user_a").isNotNull() & F.col("user_b").isNotNull())


def valid_pair_requests(pair_requests: DataFrame) -> DataFrame:
    """Requests whose two ids parse: request_id, user_a, user_b."""
    return parse_pair_requests(pair_requests).where("valid").drop("valid")


def pair_request_quarantine(pair_requests: DataFrame) -> DataFrame:
    """Requests with an id that does not parse, verbatim."""
    p = parse_pair_requests(pair_requests).where(~F.col("valid")).select("request_id")
    return pair_requests.join(p, "request_id", "left_semi")


def parse_target_lists(target_lists: DataFrame) -> DataFrame:
    """One row per list and distinct valid target id: list_id, user_id."""
    return (
        target_lists.select(
            "list_id", F.explode(F.split("targets", ",", -1)).alias("_token")
        )
        .select("list_id", parse_long_id(F.col("_token")).alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .dropDuplicates(["list_id", "user_id"])
    )


def all_targets(target_lists: DataFrame) -> DataFrame:
    """Distinct target ids over all lists: user_id."""
    return parse_target_lists(target_lists).select("user_id").distinct()
