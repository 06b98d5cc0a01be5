"""Mutual friends of requested pairs, kept current as adjacency files and requests land."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendmesh.operators.mutual import mutual_friends_report
from friendmesh.plans.workspace import stored
from friendmesh.sources.adjacency import read_adjacency
from friendmesh.sources.requests import pair_request_quarantine, valid_pair_requests
from friendmesh.sources.tables import FRIEND_LINES_SCHEMA, PAIR_REQUESTS_SCHEMA
from friendmesh.streaming.landing import column_names, landing_stream
from friendmesh.streaming.snapshots import SnapshotTable

GRAPH_SCHEMA = "line_id bigint, user_id bigint, friends array<bigint>, batch bigint"
REQUESTS_SCHEMA = "request_id bigint, user_a bigint, user_b bigint, batch bigint"
REPORT_SCHEMA = "request_id bigint, user_a bigint, user_b bigint, mutual_friends array<bigint>"


class MutualFriendsStore:
    """State of the continuously kept report under ``state_dir``.

    * ``adjacency/batch=<id>`` and ``requests/batch=<id>``: what each batch brought;
    * ``quarantine/batch=<id>``: requests with an id that does not parse, verbatim;
    * ``result``: the report as a :class:`SnapshotTable`.

    Everything a batch writes is keyed by its id and replaced on replay.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.result = SnapshotTable(spark, posixpath.join(state_dir, "result"))

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(posixpath.join(self.state_dir, name, f"batch={batch_id}"))

    def _log(self, name: str, schema: str, up_to: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(posixpath.join(self.state_dir, name)).where(F.col("batch") <= up_to)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold new lines and requests in: new requests are answered, and old ones about users with new lines again."""
        requests = batch.where("is_request").select(*column_names(PAIR_REQUESTS_SCHEMA))
        self._store(read_adjacency(batch.where("not is_request")), "adjacency", batch_id)
        self._store(valid_pair_requests(requests), "requests", batch_id)
        self._store(pair_request_quarantine(requests), "quarantine", batch_id)

        graph = self._log("adjacency", GRAPH_SCHEMA, batch_id)
        asked = self._log("requests", REQUESTS_SCHEMA, batch_id)
        changed = graph.where(F.col("batch") == batch_id).select("user_id").distinct()
        named = asked.select("request_id", F.explode(F.array("user_a", "user_b")).alias("user_id"))
        due = named.join(changed, "user_id", "left_semi").select("request_id")
        due = due.unionByName(asked.where(F.col("batch") == batch_id).select("request_id")).distinct()
        fresh = mutual_friends_report(graph, stored(asked.join(due, "request_id", "left_semi")))
        self.result.upsert(stored(fresh), ["request_id"], batch_id, REPORT_SCHEMA)

    def read(self) -> DataFrame:
        """The report after the latest batch."""
        report = self.result.read(schema=REPORT_SCHEMA)
        return report if report is not None else self.spark.createDataFrame([], REPORT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Requests that were set aside, with the batch that brought them."""
        return self.spark.read.schema(f"{PAIR_REQUESTS_SCHEMA}, batch bigint").parquet(posixpath.join(self.state_dir, "quarantine"))


def _writer(spark: SparkSession, lines_dir: str, requests_dir: str, store: MutualFriendsStore):
    lines = landing_stream(spark, lines_dir, FRIEND_LINES_SCHEMA).withColumn("is_request", F.lit(False))
    requests = landing_stream(spark, requests_dir, PAIR_REQUESTS_SCHEMA).withColumn("is_request", F.lit(True))
    return lines.unionByName(requests, allowMissingColumns=True).writeStream.foreachBatch(store.apply)


def run_mutual_friends_report(
    spark: SparkSession, lines_dir: str, requests_dir: str, state_dir: str, checkpoint_dir: str
) -> MutualFriendsStore:
    """Process every landed file of both folders not yet seen; return the store (``read()``, ``quarantine()``).

    Both folders are one query with one checkpoint, so that a batch holds the
    next files of each, and a stop between the two can lose neither.
    """
    store = MutualFriendsStore(spark, state_dir)
    writer = _writer(spark, lines_dir, requests_dir, store).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return store


def start_mutual_friends_report(
    spark: SparkSession, lines_dir: str, requests_dir: str, state_dir: str, checkpoint_dir: str, every: str = "30 seconds"
):
    """Keep the report current as files land; returns the running query."""
    writer = _writer(spark, lines_dir, requests_dir, MutualFriendsStore(spark, state_dir)).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(processingTime=every).start()
