"""The current profile per user as a keyed table, loaded file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendmesh.operators.profiles import latest_profiles
from friendmesh.plans.workspace import stored
from friendmesh.sources.profiles import PROFILE_COLUMNS, profile_rows
from friendmesh.sources.tables import PROFILE_LINES_SCHEMA
from friendmesh.streaming.landing import column_names, landing_stream
from friendmesh.streaming.snapshots import SnapshotTable

LATEST_PROFILES_SCHEMA = (
    "user_id bigint, line_id bigint, name string, field_2 string, street string, city string, "
    "state string, zip string, field_7 string, field_8 string, birth_date string, "
    "file_modified_at timestamp"
)


def upsert_latest_profiles(table: SnapshotTable, rows: DataFrame, version: int) -> DataFrame:
    """Merge parsed profile rows (with file_modified_at) into the keyed table.

    The stored row of a user is replaced only by a row from a later file (or
    the same file's later line): an older file landing late never wins.
    """
    incoming = stored(rows.select(*PROFILE_COLUMNS, "file_modified_at"))
    before = table.latest(below=version)
    if before is not None:
        base = table.read(before, LATEST_PROFILES_SCHEMA).join(incoming.select("user_id"), "user_id", "left_semi")
        incoming = incoming.unionByName(base)
    return table.upsert(latest_profiles(incoming).select(*column_names(LATEST_PROFILES_SCHEMA)), ["user_id"], version, LATEST_PROFILES_SCHEMA)


def stream_latest_profiles(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert profile files from ``landing_dir`` as they land; return the table.

    Runs until the files present have been processed (``availableNow``);
    started again later, it resumes from its checkpoint.
    """
    table = SnapshotTable(spark, table_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest_profiles(table, profile_rows(batch), batch_id)

    q = (
        landing_stream(spark, landing_dir, PROFILE_LINES_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table.read(schema=LATEST_PROFILES_SCHEMA).drop("file_modified_at")
