"""Where jobs put the files they write.

Outputs and state go under the session's checkpoint directory, which on a
cluster names shared storage (HDFS, object store).  Only a local-mode
session without one gets a fresh temporary folder, since there every task
runs on the same machine.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="friendmesh-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder, or pass an output path explicitly"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root."""
    return posixpath.join(work_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back.

    Later writers and readers of the result then reuse the stored rows
    instead of recomputing the plan, and the lineage is cut.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def shared(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder when a job reads it in several branches.

    Catalyst re-derives a DataFrame in every branch that reads it, so a job
    whose plan uses the parsed graph for both pairs and exclusions would parse
    the raw text once per branch.  A reliable checkpoint parses it once and
    cuts the lineage, so a lost executor recomputes from the stored rows.
    A cluster session must name that folder in ``spark.checkpoint.dir``.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder as Parquet and read back, for jobs that read it in several branches.

    Serves as :func:`shared` does, but works the plan out once, where an eager checkpoint
    runs its last stage twice, and later readers take only the columns they
    need.  Partitions are those of the files, not of ``df``.
    """
    return materialize(df, fresh_dir(df.sparkSession, "step"))
