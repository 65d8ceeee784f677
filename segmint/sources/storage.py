"""Shared storage for checkpoints and job outputs.

On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared
file system).  Without that setting, a session on one machine gets a fresh
folder in the system temporary directory; on a cluster, whose machines do
not share it, an error says what to set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up when the session has none."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = sc._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path and sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not path:
        path = tempfile.mkdtemp(prefix="segmint-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used for small intermediate results read by several later steps, so
    they are computed once and survive the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the shared folder and read it from there, for use in loops.

    A checkpoint keeps the estimated size of what it was made from, and Spark
    multiplies those of joined tables: after some twenty rounds the number alone
    takes minutes to work out.  A table has the size of its files.
    """
    path = job_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
