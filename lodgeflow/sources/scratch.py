"""Scratch folders for written intermediate tables.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so they survive the loss of any executor.  A local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    root = tempfile.mkdtemp(prefix="lodgeflow-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def quarantine_dir(spark: SparkSession, table: str) -> str:
    """A new run's folder of a quarantine table: ``quarantine/<table>/run=<UTC time>-<id>`` under the checkpoint root.

    Reading ``quarantine/<table>`` gives the rows of all runs with their ``run``.
    """
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark).rstrip('/')}/quarantine/{table}/run={now}-{uuid.uuid4().hex[:6]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back.

    A lost executor then costs no more than the step that was running, and Spark knows
    the size of the table when it plans joins.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
