"""Session-level helpers: where lineage is cut and where scratch tables go.

Jobs that must materialise an intermediate result (surrogate keys, merge
results, per-batch dimension versions) write it under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local-mode session without one gets a fresh temporary
folder, since on a single machine that folder is shared by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if only the conf names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    The input is persisted first so that the checkpoint's count and its
    write share one computation; the cached blocks are released as soon as
    the checkpoint files exist, and later reads come from those files,
    which survive the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
