"""Where jobs put what they write: folders under the session's checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a shared folder that survives the
loss of any executor; jobs write their tables, stream checkpoints and saved
models below it. Only a local session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="barkeep-checkpoints-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/barkeep-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) into the session's checkpoint dir.

    The result is read back from shared storage, so a lost executor never
    forces a recomputation of what came before. Resolves the checkpoint dir
    first, so a session without one gets the same rule as writing jobs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
