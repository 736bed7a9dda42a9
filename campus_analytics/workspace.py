"""Where jobs keep their own files: checkpoints, raw and curated zones, exports.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own, which is then recorded on the session.
Every run takes a new sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions cannot fall back to a local folder.
        raise RuntimeError(f"{CHECKPOINT_DIR} must name a shared folder") from None
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="campus-analytics-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is never computed again."""
    shared_root(df.sparkSession)
    return df.checkpoint()
