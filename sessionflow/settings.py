"""Job-wide defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Activity topics the jobs subscribe to unless told otherwise.
DEFAULT_TOPICS: tuple[str, ...] = ("user-activity", "user-activity-eu")

# The one activity type that ends a session; compared exactly.
END_MARKER = "end"

# A session whose newest event is more than this many ms older than the
# clock counts as ended (idle timeout).
TIMEOUT_MS = 60_000

# Micro-batch length: a message belongs to batch floor(ingest ms / BATCH_MS).
BATCH_MS = 5_000


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    The cluster names this folder.  Only a local-mode session (one machine,
    so a local folder is shared by every executor) gets a fresh temporary
    folder when the setting is missing; on a cluster a missing setting is an
    error, so state is never written where other executors cannot see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="sessionflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
