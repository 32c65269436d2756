"""Where jobs keep the tables and checkpoints they write.

Jobs never write to a machine-local folder on a cluster. They use the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh temporary folder, so tests and single-machine
runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="ledgerline-")
    if sc.getCheckpointDir() is None:
        # The setting itself cannot change in a running session; the context's
        # checkpoint folder can, and later calls read it back from there.
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared folder, for one job's outputs."""
    return f"{shared_folder(spark)}/ledgerline/{label}/run-{uuid.uuid4().hex}"
