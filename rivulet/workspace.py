"""Where jobs put what they write: text exports, ledgers, quarantine tables
and streaming checkpoints.

Jobs write below the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir``, so that every executor sees the same files and
a lost executor loses nothing. A job never invents a machine-local folder on a
cluster: when the setting is missing there, it fails with a clear message.
Only a local-mode session (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a new temporary one, which is
    also registered as the session's checkpoint folder.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; jobs need a folder shared by all executors "
            "(for example an object-store or HDFS path)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/rivulet/{job}/{uuid.uuid4().hex}"
