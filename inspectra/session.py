"""Spark session settings the jobs are written for, and scratch locations.

The jobs rely on adaptive query execution for runtime join selection and skew
splitting, and on a shared checkpoint folder (``spark.checkpoint.dir``) for any
state or lineage cut. On a cluster that folder is set by the cluster; tests set
their own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans joins from runtime
# sizes (so a small side becomes a broadcast only once its size is known) and
# splits skewed shuffle partitions, which matters because one permit may hold
# a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "inspectra",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (to a shared folder): state written to a
    machine-local folder would not survive the loss of an executor, so an
    unset folder raises. A local-mode session, where driver and executors
    share one machine, gets a fresh temporary folder instead.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="inspectra-checkpoint-"))
        d = spark.sparkContext.getCheckpointDir()
    return d


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def fresh_folder(root: str, name: str) -> str:
    """A new, uniquely named folder path ``root/name-<time>-<id>`` (not created yet).

    Jobs write each output into a fresh folder instead of overwriting: a
    path a caller passes in is never deleted, and readers take the newest
    complete folder (``newest_folder``), so a rerun replaces the previous
    output without removing it.
    """
    import time
    return os.path.join(root, f"{name}-{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}")


def newest_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest complete ``name-...`` folder under ``root`` (one with Spark's _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if st.isDirectory() and st.getPath().getName().startswith(name + "-") and fs.exists(marker):
            done.append((fs.getFileStatus(marker).getModificationTime(), st.getPath().toString()))
    return max(done)[1] if done else None


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system its path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def storage_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: the file system that Spark itself writes the path to."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return "file://" + full[len("file:"):] if full.startswith("file:/") and "://" not in full else full
