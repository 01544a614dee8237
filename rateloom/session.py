"""Session settings the operators rely on, and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job applies before building plans.
#: * UTC session zone: instants map to calendar days in UTC, as the marts expect.
#: * duplicate VARIANT keys: a repeated JSON object key keeps its last value.
#: * ANSI SQL: a strict cast fails on a bad value instead of giving null.
#: * partition values stay text: a market named 007 is not the number 7.
#: * file listing: by default each of up to 10,000 files gets a task of its own.
#: * adaptive execution: runtime re-planning of joins, partition sizes and skew.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or keep work tables write below this folder.
    Only a session whose executors all run inside this process may leave the
    setting out; it then gets a new folder of its own.  Elsewhere a
    machine-local folder would not survive the loss of an executor, so a
    missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the whole cluster before running jobs that write work tables"
            )
        root = tempfile.mkdtemp(prefix="rateloom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its filesystem as Hadoop objects; a path without a scheme
    belongs to the cluster's default filesystem."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df):
    """Cut ``df``'s lineage with a reliable checkpoint, so that several
    readers of an expensive result compute it once."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
