"""Session helpers: where jobs keep the tables they write.

Jobs that write (loads, publishes, stream sinks) keep their output under the
shared folder the cluster names in ``spark.checkpoint.dir``. That folder is
visible to every executor, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, S3, NFS) "
            "so jobs can checkpoint and keep the tables they write"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"
