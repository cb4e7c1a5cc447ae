"""Session settings and the shared folder for the library's own outputs.

Jobs that write (landed tables, side outputs of reports, exports, merged
tables) put each run in a fresh folder below the cluster's checkpoint folder,
``spark.checkpoint.dir``, which must be shared storage on a cluster (HDFS,
object storage). Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNS_FOLDER = "deliverlake-runs"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set. A local-mode session (tests, a laptop) with
    none set gets a fresh folder under the system temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deliverlake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///checkpoints or s3a://bucket/checkpoints)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of ``purpose`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{RUNS_FOLDER}/{purpose}/{uuid.uuid4().hex}"


def analytics_defaults(spark: SparkSession) -> None:
    """Settings the command-line jobs start with.

    UTC session zone (calendar columns are computed zone-free, but printed
    instants and text parsing of zone-less instants follow the session
    zone); adaptive execution with skew-join splitting and partition
    coalescing; and the RocksDB state store, which keeps the state of
    streaming windows, de-duplication and joins on local disk rather than on
    the JVM heap (the checkpoint still holds every committed version).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
