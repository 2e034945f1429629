"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set. In local mode, where every task shares one
    machine, an unset value is filled with a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tillpace-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    The archive lies on the driver's machine, from where Spark itself hands it to
    every executor, so the shared folder may be in any file system.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tillpace_shipped", False):
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="tillpace-package-"), "tillpace"), "zip", parent, "tillpace")
    sc.addPyFile(archive)
    sc._tillpace_shipped = True


# Runtime SQL settings the pacing jobs are designed for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, splits skewed join partitions (a very large
# store), and converts a join to a broadcast only when the measured side is under the threshold.
RECOMMENDED_SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set the recommended runtime SQL settings; shuffle_partitions is the starting count AQE coalesces from."""
    for key, value in RECOMMENDED_SQL_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
