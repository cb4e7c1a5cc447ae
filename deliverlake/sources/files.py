"""Looking at folders on whatever file system a path names (HDFS, object storage, local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    files, target = _locate(spark, path)
    return bool(files.exists(target))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    files, target = _locate(spark, path)
    return [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []


def modified_millis(spark: SparkSession, path: str) -> int:
    files, target = _locate(spark, path)
    return int(files.getFileStatus(target).getModificationTime())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; it must not exist yet."""
    files, target = _locate(spark, path)
    if not files.createNewFile(target):
        raise FileExistsError(path)
