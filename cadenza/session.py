"""Spark session settings the store jobs are planned for."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed ones (the hit
# track and the reseller account are hot keys); timestamps are zone-less.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}

# Columns of ids and amounts take ten times their stored size in a task's hash tables,
# so a task gets less of them than Spark's defaults of 128 and 64 MB.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Adaptive execution joins shuffle partitions up to that size, so shuffles start from many:
# from few, each task would grow with the sales.
SPREAD = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}


def size_tasks(spark: SparkSession) -> None:
    """Apply :data:`TASK_SIZES` and :data:`SPREAD` to a session, except where it has values of its own."""
    for key, value in (TASK_SIZES | SPREAD).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None,
    app_name: str = "cadenza",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`JOB_SETTINGS` applied.

    ``master`` is left to the cluster manager when omitted.  On a cluster the
    shuffle partition count should follow the data size (about 128-256 MB per
    partition after the shuffle); AQE coalesces it down when it is too high.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish results write below it, because every
    executor can reach it and it outlives a lost executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # A single-machine session shares one file system with its tasks, so a
        # fresh private folder is enough; clusters must name shared storage.
        value = tempfile.mkdtemp(prefix="cadenza-shared-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
