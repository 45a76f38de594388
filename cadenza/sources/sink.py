"""Published tables: write once per attempt, commit by appending to a log.

A table ``<base>/<name>`` is a set of attempt folders plus an append-only
commit log ``<base>/<name>/_commits``.  A writer puts its rows in a fresh
attempt folder and, only after Spark's write job has succeeded, appends one
commit row naming that folder.  Readers take the latest commit.  So:

* a rerun replaces the table's content (a newer commit) instead of appending;
* a run that stops mid-write leaves an uncommitted folder that no reader sees,
  and the restart simply writes and commits again;
* nothing is ever deleted -- older attempts stay until the storage's own
  retention policy removes them.

The commit log holds one small row per commit; only its latest row is read.

Tables that small batches change all the time are plain partitioned Parquet
tables instead (:func:`replace_partitions`): Spark's dynamic partition overwrite
replaces the partitions that have new rows and leaves the others alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

COMMIT_SCHEMA = StructType([
    StructField("attempt", StringType(), False),
    StructField("tag", StringType(), True),
    StructField("rows", LongType(), True),
    StructField("committed_at", TimestampType(), False),
])
# The partition column of tables that batches change in place.
PART = "_part"


def _log(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}/_commits"


def commits(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The commit log of a table (empty when it was never committed)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(_log(base, name))
    except Exception as err:  # a table never written has no log folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def latest_commit(spark: SparkSession, base: str, name: str):
    """The latest commit row, or None."""
    rows = commits(spark, base, name).orderBy(F.col("committed_at").desc(), F.col("attempt").desc()).limit(1).collect()
    return rows[0] if rows else None


def is_committed(spark: SparkSession, base: str, name: str, tag: str | None = None) -> bool:
    """Whether the table has a commit (with ``tag``, when given)."""
    log = commits(spark, base, name)
    if tag is not None:
        log = log.where(F.col("tag") == tag)
    return len(log.limit(1).collect()) > 0


def publish(df: DataFrame, base: str, name: str, tag: str | None = None,
            partition_by: tuple[str, ...] = (), count: bool = True) -> str:
    """Write ``df`` to a new attempt folder of ``<base>/<name>`` and commit it; returns the folder."""
    spark = df.sparkSession
    attempt = f"attempt={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    path = f"{base.rstrip('/')}/{name}/{attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count() if count else None
    entry = spark.createDataFrame(
        [(attempt, tag, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA
    )
    entry.coalesce(1).write.mode("append").json(_log(base, name))
    return path


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The latest committed content of ``<base>/<name>``."""
    last = latest_commit(spark, base, name)
    if last is None:
        raise FileNotFoundError(f"no committed version of {name} under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/{name}/{last['attempt']}")


def _rows_folder(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}/rows"


def replace_partitions(df: DataFrame, base: str, name: str) -> None:
    """Replace those partitions of the table ``<base>/<name>`` that ``df`` has rows for; ``_part`` names them."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART)
    writer.parquet(_rows_folder(base, name))


def read_partitions(spark: SparkSession, base: str, name: str, schema: StructType | str) -> DataFrame:
    """A table that :func:`replace_partitions` wrote, with its column ``_part``; no rows if it was never written."""
    declared = spark.createDataFrame([], schema).withColumn(PART, F.lit("")).schema
    try:
        return spark.read.schema(declared).parquet(_rows_folder(base, name))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], declared)
        raise
