"""Top-k shapes used across the reports.

``top_k_per_group`` filters directly on a row number, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps at most
k rows per group before sending them, so a hot group costs k rows, not all of
its rows.  ``top_k`` keeps sort and limit adjacent so Spark plans a
``TakeOrderedAndProject`` (k rows per task, merged once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import shared_dir


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under a total ``order``."""
    return df.orderBy(*order).limit(k)


def dense_rank_desc(value: str, by: Sequence[str] = ()) -> Column:
    """Dense rank by ``value`` descending, optionally within groups.

    Without groups the window runs in one task, so apply it only to small
    per-category aggregates, never to fact rows.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc()) if by else Window.orderBy(F.col(value).desc())
    return F.dense_rank().over(w)


def total_over(value: str, by: Sequence[str] = ()) -> Column:
    """Sum of ``value`` over the whole group (the denominator of a share)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.sum(value).over(w)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total ``order``, computed without one-task windows.

    Rows are range-partitioned on the order (a sampled, balanced shuffle); the
    per-partition row counts -- one row per partition -- give each partition's
    offset, and a row's position is its offset plus its number inside the
    partition.  The partitioned rows are checkpointed with their partition
    number, because another run of the shuffle could draw other boundaries.  ``order`` must be total (end it with a unique key) so equal
    keys never straddle partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    within = Window.partitionBy("_part").orderBy(*order)
    # ``offsets`` has one row per partition, so broadcasting it is size-bounded.
    return (
        ranged.withColumn("_n", F.row_number().over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_n"))
        .drop("_part", "_n", "_offset")
    )


def with_dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """``df`` with the dense rank of ``value`` (descending, NULL last) over all rows.

    The distinct values are positioned with :func:`global_position` -- the
    position of a distinct value in descending order is its dense rank -- and
    joined back, so no window ever holds every row in one task.
    """
    values = df.select(value).distinct()
    ranked = global_position(values, [F.col(value).desc()], name=name).withColumnRenamed(value, "_v")
    return df.join(ranked, df[value].eqNullSafe(ranked["_v"])).drop("_v")
