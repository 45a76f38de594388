"""Runs of events that follow each other closely, per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.expressions import whole_days


def activity_spells(events: DataFrame, key: str, at: str, gap_days: int, **totals: Column) -> DataFrame:
    """Split each key's events, in order of ``at``, wherever more than ``gap_days`` whole days lie between two.

    Events of one stretch of ``gap_days`` days on the calendar always belong to
    one spell, so they are summed up before a key's rows meet: a key with any
    number of events brings one row per stretch.  ``totals`` are sums or
    counts over a spell's events.  Returns ``key``, ``spell`` (from 1, oldest
    first), ``started``, ``ended``, the totals, and ``break_days``, the whole
    days since the previous spell (NULL for the first).
    """
    stretch = F.floor(F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date")) / gap_days)
    parts = events.groupBy(key, stretch.alias("_stretch")).agg(
        F.min(at).alias("started"), F.max(at).alias("ended"), *[c.alias(name) for name, c in totals.items()]
    )
    in_order = Window.partitionBy(key).orderBy("started")
    away = whole_days(F.lag("ended").over(in_order), "started")
    opens = F.coalesce(F.when(away > gap_days, 1).otherwise(0), F.lit(0))
    numbered = parts.withColumns({"_away": away, "_opens": opens}).withColumn(
        "spell", (F.sum("_opens").over(in_order) + 1).cast("int")
    )
    return numbered.groupBy(key, "spell").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        *[F.sum(name).alias(name) for name in totals],
        F.max(F.when(F.col("_opens") == 1, F.col("_away"))).alias("break_days"),
    )
