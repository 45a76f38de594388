"""Alerts about customers who have gone silent, raised and corrected while invoices arrive.

The stream keeps, per customer, only the active periods: first and last purchase of every
run without a long silence.  A timer on the stream's clock, the latest
invoice date received from anyone, raises an alert when a customer's last
purchase is too long ago.  Every alert, its end and its withdrawal is a row in
an append-only log, which Spark's file sink writes exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadenza.streaming.sales import file_stream, run_until_caught_up, use_rocksdb_state

DAY = 86_400_000_000  # microseconds
LOG = "customer_id long, last_purchase long, returned_at long, withdrawn boolean, change long"
STATE = "starts array<long>, ends array<long>, alerted boolean, changes long"
START = "1970-01-01 00:00:00"


def _follow(silent_days: int):
    """The function that keeps one customer's active periods and reports what changes in their alerts."""
    silence = (silent_days + 1) * DAY

    def joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Periods less than a silence apart become one, in whichever order they arrived."""
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        opens = np.append(True, starts[1:] - ends[:-1] >= silence)
        return starts[opens], ends[np.append(opens[1:], True)]

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends, alerted, changes = state.get if state.exists else ([], [], False, 0)
        before = dict(zip(ends, [*starts[1:], None]))
        if before and not alerted:
            before.popitem()
        starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
        if not state.hasTimedOut:
            for frame in frames:
                # Rows with a clock only move the time on.
                bought = frame.loc[frame["clock"].isna(), "at"].to_numpy(np.int64)
                starts, ends = joined(np.append(starts, bought), np.append(ends, bought)) if len(bought) else (starts, ends)
        if len(starts) == 0:
            return
        now, due = state.getCurrentWatermarkMs(), int(ends[-1] + silence) // 1000
        alerted = due <= now
        after = dict(zip(ends.tolist(), [*starts[1:].tolist(), None]))
        if not alerted:
            after.popitem()
            state.setTimeoutTimestamp(due - 1)  # it fires when the clock is past this, so at the due time
        rows = [(end, back, False) for end, back in after.items() if end not in before or before[end] != back]
        rows += [(end, None, True) for end in before if end not in after]
        changes += bool(rows)
        state.update((starts.tolist(), ends.tolist(), alerted, changes))
        if rows:
            last, back, withdrawn = zip(*rows)
            yield pd.DataFrame({
                "customer_id": key[0], "last_purchase": last, "returned_at": pd.array(back, "Int64"),
                "withdrawn": withdrawn, "change": changes,
            })

    return follow


def current_alerts(spark: SparkSession, out: str, silent_days: int = 200) -> DataFrame:
    """The alerts that stand at this moment, from the log below ``out``; may be read while the stream runs."""
    log = spark.read.schema(LOG).parquet(f"{out}/dormancy_log")
    newest = log.groupBy("customer_id", "last_purchase").agg(F.max_by(F.struct("returned_at", "withdrawn"), "change").alias("now"))

    def moment(micros: Column) -> Column:
        return F.timestamp_add("MICROSECOND", micros, F.lit(START).cast("timestamp_ntz"))

    return newest.where("not now.withdrawn").select(
        "customer_id", moment(F.col("last_purchase")).alias("last_purchase"),
        moment(F.col("last_purchase") + (silent_days + 1) * DAY).alias("alert_time"),
        moment(F.col("now.returned_at")).alias("returned_at"),
    )


def dormancy_alerts(spark: SparkSession, source: str, out: str, silent_days: int = 200,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Report customers as more than ``silent_days`` whole days pass since a purchase; returns the alerts that stand.

    An alert names the silence's last purchase, when it was due and, once known, the
    purchase that ended it.  Invoices may arrive in any order and more than
    once: a late one withdraws or corrects the alerts that it disproves.
    """
    use_rocksdb_state(spark)
    at = F.timestamp_diff("MICROSECOND", F.lit(START).cast("timestamp_ntz"), "invoice_date")
    # Spark drops rows behind the watermark, so a purchase itself has no event time; a second row moves the clock.
    clock = F.explode(F.array(F.lit(None).cast("timestamp"), F.timestamp_micros("at")))
    purchases = (
        file_stream(spark, source, "invoice", files_per_trigger)
        .select("customer_id", at.alias("at")).withColumn("clock", clock)
        .withWatermark("clock", "0 seconds")
    )
    changes = purchases.groupBy("customer_id").applyInPandasWithState(
        _follow(silent_days), LOG, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = changes.writeStream.format("parquet").option("path", f"{out}/dormancy_log").outputMode("append")
    run_until_caught_up(writer, f"{out}/_checkpoints/dormancy")
    return current_alerts(spark, out, silent_days)


# Reference SQL of the alerts after the whole stream, for DuckDB over the raw tables.

DORMANCY_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, invoice_date AS last_purchase FROM invoice),
n AS (SELECT *, lead(last_purchase) OVER (PARTITION BY customer_id ORDER BY last_purchase) AS returned_at FROM p)
SELECT customer_id, last_purchase, last_purchase + INTERVAL 201 DAY AS alert_time, returned_at FROM n
WHERE COALESCE(returned_at, (SELECT MAX(invoice_date) FROM invoice)) >= last_purchase + INTERVAL 201 DAY
"""
