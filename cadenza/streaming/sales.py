"""Incremental sales feeds with Structured Streaming.

Sources are folders (or glob patterns) of Parquet files that arrive in any
order and any batching; each job reads them with the declared schema, keeps
its progress in a checkpoint folder, and so resumes after a stop without
losing or double-counting rows.  ``run_until_caught_up`` processes what is
available and returns (``availableNow``); in production the same queries run
with a processing-time trigger.

Sinks:

* append-only results go to a Parquet file sink, whose own commit log makes
  each micro-batch visible exactly once;
* running aggregates use update mode and upsert each micro-batch's changed
  rows into a partitioned table (:func:`cadenza.plans.pipeline.merge_batch`),
  of which only the partitions that hold those rows are rewritten; a replayed
  batch changes nothing.

Deduplication state holds one key per distinct row seen; set the RocksDB
state store (done by :func:`use_rocksdb_state`) so it can outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cadenza.functions.expressions import paid_amount
from cadenza.plans.pipeline import merge_batch
from cadenza.sources import sink
from cadenza.sources.schemas import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one table's files, read with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a query that processes everything available, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _upsert_sink(out: str, name: str, key: list[str], part: Column | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, out, name, key=key, batch_id=f"batch-{batch_id}", part=part)

    return write


def _upserted(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    return sink.read_partitions(spark, out, name, schema).drop(sink.PART)


def ingest_sales_lines(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct sale line once to ``<out>/lines``; returns the sink's content.

    Copies of a line share its ``invoice_line_id``, so the streaming
    deduplication keys on the id alone; lines of unknown invoices are kept.
    """
    use_rocksdb_state(spark)
    lines = file_stream(spark, source, "invoice_line", files_per_trigger).dropDuplicates(["invoice_line_id"])
    writer = lines.writeStream.format("parquet").option("path", f"{out}/lines").outputMode("append")
    run_until_caught_up(writer, f"{out}/_checkpoints/lines")
    return spark.read.schema(SCHEMAS["invoice_line"]).parquet(f"{out}/lines")


def track_units(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running units and line counts per track, upserted into ``<out>/track_units``."""
    use_rocksdb_state(spark)
    lines = file_stream(spark, source, "invoice_line", files_per_trigger).dropDuplicates(["invoice_line_id"])
    totals = lines.groupBy("track_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_upsert_sink(out, "track_units", ["track_id"]))
    run_until_caught_up(writer, f"{out}/_checkpoints/track_units")
    return _upserted(spark, out, "track_units", "track_id bigint, units bigint, lines bigint")


def last_purchase(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Latest purchase per customer (ties: larger invoice id), upserted into ``<out>/last_purchase``.

    The state is a running maximum, so an invoice arriving late with an
    older date never replaces a later one.
    """
    use_rocksdb_state(spark)
    invoices = file_stream(spark, source, "invoice", files_per_trigger).dropDuplicates(["invoice_id"])
    latest = invoices.groupBy("customer_id").agg(
        F.max(F.struct("invoice_date", "invoice_id")).alias("last"), F.count(F.lit(1)).alias("invoice_count")
    ).select(
        "customer_id",
        F.col("last.invoice_date").alias("last_invoice_date"),
        F.col("last.invoice_id").alias("last_invoice_id"),
        "invoice_count",
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(_upsert_sink(out, "last_purchase", ["customer_id"]))
    run_until_caught_up(writer, f"{out}/_checkpoints/last_purchase")
    return _upserted(
        spark, out, "last_purchase",
        "customer_id bigint, last_invoice_date timestamp_ntz, last_invoice_id bigint, invoice_count bigint",
    )


def country_daily_revenue(spark: SparkSession, line_source: str, invoice_source: str, out: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Running paid revenue, units and lines per billing country and sales day.

    Two chained queries: the first joins distinct lines with distinct
    invoices as both arrive (a stream-stream join whose state waits for the
    other side however late it comes) and appends the matched lines to
    ``<out>/matched``; the second aggregates that stream in update mode and
    upserts into ``<out>/country_daily_revenue``.
    """
    use_rocksdb_state(spark)
    lines = file_stream(spark, line_source, "invoice_line", files_per_trigger).dropDuplicates(["invoice_line_id"])
    invoices = (
        file_stream(spark, invoice_source, "invoice", files_per_trigger)
        .dropDuplicates(["invoice_id"])
        .select("invoice_id", "billing_country", F.to_date("invoice_date").alias("day"))
    )
    matched = lines.join(invoices, "invoice_id").select(
        "invoice_line_id", "billing_country", "day", "quantity", paid_amount().alias("paid")
    )
    run_until_caught_up(
        matched.writeStream.format("parquet").option("path", f"{out}/matched").outputMode("append"),
        f"{out}/_checkpoints/matched",
    )
    matched_schema = "invoice_line_id bigint, billing_country string, day date, quantity int, paid decimal(21,2)"
    totals = (
        spark.readStream.schema(matched_schema).parquet(f"{out}/matched")
        .groupBy("billing_country", "day")
        .agg(
            F.sum("paid").cast("decimal(38,2)").alias("paid"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    month = F.coalesce(F.date_format("day", "yyyy-MM"), F.lit("none"))  # new sales fall in the latest months
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _upsert_sink(out, "country_daily_revenue", ["billing_country", "day"], month)
    )
    run_until_caught_up(writer, f"{out}/_checkpoints/country_daily_revenue")
    return _upserted(
        spark, out, "country_daily_revenue",
        "billing_country string, day date, paid decimal(38,2), units bigint, lines bigint",
    )


def late_invoice_windows(spark: SparkSession, source: str, out: str, lateness: str = "1 day",
                         files_per_trigger: int | None = None) -> DataFrame:
    """Hourly invoice counts and header revenue per billing country over event time.

    The watermark trails the latest invoice date by ``lateness``; a window is
    final once the watermark passes its end, and invoices arriving after that
    are dropped (the trade of bounded state for exactness).
    """
    use_rocksdb_state(spark)
    # Watermarks need a zoned timestamp: read the zone-less date as UTC.
    invoices = (
        file_stream(spark, source, "invoice", files_per_trigger)
        .withColumn("event_time", F.to_utc_timestamp(F.col("invoice_date").cast("timestamp"), "UTC"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["invoice_id"])
    )
    hourly = invoices.groupBy(F.window("event_time", "1 hour"), "billing_country").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(38,2)").alias("revenue")
    ).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "billing_country", "invoices", "revenue",
    )
    run_until_caught_up(
        hourly.writeStream.format("parquet").option("path", f"{out}/hourly").outputMode("append"),
        f"{out}/_checkpoints/hourly",
    )
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, billing_country string, invoices bigint, "
        "revenue decimal(38,2)"
    ).parquet(f"{out}/hourly")


# Reference SQL of each feed's final content, for DuckDB over the raw tables.

INGEST_SALES_LINES_SQL = "SELECT DISTINCT * FROM invoice_line"

TRACK_UNITS_SQL = """
SELECT track_id, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY track_id
"""

LAST_PURCHASE_SQL = """
SELECT customer_id, MAX(invoice_date) AS last_invoice_date, arg_max(invoice_id, (invoice_date, invoice_id)) AS last_invoice_id,
  COUNT(*) AS invoice_count
FROM (SELECT DISTINCT * FROM invoice) GROUP BY customer_id
"""

COUNTRY_DAILY_REVENUE_SQL = """
SELECT i.billing_country, CAST(i.invoice_date AS DATE) AS day, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS paid,
  CAST(SUM(l.quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM (SELECT DISTINCT * FROM invoice_line) l JOIN (SELECT DISTINCT * FROM invoice) i ON i.invoice_id = l.invoice_id
GROUP BY 1, 2
"""
