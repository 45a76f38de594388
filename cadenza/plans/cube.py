"""Sales totals at every level of month, country, genre and format."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.expressions import money, month_start, paid_amount
from cadenza.plans.sql import DISTINCT_TABLES
from cadenza.sources import sink
from cadenza.sources.store import Store

DIMENSIONS = ("month", "billing_country", "genre_id", "media_type_id")


def sales_totals(store: Store) -> DataFrame:
    """Units, paid sales, invoices and buyers for every subset of the four dimensions.

    ``dimensions`` names the subset, '' for the grand total; the other columns
    are NULL.  Within a subset NULL is a value of its own.  Invoices and buyers
    are distinct counts, so they do not add up over genres or months.
    """
    store = store.distinct()
    invoices = store.invoices.select("invoice_id", "customer_id", "billing_country", month_start("invoice_date").alias("month"))
    lines = (
        store.lines.select("invoice_id", "track_id", F.col("quantity").alias("units"), paid_amount().alias("paid"))
        .join(store.tracks.select("track_id", "genre_id", "media_type_id"), "track_id")
        .join(invoices, "invoice_id").repartition("invoice_id")
    )
    sums = F.sum("units").alias("units"), F.sum("paid").alias("paid")
    # An invoice has one month, country and buyer, so only genre and format are totalled
    # invoice by invoice; month and country follow buyer by buyer.  Both distinct counts
    # become plain ones, and rows are multiplied only where they lie, not before a shuffle.
    products, times = ["by_genre", "by_media", "genre_id", "media_type_id"], ["by_month", "by_country", "month", "billing_country"]
    buyer = ["customer_id", "billing_country", "month"]
    per_product = lines.groupBy("invoice_id", *buyer, "genre_id", "media_type_id").agg(*sums)
    per_invoice = _subtotalled(per_product, products).groupBy("invoice_id", *buyer, *products).agg(*sums)
    per_month = (
        per_invoice.repartition("customer_id", *products).groupBy(*buyer, *products)
        .agg(*sums, F.count("*").alias("invoices"))
    )
    per_buyer = _subtotalled(per_month, times).groupBy("customer_id", *products, *times).agg(
        *sums, F.sum("invoices").alias("invoices")
    )
    flags = dict(zip(DIMENSIONS, ("by_month", "by_country", "by_genre", "by_media")))
    return per_buyer.groupBy(*products, *times).agg(
        F.sum("units").cast("bigint").alias("units"), money(F.sum("paid")).alias("paid"),
        F.sum("invoices").alias("invoices"), F.count("*").alias("buyers"),
    ).select(
        F.concat_ws(",", *[F.when(F.col(flag), d) for d, flag in flags.items()]).alias("dimensions"),
        *DIMENSIONS, "units", "paid", "invoices", "buyers",
    )


def _subtotalled(rows: DataFrame, level: list[str]) -> DataFrame:
    """Every row once for each subset of two dimensions.

    ``level`` names two flags, whether a dimension is in the subset, and the two
    dimensions, which are NULL where they are not.
    """
    dimensions = level[2:]
    subsets = [
        F.struct(*[F.lit(f).alias(flag) for f, flag in zip(kept, level)],
                 *[(F.col(d) if f else F.lit(None).cast(rows.schema[d].dataType)).alias(d) for f, d in zip(kept, dimensions)])
        for kept in product((True, False), repeat=2)
    ]
    others = [c for c in rows.columns if c not in dimensions]
    return rows.select(*others, F.inline(F.array(*subsets)))


def sales_cube(store: Store, out: str) -> DataFrame:
    """Write :func:`sales_totals` to ``<out>/sales_cube``, a folder per subset, for dashboards; a rerun replaces it."""
    totals = sales_totals(store)
    # Spark reads an empty partition name back as NULL, so the folders have a column of their own.
    by_level = totals.withColumn("level", F.when(F.col("dimensions") == "", "all").otherwise(F.col("dimensions")))
    path = sink.publish(by_level.hint("rebalance", "level"), out, "sales_cube", partition_by=("level",))
    return totals.sparkSession.read.schema(by_level.schema).parquet(path).select(*totals.columns)


# Reference SQL, for DuckDB over the raw tables.

SALES_TOTALS_SQL = DISTINCT_TABLES + """
, s AS (
  SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month, i.billing_country, t.genre_id, t.media_type_id,
    l.quantity, l.quantity * l.unit_price AS amount, i.invoice_id, i.customer_id
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id JOIN trk t ON t.track_id = l.track_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(billing_country) = 0 THEN 'billing_country' END,
    CASE WHEN grouping(genre_id) = 0 THEN 'genre_id' END, CASE WHEN grouping(media_type_id) = 0 THEN 'media_type_id' END) AS dimensions,
  month, billing_country, genre_id, media_type_id, CAST(SUM(quantity) AS BIGINT) AS units,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS paid, COUNT(DISTINCT invoice_id) AS invoices, COUNT(DISTINCT customer_id) AS buyers
FROM s GROUP BY CUBE (month, billing_country, genre_id, media_type_id) HAVING COUNT(*) > 0
"""
