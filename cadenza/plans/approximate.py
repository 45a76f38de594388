"""Approximate reach, quantile and heavy-hitter reports for very large stores.

Distinct counts use HyperLogLog sketches and quantiles the Greenwald-Khanna
sketch behind ``percentile_approx``; both merge map-side, so a hot group costs
one sketch per task, never its rows.  A distinct-count sketch starts as a list
of the values' hashes and takes its full size only as a group grows, so small
groups are counted almost exactly in a few bytes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.expressions import month_start
from cadenza.sources import sink
from cadenza.sources.store import Store

# Log2 of the sketch's registers: a relative standard deviation below 1% (the reports promise 5%).
SKETCH_SIZE = 14
# Rank accuracy of the quantile sketch: error at most n / 10000 positions.
QUANTILE_ACCURACY = 10000


def distinct_estimate(df: DataFrame, keys: list, value: str, name: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group of ``keys``, in one pass.

    ``keys`` are column names or aliased columns; NULL keys form a group.
    Returns the key columns and ``name`` (double).
    """
    sketch = F.hll_sketch_agg(value, SKETCH_SIZE)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_distinct_buyers_per_track(store: Store) -> DataFrame:
    """Estimated distinct customers per sold track (lines without a header drop)."""
    store = store.cleaned()
    bought = store.lines.select("invoice_id", "track_id").join(
        store.invoices.select("invoice_id", "customer_id"), "invoice_id"
    )
    return distinct_estimate(bought, ["track_id"], "customer_id", "approx_buyers")


def approx_heavy_hitter_tracks(store: Store, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all units sold, with their unit counts.

    Units per track come from a map-side combined aggregate, whose output is
    one row per track; the total is a scalar subquery over those rows.  The
    counts are exact, which meets any approximation bound.
    """
    units = store.cleaned().lines.groupBy("track_id").agg(F.sum("quantity").alias("units"))
    total = units.agg(F.sum("units")).scalar()
    return units.where(F.col("units") >= F.lit(share) * total).select(
        "track_id", F.col("units").cast("double").alias("approx_units")
    )


def approx_invoice_total_quantiles(store: Store) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per billing country."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_country = store.cleaned().invoices.groupBy("billing_country").agg(
        q.alias("q"), F.count(F.lit(1)).alias("invoices")
    )
    money = "decimal(10,2)"
    return per_country.select(
        "billing_country",
        F.col("q")[0].cast(money).alias("p50"),
        F.col("q")[1].cast(money).alias("p90"),
        F.col("q")[2].cast(money).alias("p99"),
        "invoices",
    )


def approx_monthly_active_customers(store: Store) -> DataFrame:
    """Estimated distinct buying customers per calendar month and billing country."""
    return distinct_estimate(
        store.cleaned().invoices,
        [month_start("invoice_date").alias("month"), "billing_country"],
        "customer_id",
        "approx_customers",
    )


def genre_buyer_summaries(store: Store) -> DataFrame:
    """A sketch of each genre's buyers per calendar month: ``genre_id``, ``month`` and ``buyers``.

    Sketches of any months and genres can be united, intersected and
    subtracted later, without the sales.
    """
    store = store.distinct()
    bought = (
        store.lines.select("invoice_id", "track_id")
        .join(store.invoices.select("invoice_id", "customer_id", month_start("invoice_date").alias("month")), "invoice_id")
        .join(store.tracks.select("track_id", "genre_id"), "track_id")
        .join(store["genre"].select("genre_id"), "genre_id", "left_semi")
    )
    return bought.groupBy("genre_id", "month").agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))


def reach_overlap(summaries: DataFrame, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Estimated buyers that two genres share and that only one of them reaches, for every two genres.

    Reads only the summaries, of ``months`` or of the whole history.
    """
    chosen = summaries if months is None else summaries.where(F.col("month").isin(*months))
    genres = chosen.groupBy("genre_id").agg(F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers"))
    # One sketch per genre is left, so all of them fit in a row.
    others = genres.agg(F.collect_list(F.struct(F.col("genre_id").alias("other_genre_id"), F.col("buyers").alias("others"))).alias("g"))
    pairs = others.select(F.inline("g").alias("genre_id", "buyers"), "g").select("genre_id", "buyers", F.inline("g"))

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.where("genre_id != other_genre_id").select(
        "genre_id", "other_genre_id",
        size(F.theta_union("buyers", "others", SKETCH_SIZE)).alias("either_buyers"),
        size(F.theta_intersection("buyers", "others")).alias("both_buyers"),
        size(F.theta_difference("buyers", "others")).alias("only_buyers"),
    )


def genre_reach_overlap(store: Store, out: str) -> DataFrame:
    """Write the genres' monthly buyer summaries below ``out`` and compare all genres by them."""
    summaries = genre_buyer_summaries(store)
    return reach_overlap(summaries.sparkSession.read.parquet(sink.publish(summaries, out, "genre_buyers")))
