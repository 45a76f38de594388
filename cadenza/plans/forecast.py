"""Revenue to expect, for regional budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.expressions import at, month_start, paid_amount, trimmed
from cadenza.sources.store import Store


def revenue_forecast(store: Store, cutoff: str = "2020-07-01", months: int = 6, history: int = 12) -> DataFrame:
    """Paid revenue to expect per country in each of the ``months`` months from ``cutoff``, the first day of one.

    The forecast is the median of the country's last ``history`` months, those
    without sales included.  Over a whole year it leaves out both the season and
    single large orders, which a repetition of last year's month would carry on.
    Countries are told apart without case and outer white space; blank ones are
    left out.  Only sales before the cutoff are read.
    """
    store = store.distinct()
    country = F.upper(trimmed("billing_country"))
    invoices = store.invoices.where((F.col("invoice_date") < at(cutoff)) & (country != "")).select(
        "invoice_id", country.alias("country"), month_start("invoice_date").alias("month")
    )
    sales = (
        store.lines.join(invoices, "invoice_id").groupBy("country", "month")
        .agg(F.sum(paid_amount()).cast("double").alias("paid"))
    )
    start = F.lit(cutoff).cast("date")
    month = F.make_ym_interval(F.lit(0), F.lit(1))
    past = F.sequence(F.add_months(start, -history), F.add_months(start, -1), month)
    coming = F.sequence(start, F.add_months(start, months - 1), month)
    # A few rows per country are left: one for every month of its history.
    usual = (
        sales.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("month", "paid"))).alias("by_month"))
        .select("country", F.explode(past).alias("month"), "by_month")
        .groupBy("country").agg(F.median(F.coalesce(F.try_element_at("by_month", "month"), F.lit(0.0))).alias("predicted_paid"))
    )
    return usual.select("country", F.explode(coming).alias("month"), "predicted_paid")
