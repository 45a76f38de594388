"""How customers come back: waits between purchases, active periods and the breaks between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.expressions import money
from cadenza.operators.spells import activity_spells
from cadenza.plans.sql import DISTINCT_TABLES
from cadenza.sources.store import Store


def next_purchase_survival(store: Store, as_of: str = "2020-12-31") -> DataFrame:
    """How likely customers are to stay away for so many days after a purchase, per year of first purchase.

    A Kaplan-Meier curve: every purchase day starts a wait that ends at the
    customer's next one; the last is still open at ``as_of`` and counts as at
    risk only that long.  One row per cohort and number of days after which
    some wait ended.
    """
    visits = (
        store.distinct().invoices.select("customer_id", F.to_date("invoice_date").alias("day"))
        .where(F.col("day") <= F.lit(as_of).cast("date")).distinct()
    )
    of_customer = Window.partitionBy("customer_id").orderBy("day")
    following = F.lead("day").over(of_customer)
    waits = visits.select(
        F.year(F.first("day").over(of_customer)).alias("cohort_year"),
        F.date_diff(F.coalesce(following, F.lit(as_of).cast("date")), "day").alias("days"),
        following.isNotNull().alias("ended"),
    )
    lengths = waits.groupBy("cohort_year", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("returned"))
    # What is left has one row per cohort and day of history.
    cohort = Window.partitionBy("cohort_year")
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(cohort.orderBy(F.desc("days")))).where("returned > 0")
    stayed = 1 - F.col("returned") / F.col("at_risk")
    return at_risk.select(
        "cohort_year", "days", "at_risk", "returned", F.product(stayed).over(cohort.orderBy("days")).alias("still_silent")
    )


def buying_spells(store: Store, gap_days: int = 200) -> DataFrame:
    """Each customer's active periods, parted by breaks of more than ``gap_days`` whole days."""
    spells = activity_spells(
        store.distinct().invoices, "customer_id", "invoice_date", gap_days, invoices=F.count("*"), spent=F.sum("total")
    )
    return spells.select(
        "customer_id", "spell", "started", "ended", "invoices", money("spent").alias("spent"), "break_days"
    )


# Reference SQL, for DuckDB over the raw tables.

NEXT_PURCHASE_SURVIVAL_SQL = DISTINCT_TABLES + """
, v AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM inv WHERE CAST(invoice_date AS DATE) <= DATE '2020-12-31'),
w AS (
  SELECT year(MIN(day) OVER (PARTITION BY customer_id)) AS cohort_year, day,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM v),
l AS (SELECT cohort_year, COALESCE(next_day, DATE '2020-12-31') - day AS days, next_day IS NOT NULL AS ended FROM w),
r AS (
  SELECT a.cohort_year, a.days, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE b.ended AND b.days = a.days) AS returned
  FROM (SELECT DISTINCT cohort_year, days FROM l WHERE ended) a JOIN l b ON b.cohort_year = a.cohort_year AND b.days >= a.days
  GROUP BY 1, 2)
SELECT cohort_year, days, at_risk, returned,
  (SELECT product(1 - s.returned / s.at_risk) FROM r s WHERE s.cohort_year = r.cohort_year AND s.days <= r.days) AS still_silent
FROM r
"""

BUYING_SPELLS_SQL = DISTINCT_TABLES + """
, p AS (SELECT *, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS before FROM inv),
s AS (
  SELECT *, 1 + COUNT(*) FILTER (WHERE invoice_date - before >= INTERVAL 201 DAY)
    OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id ROWS UNBOUNDED PRECEDING) AS spell FROM p)
SELECT customer_id, spell, MIN(invoice_date) AS started, MAX(invoice_date) AS ended, COUNT(*) AS invoices,
  CAST(SUM(total) AS DECIMAL(38,2)) AS spent,
  CASE WHEN spell > 1 THEN floor(epoch(MIN(invoice_date) - arg_min(before, (invoice_date, invoice_id))) / 86400) END AS break_days
FROM s GROUP BY 1, 2
"""
