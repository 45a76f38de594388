"""One spelling for every country in invoices and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.expressions import trimmed
from cadenza.plans.sql import DISTINCT_TABLES, OUTER_SPACE
from cadenza.sources import sink
from cadenza.sources.store import Store


def country_spellings(store: Store) -> DataFrame:
    """Every stored country text with its standard name and its rows in invoices and customers.

    Texts that differ only in case or outer white space name one country; its
    standard name is the form most rows have (ties: the smaller text).  Blank
    texts have none.
    """
    store = store.distinct()

    def count(table: str, column: str, invoices: int) -> DataFrame:
        rows = store[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
        n = F.count("*")
        return rows.agg((n * invoices).alias("invoices"), (n * (1 - invoices)).alias("customers"))

    text = trimmed("spelling")
    spellings = (
        count("invoice", "billing_country", 1).union(count("store_customer", "country", 0))
        .groupBy("spelling")
        .agg(F.sum("invoices").alias("invoices"), F.sum("customers").alias("customers"))
        .select("spelling", "invoices", "customers", text.alias("_text"), F.lower(text).alias("_same"))
    )
    forms = spellings.groupBy("_same", "_text").agg(F.sum(F.col("invoices") + F.col("customers")).alias("n"))
    names = forms.groupBy("_same").agg(F.min(F.struct(-F.col("n"), "_text"))["_text"].alias("country"))
    return spellings.join(names, "_same").select(
        "spelling", F.when(F.col("country") != "", F.col("country")).alias("country"), "invoices", "customers"
    )


def standardise_countries(store: Store, out: str) -> DataFrame:
    """Write invoices and customers with standard country names below ``out``; returns the spellings found.

    All other columns stay as they are, and the input is never written to.
    """
    store = store.distinct()
    spark = store.invoices.sparkSession
    found = spark.read.parquet(sink.publish(country_spellings(store), out, "country_spellings"))
    names = found.select(F.col("spelling").alias("_spelling"), F.col("country").alias("_country"))
    for table, column in (("invoice", "billing_country"), ("store_customer", "country")):
        rows = store[table]
        columns = [F.col("_country").alias(c) if c == column else F.col(c) for c in rows.columns]
        sink.publish(rows.join(names, F.col(column) == F.col("_spelling"), "left").select(*columns), out, table)
    return found


COUNTRY_SPELLINGS_SQL = DISTINCT_TABLES + f"""
, r AS (
  SELECT billing_country AS spelling, 1 AS i, 0 AS c FROM inv WHERE billing_country IS NOT NULL
  UNION ALL SELECT country, 0, 1 FROM cust WHERE country IS NOT NULL),
t AS (SELECT *, regexp_replace(spelling, '{OUTER_SPACE}', '', 'g') AS form FROM r),
f AS (SELECT lower(form) AS same, form, COUNT(*) AS n FROM t GROUP BY 1, 2),
b AS (SELECT same, form FROM f QUALIFY row_number() OVER (PARTITION BY same ORDER BY n DESC, form) = 1)
SELECT t.spelling, NULLIF(b.form, '') AS country, CAST(SUM(i) AS BIGINT) AS invoices, CAST(SUM(c) AS BIGINT) AS customers
FROM t JOIN b ON b.same = lower(t.form) GROUP BY 1, 2
"""
