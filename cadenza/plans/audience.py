"""Who buys, who stopped, who serves them: traits, sign-up cohorts and the teams behind the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.expressions import at, full_name, money, month_start
from cadenza.operators.graph import with_descendants
from cadenza.operators.ranking import top_k_per_group
from cadenza.plans.sql import DISTINCT_TABLES
from cadenza.session import shared_dir
from cadenza.sources.store import Store


def stopped_customer_patterns(store: Store, last_bought: str = "2020-06-13 00:00:00", year: int = 2020) -> DataFrame:
    """How much likelier than average buyers of each country, gender, age, genre and activity are to have stopped.

    Stopped buyers have no invoice after ``last_bought``; ages are those
    reached in ``year``.  One row per trait and value, unknown (NULL) included.
    """
    store = store.distinct()
    activity = store.invoices.groupBy("customer_id").agg(
        F.count("*").alias("n"), (F.max("invoice_date") <= at(last_bought)).alias("stopped")
    )
    units = (
        store.lines.join(store.invoices.select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "track_id").agg(F.sum("quantity").alias("units"))
        .join(store.tracks.select("track_id", "genre_id"), "track_id")
        .groupBy("customer_id", "genre_id").agg(F.sum("units").alias("units"))
        .join(store["genre"].select("genre_id", F.col("name").alias("main_genre")), "genre_id")
    )
    genres = top_k_per_group(units, ["customer_id"], [F.desc("units"), F.asc("genre_id")], 1)
    buyers = (
        activity.join(store.customers.select("customer_id", "country"), "customer_id")
        .join(store["customer_registration"].select("customer_id", "gender", "birth_date"), "customer_id", "left")
        .join(genres.select("customer_id", "main_genre"), "customer_id", "left")
    )
    n = F.col("n")
    traits = {
        "country": F.col("country"),
        "gender": F.col("gender"),
        "age": (F.floor((F.lit(year) - F.year("birth_date")) / 10) * 10).cast("string"),
        "main_genre": F.col("main_genre"),
        "invoices": F.when(n >= 20, "20+").when(n >= 10, "10-19").when(n >= 5, "5-9").when(n >= 2, "2-4").otherwise("1"),
    }
    rows = F.array(*[F.struct(F.lit(t).alias("trait"), v.alias("value")) for t, v in traits.items()])
    counts = buyers.select("stopped", F.inline(rows)).groupBy("trait", "value").agg(
        F.count("*").alias("customers"), F.count_if("stopped").alias("stopped")
    )
    # One row per trait and value is left; every trait counts each buyer once.
    of_trait = Window.partitionBy("trait")
    overall = F.sum("stopped").over(of_trait) / F.sum("customers").over(of_trait)
    share = F.col("stopped") / F.col("customers")
    return counts.withColumn("_overall", overall).select(
        "trait", "value", "customers", "stopped", share.alias("stopped_share"),
        F.try_divide(share, "_overall").alias("lift"),
    )


def signup_cohort_conversion(store: Store) -> DataFrame:
    """Per month of sign-up: customers by months until their first purchase, and the share that has bought by then."""
    store = store.distinct()
    first = store.invoices.groupBy("customer_id").agg(F.min("invoice_date").alias("first"))
    signed = store["customer_registration"].where(F.col("signed_up_at").isNotNull()).select(
        "customer_id", "signed_up_at", month_start("signed_up_at").alias("signup_month")
    )
    months = (F.year("first") - F.year("signed_up_at")) * 12 + F.month("first") - F.month("signed_up_at")
    counts = (
        signed.join(first, "customer_id", "left")
        .groupBy("signup_month", months.cast("int").alias("month_offset")).agg(F.count("*").alias("customers"))
    )
    cohort = Window.partitionBy("signup_month")
    so_far = F.sum("customers").over(cohort.orderBy(F.asc_nulls_last("month_offset")))
    sized = counts.withColumn("cohort_size", F.sum("customers").over(cohort)).withColumn("_so_far", so_far)
    return sized.select(
        "signup_month", "month_offset", "cohort_size", "customers",
        F.when(F.col("month_offset").isNotNull(), F.col("_so_far") / F.col("cohort_size")).alias("converted_share"),
    )


def employee_team_revenue(store: Store) -> DataFrame:
    """Header revenue of the customers served by each manager's whole reporting tree.

    Revenue is summed per employee first; the teams, which overlap, then add
    up one row per member.
    """
    store = store.distinct()
    shared_dir(store["employee"].sparkSession)
    employees = store["employee"]
    links = employees.select(F.col("employee_id").alias("id"), F.col("reports_to").alias("parent"))
    managers = links.where("parent != id").select(F.col("parent").alias("id")).distinct()
    per_customer = store.invoices.groupBy("customer_id").agg(F.count("*").alias("invoices"), F.sum("total").alias("revenue"))
    per_employee = (
        per_customer.join(store.customers.select("customer_id", F.col("support_rep_id").alias("member")), "customer_id")
        .groupBy("member")
        .agg(F.count("*").alias("customers"), F.sum("invoices").alias("invoices"), F.sum("revenue").alias("revenue"))
    )
    teams = (
        with_descendants(links).join(managers, "id", "left_semi").join(per_employee, "member", "left")
        .groupBy(F.col("id").alias("employee_id"))
        .agg(F.count("*").alias("team_size"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "invoices", "revenue")])
    )
    return teams.join(employees.select("employee_id", full_name().alias("employee_name")), "employee_id").select(
        "employee_id", "employee_name", "team_size", F.col("customers").cast("bigint").alias("customers"),
        F.col("invoices").cast("bigint").alias("invoices"), money("revenue").alias("revenue"),
    )


# Reference SQL, for DuckDB over the raw tables.

STOPPED_CUSTOMER_PATTERNS_SQL = DISTINCT_TABLES + """
, a AS (SELECT customer_id, COUNT(*) AS n, MAX(invoice_date) <= TIMESTAMP '2020-06-13' AS stopped FROM inv GROUP BY 1),
g AS (
  SELECT i.customer_id, g.name, row_number() OVER (PARTITION BY i.customer_id ORDER BY SUM(l.quantity) DESC, g.genre_id) AS r
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id JOIN trk t ON t.track_id = l.track_id
  JOIN gen g ON g.genre_id = t.genre_id GROUP BY i.customer_id, g.genre_id, g.name),
b AS (
  SELECT a.*, c.country, r.gender, g.name AS main_genre,
    CAST(CAST(floor((2020 - year(r.birth_date)) / 10) * 10 AS INTEGER) AS VARCHAR) AS age
  FROM a JOIN cust c ON c.customer_id = a.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM customer_registration) r ON r.customer_id = a.customer_id
  LEFT JOIN g ON g.customer_id = a.customer_id AND g.r = 1),
v AS (
  SELECT 'country' AS trait, country AS value, stopped FROM b UNION ALL SELECT 'gender', gender, stopped FROM b
  UNION ALL SELECT 'age', age, stopped FROM b UNION ALL SELECT 'main_genre', main_genre, stopped FROM b
  UNION ALL SELECT 'invoices', CASE WHEN n = 1 THEN '1' WHEN n < 5 THEN '2-4' WHEN n < 10 THEN '5-9'
    WHEN n < 20 THEN '10-19' ELSE '20+' END, stopped FROM b)
SELECT trait, value, COUNT(*) AS customers, COUNT(*) FILTER (WHERE stopped) AS stopped,
  COUNT(*) FILTER (WHERE stopped) / COUNT(*) AS stopped_share,
  COUNT(*) FILTER (WHERE stopped) / COUNT(*) / (SELECT NULLIF(avg(CAST(stopped AS INTEGER)), 0) FROM b) AS lift
FROM v GROUP BY 1, 2
"""

SIGNUP_COHORT_CONVERSION_SQL = DISTINCT_TABLES + """
, f AS (SELECT customer_id, MIN(invoice_date) AS first FROM inv GROUP BY 1),
s AS (
  SELECT CAST(date_trunc('month', r.signed_up_at) AS DATE) AS signup_month,
    datediff('month', r.signed_up_at, f.first) AS month_offset
  FROM (SELECT DISTINCT * FROM customer_registration) r LEFT JOIN f ON f.customer_id = r.customer_id
  WHERE r.signed_up_at IS NOT NULL),
c AS (SELECT signup_month, month_offset, COUNT(*) AS customers FROM s GROUP BY 1, 2)
SELECT signup_month, month_offset, (SELECT COUNT(*) FROM s WHERE s.signup_month = c.signup_month) AS cohort_size, customers,
  CASE WHEN month_offset IS NOT NULL THEN
    (SELECT COUNT(*) FROM s WHERE s.signup_month = c.signup_month AND s.month_offset <= c.month_offset)
    / (SELECT COUNT(*) FROM s WHERE s.signup_month = c.signup_month) END AS converted_share
FROM c
"""

EMPLOYEE_TEAM_REVENUE_SQL = DISTINCT_TABLES.replace("WITH ", "WITH RECURSIVE ", 1) + """
, team(employee_id, member) AS (
  SELECT employee_id, employee_id FROM emp
  UNION SELECT t.employee_id, e.employee_id FROM team t JOIN emp e ON e.reports_to = t.member),
s AS (
  SELECT c.support_rep_id, i.customer_id, i.total FROM inv i JOIN cust c ON c.customer_id = i.customer_id)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, COUNT(DISTINCT t.member) AS team_size,
  COUNT(DISTINCT s.customer_id) AS customers, COUNT(s.customer_id) AS invoices,
  CAST(COALESCE(SUM(s.total), 0) AS DECIMAL(38,2)) AS revenue
FROM emp e JOIN team t ON t.employee_id = e.employee_id LEFT JOIN s ON s.support_rep_id = t.member
WHERE e.employee_id IN (SELECT reports_to FROM emp WHERE reports_to <> employee_id) GROUP BY 1, 2
"""
