"""Who is alike: people registered more than once, and customers with overlapping collections."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.expressions import trimmed
from cadenza.operators.graph import connected_components
from cadenza.plans.sql import DISTINCT_TABLES, OUTER_SPACE
from cadenza.session import shared_dir
from cadenza.sources import sink
from cadenza.sources.store import Store

# Sets meet if they agree in all minima of one table; at similarity 0.5 that fails for 1.6 % of the pairs.
TABLES, MINIMA = 64, 4


def plain_letters(text: Column | str) -> Column:
    """The text in lower case without accents and white space."""

    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).lower())
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M") and not c.isspace())

    @F.arrow_udf("string")
    def plain_texts(texts: pa.Array) -> pa.Array:
        return pa.array([plain(t.as_py()) for t in texts], pa.string())

    return plain_texts(text)


def _spellings(text: str) -> Column:
    """The text itself and all texts with one character less: two texts one typing error apart have one in common."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )
    return F.array_distinct(F.array_append(shorter, F.col(text)))


def account_links(customers: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect customers who share a contact and whose names differ by one character at most.

    Customers with the same contact and the same names are linked in a star.
    Only then do different names of a contact meet, and only where both
    could be one typing error apart, so a contact that very many people share lists no
    pairs of strangers.
    """
    contacts = {"email": F.lower(trimmed("email")), "phone": F.regexp_replace("phone", "[^0-9]", "")}
    ways = F.array(*[F.struct(F.lit(kind).alias("kind"), text.alias("contact")) for kind, text in contacts.items()])
    names = [plain_letters(c).alias(name) for c, name in (("first_name", "first"), ("last_name", "last"))]
    named = customers.select("customer_id", F.inline(ways), *names)
    named = named.where("contact != '' and first != '' and last != ''").checkpoint()
    person = ["kind", "contact", "first", "last"]
    people = named.groupBy(person).agg(F.min("customer_id").alias("id"), F.max("customer_id").alias("_last")).checkpoint()
    same = named.join(people.where("_last > id"), person).select(F.col("id").alias("a"), F.col("customer_id").alias("b"))

    shared = people.groupBy("kind", "contact").agg(F.count("*").alias("names")).where("names > 1")
    tried = (
        people.join(shared, ["kind", "contact"])
        .withColumn("_first", F.explode(_spellings("first"))).withColumn("_last", F.explode(_spellings("last")))
    )
    keys = ["kind", "contact", "_first", "_last"]
    one, other = (tried.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in ("id", "first", "last")]) for side in "ab")
    close = (F.levenshtein("a_first", "b_first") <= 1) & (F.levenshtein("a_last", "b_last") <= 1)
    near = one.join(other, keys).where((F.col("a_id") < F.col("b_id")) & close).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    return same.union(near).where("a != b").distinct()


def duplicate_accounts(store: Store) -> DataFrame:
    """Customers who are registered more than once, with the account that stands for the person.

    Accounts are linked by :func:`account_links`, directly or through others.
    ``accounts`` counts a person's accounts, ``invoices`` those of this one.
    """
    store = store.distinct()
    shared_dir(store.customers.sparkSession)
    links = account_links(store.customers.select("customer_id", "first_name", "last_name", "email", "phone"))
    ends = links.select(F.struct("a", "b").alias("link"), F.explode(F.array("a", "b")).alias("customer_id"))
    people = connected_components(ends, "customer_id", "link")
    bought = store.invoices.groupBy("customer_id").agg(F.count("*").alias("invoices"))
    return people.join(bought, "customer_id", "left").select(
        "customer_id", F.col("component_id").alias("person_id"), F.col("component_size").alias("accounts"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
    )


def duplicate_customer_accounts(store: Store, out: str) -> DataFrame:
    """Write all invoices with each person's purchases under one account below ``out``; returns the accounts merged.

    Other columns stay as they are, and the input is never written to.
    """
    store = store.distinct()
    spark = store.customers.sparkSession
    found = spark.read.parquet(sink.publish(duplicate_accounts(store), out, "duplicate_accounts"))
    people = found.select("customer_id", "person_id")
    merged = store.invoices.join(people, "customer_id", "left").withColumn("customer_id", F.coalesce("person_id", "customer_id"))
    sink.publish(merged.select(store.invoices.columns), out, "invoices_by_person")
    return found


def _table_keys(tracks: Column | str) -> Column:
    """One key per table of a track collection: the least values of its tracks under ``MINIMA`` orders."""
    draw = np.random.default_rng(1)
    factors = draw.integers(1, 1 << 63, TABLES * MINIMA, np.uint64) | np.uint64(1)
    shifts = draw.integers(0, 1 << 63, TABLES * MINIMA, np.uint64)

    @F.arrow_udf("array<binary>")
    def keys(collections: pa.Array) -> pa.Array:
        out = []
        for collection in collections:
            ids = collection.values.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            ids = (ids ^ (ids >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            ids ^= ids >> np.uint64(32)
            least = np.array([(ids * f + s).min() for f, s in zip(factors, shifts)]).reshape(TABLES, MINIMA)
            out.append([i.to_bytes(1, "big") + row.tobytes() for i, row in enumerate(least)])
        return pa.array(out, pa.list_(pa.binary()))

    return keys(tracks)


def similar_customers(store: Store, least: float = 0.5) -> DataFrame:
    """Pairs of customers whose track collections overlap by ``least`` or more of all tracks that either owns.

    Candidates agree in one of ``TABLES`` MinHash tables; each is then compared
    track by track, so all figures are exact and only missed pairs are
    possible.  Customers with fewer than two tracks are left out.
    """
    store = store.distinct()
    shared_dir(store.lines.sparkSession)
    owned = (
        store.lines.select("invoice_id", "track_id", "quantity").join(store.invoices.select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "track_id").agg(F.sum("quantity").alias("units")).where("units > 0")
    )
    # A collection holds a track once, so the catalogue bounds its size.
    collections = owned.groupBy("customer_id").agg(F.collect_list("track_id").alias("tracks")).where(F.size("tracks") > 1).checkpoint()
    keys = collections.select("customer_id", F.size("tracks").alias("n"), F.explode(_table_keys("tracks")).alias("key"))
    one, other = keys.toDF("customer_id", "n", "key"), keys.toDF("other_customer_id", "m", "key")
    alike_in_size = F.least("n", "m") >= least * F.greatest("n", "m")
    pairs = one.join(other, "key").where((F.col("customer_id") < F.col("other_customer_id")) & alike_in_size)
    pairs = pairs.select("customer_id", "other_customer_id").distinct()
    compared = (
        pairs.join(collections, "customer_id")
        .join(collections.toDF("other_customer_id", "others"), "other_customer_id")
        .withColumn("shared_tracks", F.size(F.array_intersect("tracks", "others")).cast("bigint"))
        .withColumn("similarity", F.col("shared_tracks") / (F.size("tracks") + F.size("others") - F.col("shared_tracks")))
    )
    return compared.where(F.col("similarity") >= least).select("customer_id", "other_customer_id", "shared_tracks", "similarity")


# Reference SQL, for DuckDB over the raw tables.

DUPLICATE_ACCOUNTS_SQL = DISTINCT_TABLES.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, n AS (
  SELECT customer_id, regexp_replace(strip_accents(lower(first_name)), '\\s', '', 'g') AS first,
    regexp_replace(strip_accents(lower(last_name)), '\\s', '', 'g') AS last,
    NULLIF(lower(regexp_replace(email, '{OUTER_SPACE}', '', 'g')), '') AS email,
    NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone FROM cust),
l AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM n a JOIN n b ON a.customer_id <> b.customer_id
    AND (a.email = b.email OR a.phone = b.phone) AND least(length(a.first), length(b.first), length(a.last), length(b.last)) > 0
    AND levenshtein(a.first, b.first) <= 1 AND levenshtein(a.last, b.last) <= 1),
r(a, b) AS (SELECT a, a FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b)
SELECT a AS customer_id, MIN(b) AS person_id, COUNT(*) AS accounts,
  (SELECT COUNT(*) FROM inv WHERE inv.customer_id = r.a) AS invoices
FROM r GROUP BY a
"""

SIMILAR_CUSTOMERS_SQL = DISTINCT_TABLES + """
, o AS (
  SELECT i.customer_id, l.track_id FROM il l JOIN inv i ON i.invoice_id = l.invoice_id GROUP BY 1, 2 HAVING SUM(l.quantity) > 0),
n AS (SELECT customer_id, COUNT(*) AS n FROM o GROUP BY 1 HAVING COUNT(*) > 1),
p AS (
  SELECT a.customer_id, b.customer_id AS other_customer_id, COUNT(*) AS shared_tracks
  FROM o a JOIN o b ON a.track_id = b.track_id AND a.customer_id < b.customer_id GROUP BY 1, 2)
SELECT p.*, shared_tracks / (a.n + b.n - shared_tracks) AS similarity
FROM p JOIN n a ON a.customer_id = p.customer_id JOIN n b ON b.customer_id = p.other_customer_id
WHERE 2 * shared_tracks >= a.n + b.n - shared_tracks
"""
