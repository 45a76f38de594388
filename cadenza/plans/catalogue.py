"""What the catalogue sells: by playlist, by media type and by genre over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.expressions import at, money, month_start, paid_amount, ratio_rounded
from cadenza.plans.sql import DISTINCT_TABLES, rounded_ratio
from cadenza.session import shared_dir
from cadenza.sources.store import Store


def playlist_catalogue_coverage(store: Store) -> DataFrame:
    """Per playlist: tracks listed, tracks ever sold and what its tracks earned.

    Sales are summed per track first, so a hit track's lines meet the
    playlists as one row.
    """
    store = store.distinct()
    sales = store["invoice_line"].groupBy("track_id").agg(F.sum(paid_amount()).alias("track_paid"))
    per_playlist = (
        store["playlist_track"].select("playlist_id", "track_id").join(sales, "track_id", "left")
        .groupBy("playlist_id")
        .agg(F.count("*").alias("listed"), F.count("track_paid").alias("sold"), F.sum("track_paid").alias("earned"))
    )
    return store["playlist"].join(per_playlist, "playlist_id", "left").select(
        "playlist_id", F.col("name").alias("playlist_name"),
        F.coalesce("listed", F.lit(0)).alias("tracks_listed"), F.coalesce("sold", F.lit(0)).alias("tracks_sold"),
        money(F.coalesce("earned", F.lit(0))).alias("paid"),
    )


def media_type_sales_share(store: Store) -> DataFrame:
    """Paid sales, units and share of every media type within each billing country."""
    store = store.distinct()
    per_track = (
        store["invoice_line"].join(store["invoice"].select("invoice_id", "billing_country"), "invoice_id")
        .groupBy("billing_country", "track_id")
        .agg(F.sum(paid_amount()).alias("paid"), F.sum("quantity").alias("units"))
    )
    sales = (
        per_track.join(store["track"].select("track_id", "media_type_id"), "track_id")
        .join(store["media_type"].select("media_type_id", F.col("name").alias("media_type_name")), "media_type_id")
        .groupBy("billing_country", "media_type_id", "media_type_name")
        .agg(F.sum("paid").alias("paid"), F.sum("units").cast("bigint").alias("units"))
    )
    # One row per country and media type is left, so the window is small.
    country = F.sum("paid").over(Window.partitionBy("billing_country"))
    return sales.withColumn("_country", country).select(
        "billing_country", "media_type_id", "media_type_name", money("paid").alias("paid"), "units",
        ratio_rounded("paid", "_country", 2, scale_by=100, money_args=True).alias("share"),
    )


def genre_monthly_trend(store: Store) -> DataFrame:
    """Paid sales per genre and month with the change from the month before; quiet months show as zero."""
    store = store.distinct()
    per_track = (
        store["invoice_line"].join(store["invoice"].select("invoice_id", "invoice_date"), "invoice_id")
        .groupBy("track_id", month_start("invoice_date").alias("month"))
        .agg(F.sum(paid_amount()).alias("paid"), F.sum("quantity").alias("units"))
    )
    shared_dir(store["genre"].sparkSession)
    monthly = (
        per_track.join(store["track"].select("track_id", "genre_id"), "track_id")
        .join(store["genre"].select("genre_id", F.col("name").alias("genre_name")), "genre_id")
        .groupBy("genre_id", "genre_name", "month")
        .agg(F.sum("paid").alias("paid"), F.sum("units").cast("bigint").alias("units"))
        .checkpoint()  # one row per genre and month, read for the period, the genres and the sums
    )
    first, last = monthly.agg(F.min("month")).scalar(), monthly.agg(F.max("month")).scalar()
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    every = monthly.select("genre_id", "genre_name").distinct().select("genre_id", "genre_name", months)
    filled = every.join(monthly.drop("genre_name"), ["genre_id", "month"], "left").select(
        "genre_id", "month", "genre_name", money(F.coalesce("paid", F.lit(0))).alias("paid"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    before = F.lag("paid").over(Window.partitionBy("genre_id").orderBy("month"))
    changed = filled.withColumn("_before", before).withColumn("change", money(F.col("paid") - F.col("_before")))
    percent = ratio_rounded("change", "_before", 2, scale_by=100, money_args=True)
    return changed.select(
        "genre_id", "month", "genre_name", "paid", "units", "change",
        F.when(F.col("_before") > 0, percent).alias("change_percent"),
    )


def idle_catalogue_tracks(store: Store, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Tracks without a sale at or after ``since``, with their last sale, units and number of playlists."""
    store = store.distinct()
    sales = (
        store.lines.join(store.invoices.select("invoice_id", "invoice_date"), "invoice_id")
        .groupBy("track_id")
        .agg(F.max("invoice_date").alias("last_sale"), F.sum("quantity").alias("units"))
    )
    listed = store["playlist_track"].groupBy("track_id").agg(F.count("*").alias("playlists"))
    idle = store.tracks.select("track_id", F.col("name").alias("track_name")).join(sales, "track_id", "left").where(
        F.col("last_sale").isNull() | (F.col("last_sale") < at(since))
    )
    return idle.join(listed, "track_id", "left").select(
        "track_id", "track_name", "last_sale", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("playlists", F.lit(0)).cast("bigint").alias("playlists"),
    )


def album_completion_offers(store: Store) -> DataFrame:
    """Albums of which a customer owns at least half but not all, with the missing tracks and their list price.

    A returned track is not owned.  Each album's track list is one row, so the
    customers' albums find what is missing without another pass over the catalogue.
    """
    store = store.distinct()
    owned = (
        store.lines.join(store.invoices.select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "track_id").agg(F.sum("quantity").alias("units")).where("units > 0")
        .join(store.tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id"), "track_id")
        .groupBy("customer_id", "album_id").agg(F.collect_set("track_id").alias("_owned"))
    )
    albums = (
        store.tracks.where(F.col("album_id").isNotNull()).groupBy("album_id")
        .agg(F.array_sort(F.collect_list(F.struct("track_id", "unit_price"))).alias("_tracks"))
        .join(store["album"].select("album_id", F.col("title").alias("album_title")), "album_id", "left")
    )
    half = F.size("_owned") * 2 >= F.size("_tracks")
    offers = owned.join(albums, "album_id").where(half & (F.size("_owned") < F.size("_tracks")))
    missing = F.filter("_tracks", lambda t: ~F.array_contains("_owned", t["track_id"]))
    return offers.withColumn("_missing", missing).select(
        "customer_id", "album_id", "album_title", F.size("_owned").cast("bigint").alias("tracks_owned"),
        F.transform("_missing", lambda t: t["track_id"]).alias("missing_track_ids"),
        F.aggregate("_missing", money(F.lit(0)), lambda total, t: money(total + t["unit_price"])).alias("completion_price"),
    )


PLAYLIST_CATALOGUE_COVERAGE_SQL = DISTINCT_TABLES + """
SELECT p.playlist_id, p.name AS playlist_name, COUNT(DISTINCT pt.track_id) AS tracks_listed,
  COUNT(DISTINCT il.track_id) AS tracks_sold,
  CAST(COALESCE(SUM(il.quantity * il.unit_price), 0) AS DECIMAL(38,2)) AS paid
FROM pl p LEFT JOIN pt ON pt.playlist_id = p.playlist_id LEFT JOIN il ON il.track_id = pt.track_id
GROUP BY 1, 2
"""

MEDIA_TYPE_SALES_SHARE_SQL = DISTINCT_TABLES + f"""
, s AS (
  SELECT i.billing_country, m.media_type_id, m.name AS media_type_name,
    CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS paid, CAST(SUM(l.quantity) AS BIGINT) AS units
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id JOIN trk t ON t.track_id = l.track_id
  JOIN mt m ON m.media_type_id = t.media_type_id GROUP BY 1, 2, 3),
c AS (SELECT *, SUM(paid) OVER (PARTITION BY billing_country) AS total FROM s)
SELECT billing_country, media_type_id, media_type_name, paid, units,
  {rounded_ratio('paid', 'total', 2, scale_by=100, unit=100)} AS share FROM c
"""

GENRE_MONTHLY_TREND_SQL = DISTINCT_TABLES + f"""
, s AS (
  SELECT g.genre_id, g.name AS genre_name, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
    SUM(l.quantity * l.unit_price) AS paid, SUM(l.quantity) AS units
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id JOIN trk t ON t.track_id = l.track_id
  JOIN gen g ON g.genre_id = t.genre_id GROUP BY 1, 2, 3),
m AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
f AS (
  SELECT g.genre_id, m.month, g.genre_name, CAST(COALESCE(s.paid, 0) AS DECIMAL(38,2)) AS paid,
    CAST(COALESCE(s.units, 0) AS BIGINT) AS units
  FROM (SELECT DISTINCT genre_id, genre_name FROM s) g CROSS JOIN m
  LEFT JOIN s ON s.genre_id = g.genre_id AND s.month = m.month),
b AS (SELECT *, LAG(paid) OVER (PARTITION BY genre_id ORDER BY month) AS before FROM f)
SELECT genre_id, month, genre_name, paid, units, CAST(paid - before AS DECIMAL(38,2)) AS change,
  CASE WHEN before > 0 THEN {rounded_ratio('paid - before', 'before', 2, scale_by=100, unit=100)} END AS change_percent
FROM b
"""

IDLE_CATALOGUE_TRACKS_SQL = DISTINCT_TABLES + """
, s AS (
  SELECT l.track_id, MAX(i.invoice_date) AS last_sale, SUM(l.quantity) AS units
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id GROUP BY 1)
SELECT t.track_id, t.name AS track_name, s.last_sale, CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
  (SELECT COUNT(DISTINCT playlist_id) FROM pt WHERE pt.track_id = t.track_id) AS playlists
FROM trk t LEFT JOIN s ON s.track_id = t.track_id
WHERE NOT EXISTS (
  SELECT 1 FROM il l JOIN inv i ON i.invoice_id = l.invoice_id
  WHERE l.track_id = t.track_id AND i.invoice_date >= TIMESTAMP '2020-01-01')
"""

ALBUM_COMPLETION_OFFERS_SQL = DISTINCT_TABLES + """
, o AS (
  SELECT i.customer_id, l.track_id FROM il l JOIN inv i ON i.invoice_id = l.invoice_id
  GROUP BY 1, 2 HAVING SUM(l.quantity) > 0),
c AS (SELECT DISTINCT o.customer_id, t.album_id FROM o JOIN trk t ON t.track_id = o.track_id WHERE t.album_id IS NOT NULL),
p AS (
  SELECT c.customer_id, c.album_id, COUNT(o.track_id) AS tracks_owned, COUNT(*) AS tracks,
    list(t.track_id ORDER BY t.track_id) FILTER (WHERE o.track_id IS NULL) AS missing_track_ids,
    SUM(t.unit_price) FILTER (WHERE o.track_id IS NULL) AS completion_price
  FROM c JOIN trk t ON t.album_id = c.album_id
  LEFT JOIN o ON o.customer_id = c.customer_id AND o.track_id = t.track_id GROUP BY 1, 2)
SELECT p.customer_id, p.album_id, a.title AS album_title, tracks_owned, missing_track_ids,
  CAST(completion_price AS DECIMAL(38,2)) AS completion_price
FROM p LEFT JOIN alb a ON a.album_id = p.album_id WHERE 2 * tracks_owned >= tracks AND tracks_owned < tracks
"""
