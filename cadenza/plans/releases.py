"""Album release years from the record labels' feed, and sales by an album's age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.expressions import money, paid_amount, ratio_rounded, trimmed
from cadenza.operators.cleaning import add_release_year
from cadenza.plans.sql import DISTINCT_TABLES, OUTER_SPACE, rounded_ratio
from cadenza.sources import sink
from cadenza.sources.store import Store


def release_date(released: str | Column) -> Column:
    """A release date written YYYY, YYYY-MM or YYYY-MM-DD, at its earliest; NULL unless the whole text is a real date."""
    text = trimmed(released)
    # The missing month and day are those of January 1st.
    whole = F.concat(text, F.substr(F.lit("0001-01-01"), F.length(text) + 1))
    date = F.when(F.rlike(text, F.lit(r"^[0-9]{4}(-[0-9]{2}){0,2}$")), whole).try_cast("date")
    return F.when(F.year(date) > 0, date)


def release_year(released: str | Column) -> Column:
    """Year of a release date, as :func:`release_date` reads it."""
    return F.year(release_date(released))


def albums_with_release_year(store: Store) -> DataFrame:
    """The album table with ``ReleaseYear``: the value on file, else the earliest year any edition's feed row gives."""
    store = store.distinct()
    years = store["album_release"].groupBy("album_id").agg(F.min(release_year("released")).alias("_year"))
    return (
        add_release_year(store["album"]).join(years, "album_id", "left")
        .select("album_id", "title", "artist_id", F.coalesce("ReleaseYear", "_year").alias("ReleaseYear"))
    )


def unusable_releases(store: Store) -> DataFrame:
    """Feed rows without a readable date or without a known album."""
    store = store.distinct()
    known = store["album"].select("album_id", F.lit(True).alias("_known"))
    rows = store["album_release"].join(known, "album_id", "left")
    return rows.where(F.col("_known").isNull() | release_year("released").isNull()).select(
        "release_id", "album_id", "edition", "label", "released"
    )


def fill_album_release_year(store: Store, out: str) -> DataFrame:
    """Write the filled album table to ``<out>/album`` and the unusable feed rows to ``<out>/unusable_releases``.

    A rerun replaces both.  Returns the filled album table.
    """
    sink.publish(unusable_releases(store), out, "unusable_releases")
    albums = albums_with_release_year(store)
    return albums.sparkSession.read.parquet(sink.publish(albums, out, "album"))


def sales_by_release_age(store: Store) -> DataFrame:
    """Paid sales by calendar years between an album's release and the sale; NULL where the release is unknown.

    Lines are summed per track and year before the catalogue joins, so a hit
    track meets them as a few rows.
    """
    store = store.distinct()
    per_track = (
        store.lines.join(store.invoices.select("invoice_id", F.year("invoice_date").alias("sold")), "invoice_id")
        .groupBy("track_id", "sold")
        .agg(F.sum("quantity").alias("units"), F.sum(paid_amount()).alias("paid"))
    )
    albums = albums_with_release_year(store).select(F.col("album_id").alias("_album"), "ReleaseYear")
    tracks = store.tracks.select("track_id", "album_id")
    ages = (
        per_track.join(tracks, "track_id", "left").join(albums, F.col("album_id") == F.col("_album"), "left")
        .groupBy((F.col("sold") - F.col("ReleaseYear")).alias("release_age"))
        .agg(F.count_distinct("_album").alias("albums"), F.sum("units").cast("bigint").alias("units"),
             money(F.sum("paid")).alias("paid"))
    )
    # One row per age is left for the window.
    return ages.withColumn("_all", F.sum("paid").over(Window.partitionBy())).select(
        "release_age", "albums", "units", "paid",
        ratio_rounded("paid", "_all", 2, scale_by=100, money_args=True).alias("share"),
    )


def label_sales_statement(store: Store) -> DataFrame:
    """Albums, units and paid sales per record label and calendar month.

    A sale goes to the label of the album's latest edition released by that
    day (of several that day, the one with the largest id), and to NULL if there
    is none.  Feed rows without a readable date do not count.
    """
    store = store.distinct()
    editions = (
        store["album_release"].select(F.col("album_id").alias("_album"), "release_id", "label", release_date("released").alias("since"))
        .where("since is not null")
        .groupBy("_album", "since").agg(F.max_by("label", "release_id").alias("label"))
        .withColumn("until", F.lead("since").over(Window.partitionBy("_album").orderBy("since")))
    )
    # A hit album meets its editions as one row per day, however many lines it has.
    per_day = (
        store.lines.join(store.invoices.select("invoice_id", F.to_date("invoice_date").alias("day")), "invoice_id")
        .groupBy("track_id", "day").agg(F.sum("quantity").alias("units"), F.sum(paid_amount()).alias("paid"))
        .join(store.tracks.select("track_id", "album_id"), "track_id")
        .groupBy("album_id", "day").agg(F.sum("units").alias("units"), F.sum("paid").alias("paid"))
    )
    current = (F.col("album_id") == F.col("_album")) & (F.col("day") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("day") < F.col("until"))
    )
    return (
        per_day.join(editions, current, "left")
        .groupBy("label", F.trunc("day", "month").alias("month"), "album_id")
        .agg(F.sum("units").alias("units"), F.sum("paid").alias("paid"))
        .groupBy("label", "month")
        .agg(F.count("album_id").alias("albums"), F.sum("units").cast("bigint").alias("units"), money(F.sum("paid")).alias("paid"))
    )


# Reference SQL, for DuckDB over the raw tables.

_YEARS = f"""
, rel AS (SELECT *, regexp_replace(released, '{OUTER_SPACE}', '', 'g') AS t FROM (SELECT DISTINCT * FROM album_release)),
good AS (
  SELECT album_id, year(TRY_CAST(t || substr('0001-01-01', length(t) + 1) AS DATE)) AS y
  FROM rel WHERE regexp_full_match(t, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') AND substr(t, 1, 4) <> '0000'),
filled AS (
  SELECT a.album_id, a.title, a.artist_id, CAST(MIN(g.y) AS INTEGER) AS ReleaseYear
  FROM alb a LEFT JOIN good g ON g.album_id = a.album_id GROUP BY 1, 2, 3)
"""

ALBUMS_WITH_RELEASE_YEAR_SQL = DISTINCT_TABLES + _YEARS + "SELECT * FROM filled"

SALES_BY_RELEASE_AGE_SQL = DISTINCT_TABLES + _YEARS + f"""
, s AS (
  SELECT CAST(year(i.invoice_date) - f.ReleaseYear AS INTEGER) AS release_age, COUNT(DISTINCT f.album_id) AS albums,
    CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS paid
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id LEFT JOIN trk t ON t.track_id = l.track_id
  LEFT JOIN filled f ON f.album_id = t.album_id GROUP BY 1),
a AS (SELECT *, SUM(paid) OVER () AS total FROM s)
SELECT release_age, albums, units, paid, {rounded_ratio('paid', 'total', 2, scale_by=100, unit=100)} AS share FROM a
"""

LABEL_SALES_STATEMENT_SQL = DISTINCT_TABLES + f"""
, rel AS (SELECT *, regexp_replace(released, '{OUTER_SPACE}', '', 'g') AS t FROM (SELECT DISTINCT * FROM album_release)),
good AS (
  SELECT album_id, release_id, label, TRY_CAST(t || substr('0001-01-01', length(t) + 1) AS DATE) AS since
  FROM rel WHERE regexp_full_match(t, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') AND substr(t, 1, 4) <> '0000'),
s AS (
  SELECT t.album_id, g.label, i.invoice_date, l.quantity, l.quantity * l.unit_price AS amount,
    row_number() OVER (PARTITION BY l.invoice_line_id ORDER BY g.since DESC NULLS LAST, g.release_id DESC) AS n
  FROM il l JOIN inv i ON i.invoice_id = l.invoice_id JOIN trk t ON t.track_id = l.track_id
  LEFT JOIN good g ON g.album_id = t.album_id AND g.since <= CAST(i.invoice_date AS DATE))
SELECT label, CAST(date_trunc('month', invoice_date) AS DATE) AS month, COUNT(DISTINCT album_id) AS albums,
  CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(38,2)) AS paid
FROM s WHERE n = 1 GROUP BY 1, 2
"""
