"""Jobs that write: typed load with quarantine, the cleaned store, the sales fact
table, batch upserts and the whole analysis run.

Every output goes through :mod:`cadenza.sources.sink`, so reruns replace
content, interrupted runs leave nothing visible, and no folder is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.util import inheritable_thread_target

from cadenza.functions.expressions import money, paid_amount
from cadenza.plans import affinity, cohorts, customers, preparation, rankings, regions
from cadenza.sources import sink
from cadenza.sources.schemas import FEEDS, REQUIRED, SCHEMAS, TABLES, UNIQUE_FIRST_COLUMN
from cadenza.sources.store import Store

# Wide enough for every declared number, to tell whether a cast changed the value.
EXACT_NUMBER = "decimal(38,12)"
MASK = (1 << 64) - 1
# How upserted tables are kept: in so many parts by a hash of the key, or so many ids to a part.
KEY_PARTS = 64
IDS_PER_PART = 10_000_000
# Reports of an analysis run that are worked out side by side.
REPORTS_AT_ONCE = 4


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report built from per-table (or per-report) counts -- one row each."""
    return spark.createDataFrame(rows, schema)


def typed_and_rejected(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split an extract read with its own schema into typed rows and rejected rows.

    A row is rejected when a required column is NULL or a value does not fit
    its declared type: the cast yields NULL, or another number than the source
    has.  Rejected rows keep all their source values as JSON, with the table
    name and the reason.
    """
    schema = SCHEMAS[table]
    cast_cols, problems = [], []
    for f in schema:
        source = F.col(f.name) if f.name in raw.columns else F.lit(None)
        typed = source.try_cast(f.dataType)
        cast_cols.append(typed.alias(f.name))
        lost = typed.isNull()
        if isinstance(f.dataType, NumericType):
            lost = lost | (source.try_cast(EXACT_NUMBER) != typed.try_cast(EXACT_NUMBER))
        problems.append(F.when(source.isNotNull() & lost, F.lit(f"{f.name}: does not fit {f.dataType.simpleString()}")))
        if f.name in REQUIRED[table]:
            problems.append(F.when(source.isNull(), F.lit(f"{f.name}: missing")))
    kept = F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("_row")
    checked = raw.select(*cast_cols, kept, F.concat_ws("; ", F.array_compact(F.array(*problems))).alias("_reason"))
    ok = checked.where(F.col("_reason") == "").drop("_reason", "_row")
    bad = checked.where(F.col("_reason") != "").select(
        F.lit(table).alias("table_name"),
        F.col("_row").alias("row"),
        F.col("_reason").alias("reason"),
    )
    return ok, bad


def load_raw_store(spark: SparkSession, store_dir: str, out: str, layout: str = "{name}.parquet") -> DataFrame:
    """Read the eleven extracts, validate them against the declared schemas and write typed tables.

    Valid rows (repeats kept) go to ``<out>/typed/<table>``; rejected rows to
    ``<out>/quarantine`` with their table name.  Returns ``table_name,
    rows_read, rows_rejected, rows_written``.
    """
    report = []
    rejected = []
    for table in TABLES:
        raw = spark.read.parquet(f"{store_dir.rstrip('/')}/{layout.format(name=table)}")
        ok, bad = typed_and_rejected(raw, table)
        path = sink.publish(ok, f"{out}/typed", table)
        written = spark.read.parquet(path).count()
        read = raw.count()
        report.append((table, read, read - written, written))
        rejected.append(bad)
    sink.publish(reduce(DataFrame.unionByName, rejected), out, "quarantine")
    return _counts_frame(spark, report, "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint")


def persist_cleaned_store(store: Store, out: str) -> DataFrame:
    """Write the cleaned store (distinct rows, fills, album ReleaseYear) to ``out`` and read it back.

    Returns ``table_name, row_count`` of what was written.  Never writes over
    the input: ``out`` must differ from where the raw tables live.
    """
    cleaned = store.cleaned()
    report = []
    for table in cleaned.names:
        path = sink.publish(cleaned[table], out, table)
        report.append((table, cleaned[table].sparkSession.read.parquet(path).count()))
    spark = cleaned[cleaned.names[0]].sparkSession
    return _counts_frame(spark, report, "table_name string, row_count bigint")


def read_cleaned_store(spark: SparkSession, out: str) -> Store:
    """The store last written by :func:`persist_cleaned_store`."""
    return Store({t: (lambda t=t: sink.read_published(spark, out, t)) for t in TABLES}, state="cleaned")


def files_fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """A digest of the paths, sizes and modification times of the files under one or more paths.

    Read through the file listing only (file contents are never loaded), so
    it changes whenever a file is added, replaced or removed.
    """
    files = spark.read.format("binaryFile").load(path)
    entry = [F.col("path"), F.col("modificationTime").cast("string"), F.col("length")]
    # Two order-free sums of file hashes: nothing is gathered but a few numbers per task.
    n, one, other = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*entry)), F.bit_xor(F.xxhash64(F.lit("second"), *entry))
    ).first()
    return f"{n}-{(one or 0) & MASK:016x}{(other or 0) & MASK:016x}"


def deduplicated_store(spark: SparkSession, store_dir: str, out: str, layout: str = "{name}.parquet") -> Store:
    """The store with repeated rows removed, deduplicating each table at most once per version of its files.

    Removing copies costs a full shuffle of a table, so the tables that may
    hold copies are deduplicated once, published under ``out`` tagged with a
    fingerprint of their input files, and read from there by every later
    report until the files change.  Tables whose first column never repeats
    are read as they are.  Returns a store in the ``distinct`` state, so
    reports still apply the cleaning fills on top.
    """
    raw = Store.read(spark, store_dir, layout)

    def load(table: str) -> DataFrame:
        if table in UNIQUE_FIRST_COLUMN:
            return raw[table]
        source = f"{store_dir.rstrip('/')}/{layout.format(name=table)}"
        tag = files_fingerprint(spark, source)
        hit = (
            sink.commits(spark, out, table).where(F.col("tag") == tag)
            .orderBy(F.col("committed_at").desc(), F.col("attempt").desc()).limit(1).collect()
        )
        if hit:
            try:
                return spark.read.parquet(f"{out.rstrip('/')}/{table}/{hit[0]['attempt']}")
            except AnalysisException:  # the storage's retention took the copy: write it again
                pass
        # The copy keeps every column, so a plain distinct (a hash aggregate on
        # all columns) is the cheapest way to drop the copies.
        return spark.read.parquet(sink.publish(raw[table].distinct(), out, table, tag=tag, count=False))

    return Store({t: (lambda t=t: load(t)) for t in (*TABLES, *FEEDS)}, state="distinct")


def sales_fact(store: Store) -> DataFrame:
    """One row per distinct line with a header, with invoice and product attributes.

    Lines meet the catalogue first, while their rows are short.  Copies of a
    line name the same invoice, so they are removed where lines meet their
    headers, without a shuffle of their own.
    """
    known = store.distinct()
    products = known.tracks.select("track_id", "album_id", "genre_id", F.col("unit_price").alias("list_price"))
    headers = known.invoices.select("invoice_id", "invoice_date", "customer_id", "billing_country")
    lines = store.lines.join(products, "track_id", "left").repartition("invoice_id")
    return (
        lines.dropDuplicates(["invoice_id", "invoice_line_id"]).join(headers, "invoice_id")
        .select(*[c for c in FACT_COLUMNS if c != "paid"], money(paid_amount()).alias("paid"))
    )


FACT_COLUMNS = (
    "invoice_line_id", "invoice_id", "track_id", "quantity", "unit_price", "invoice_date", "customer_id",
    "billing_country", "album_id", "genre_id", "list_price", "paid",
)


def sales_fact_table(store: Store, out: str) -> DataFrame:
    """Write the denormalised sales fact table to ``<out>/sales_fact``, by sales month, and read it back.

    Partitioning by month lets later reports on a period read only its
    folders; orphan lines are excluded here and kept by :func:`quarantine_orphan_lines`.
    """
    # The amount follows from other columns, so it is worked out again after the shuffle instead of going through it.
    fact = sales_fact(store).drop("paid").withColumn("sale_month", F.date_format("invoice_date", "yyyy-MM"))
    # Rows of a month meet first, so a task writes few files; large months are split again.
    fact = fact.hint("rebalance", "sale_month").withColumn("paid", money(paid_amount()))
    path = sink.publish(fact, out, "sales_fact", partition_by=("sale_month",))
    return fact.sparkSession.read.parquet(path).select(*FACT_COLUMNS)


def quarantine_orphan_lines(store: Store, out: str) -> DataFrame:
    """Write distinct lines without an invoice header to ``<out>/orphan_lines`` and read them back."""
    orphans = preparation.orphan_invoice_lines(store)
    path = sink.publish(orphans, out, "orphan_lines")
    return orphans.sparkSession.read.parquet(path)


def merge_batch(
    batch: DataFrame, out: str, name: str, key: str | list[str], batch_id: str, part: Column | None = None
) -> DataFrame:
    """Upsert ``batch`` into the table ``<out>/<name>`` by ``key``; a later row replaces a stored one.

    The table is partitioned, by default into ``KEY_PARTS`` parts by a hash of
    the key, and only those that the batch's keys fall in are read and
    rewritten.  ``part`` may be any expression over the key columns that is
    never NULL, for example a range of ids where most batches bring new ones.
    Keys compare NULL-safely, so a NULL key is a value of its own.

    The merged rows are published first and then replace the table's
    partitions.  A run that stops in between is mended by merging its batch
    again, as restarted streams and loads do: the last batch's published rows
    are put in place once more, and earlier batch ids are skipped.  So
    replaying batches changes nothing.  Returns the table's content after the
    merge.
    """
    spark = batch.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    part = (F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS)) if part is None else part).cast("string")
    last = sink.latest_commit(spark, out, name)
    current = sink.read_partitions(spark, out, name, batch.schema)
    if last is None or not sink.is_committed(spark, out, name, tag=batch_id):
        incoming = batch.dropDuplicates(keys).withColumn(sink.PART, part).persist()
        touched = [r[0] for r in incoming.select(sink.PART).distinct().collect()]
        replaced = incoming.select([F.col(k).alias(f"_new_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        kept = current.where(F.col(sink.PART).isin(touched)).join(replaced, same, "left_anti")
        merged = sink.publish(incoming.unionByName(kept), out, name, tag=batch_id, count=False)
        incoming.unpersist()
    elif last["tag"] == batch_id:
        merged = f"{out.rstrip('/')}/{name}/{last['attempt']}"
    else:
        return current.drop(sink.PART)
    # Rows of a part meet first, so a task writes few files; large parts are split again.
    sink.replace_partitions(spark.read.schema(current.schema).parquet(merged).hint("rebalance", sink.PART), out, name)
    return sink.read_partitions(spark, out, name, batch.schema).drop(sink.PART)


def id_range(key: str) -> Column:
    """The part of a table that an id belongs to, where ids grow over time."""
    return F.coalesce(F.floor(F.col(key) / IDS_PER_PART), F.lit(-1))


def typed(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the declared columns of ``table``, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def incremental_sales_load(batches: Sequence[tuple[str, DataFrame, DataFrame]], out: str) -> DataFrame:
    """Merge sales batches, in order, into typed ``invoice`` and ``invoice_line`` tables under ``out``.

    Each batch is ``(batch_id, invoices, lines)``.  Invoices upsert by
    ``invoice_id`` and lines by ``invoice_line_id`` (a later row replaces the
    stored one); lines are kept even when their invoice is not loaded, so no
    sale is lost to arrival order.  A batch id already merged into a table is
    skipped, so replaying a batch or restarting the load after a failure
    changes nothing.  Returns the line table after the last batch.
    """
    for batch_id, invoices, lines in batches:
        merge_batch(typed(invoices, "invoice"), out, "invoice", "invoice_id", batch_id, id_range("invoice_id"))
        loaded = merge_batch(
            typed(lines, "invoice_line"), out, "invoice_line", "invoice_line_id", batch_id, id_range("invoice_line_id")
        )
    return loaded


# The store's full analysis, in the order it runs: audits on the raw tables,
# the cleaned store, then every report with its default parameters.
ANALYSIS_REPORTS: dict[str, Callable[[Store], DataFrame]] = {
    "top_tracks_sold_in_country": rankings.top_tracks_sold_in_country,
    "top_tracks_within_country": rankings.top_tracks_within_country,
    "top_customers_per_country": rankings.top_customers_per_country,
    "top_track_per_customer": rankings.top_track_per_customer,
    "genre_sales_share": rankings.genre_sales_share,
    "genre_sales_rank": rankings.genre_sales_rank,
    "top_albums": rankings.top_albums,
    "top_albums_in_country": rankings.top_albums_in_country,
    "artist_sales_share": rankings.artist_sales_share,
    "genre_share_by_country": rankings.genre_share_by_country,
    "top_genres_outside_country": rankings.top_genres_outside_country,
    "churn_rate": customers.churn_rate,
    "multi_genre_customers": customers.multi_genre_customers,
    "inactive_customer_invoices": customers.inactive_customer_invoices,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "dormant_customers": customers.dormant_customers,
    "customer_rfm": customers.customer_rfm,
    "purchase_frequency": customers.purchase_frequency,
    "acquisition_cohort_retention": customers.acquisition_cohort_retention,
    "customer_value_profile": customers.customer_value_profile,
    "cohort_membership": cohorts.cohort_membership,
    "lapsed_cohort_spend": cohorts.lapsed_cohort_spend,
    "recent_cohort_spend": cohorts.recent_cohort_spend,
    "lapsed_cohort_units": cohorts.lapsed_cohort_units,
    "recent_cohort_units": cohorts.recent_cohort_units,
    "lapsed_cohort_top_track": cohorts.lapsed_cohort_top_track,
    "recent_cohort_top_track": cohorts.recent_cohort_top_track,
    "cohort_behavior_summary": cohorts.cohort_behavior_summary,
    "track_pairs": affinity.track_pairs,
    "album_pairs": affinity.album_pairs,
    "album_pairs_canonical": affinity.album_pairs_canonical,
    "genre_pairs": affinity.genre_pairs,
    "artist_pairs": affinity.artist_pairs,
    "frequently_bought_with": affinity.frequently_bought_with,
    "customer_sales_by_country": regions.customer_sales_by_country,
    "churn_by_country": regions.churn_by_country,
    "true_churn_by_country": regions.true_churn_by_country,
    "country_customer_summary": regions.country_customer_summary,
    "revenue_by_location": regions.revenue_by_location,
    "spend_risk_by_location": regions.spend_risk_by_location,
    "spend_risk_by_product": regions.spend_risk_by_product,
}


def store_analysis_run(store: Store, out: str, run_id: str = "default") -> DataFrame:
    """Audit, clean, then run every analysis report, each written to its own folder under ``out/<run_id>``.

    Several reports run at a time, so that the last tasks of one leave no cores
    idle.  A rerun with the same ``run_id`` skips reports already committed and
    completes the rest.  Returns ``report_name, row_count``.
    """
    base = f"{out.rstrip('/')}/{run_id}"
    spark = store[store.names[0]].sparkSession

    def run(name: str, build: Callable[[], DataFrame]) -> None:
        if not sink.is_committed(spark, base, name):
            sink.publish(build(), base, name)

    run("duplicate_keys", lambda: preparation.duplicate_keys(store))
    if not sink.is_committed(spark, f"{base}/cleaned", "_done"):
        persisted = persist_cleaned_store(store, f"{base}/cleaned")
        sink.publish(persisted, f"{base}/cleaned", "_done")
    run("persist_cleaned_store", lambda: sink.read_published(spark, f"{base}/cleaned", "_done"))
    cleaned = read_cleaned_store(spark, f"{base}/cleaned")
    for table in cleaned.names:
        cleaned[table]  # opened here, so that all threads share one DataFrame of each table
    in_thread = inheritable_thread_target(spark)
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        started = [pool.submit(in_thread(run), name, lambda report=report: report(cleaned))
                   for name, report in ANALYSIS_REPORTS.items()]
    for report in started:
        report.result()
    rows = [(name, sink.latest_commit(spark, base, name)["rows"])
            for name in ("duplicate_keys", "persist_cleaned_store", *ANALYSIS_REPORTS)]
    return _counts_frame(spark, rows, "report_name string, row_count bigint")


# Reference SQL of the writing jobs' reports, for DuckDB over the raw tables.

LOAD_RAW_STORE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, "
    f"COUNT(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in REQUIRED[t])}) AS rows_rejected, "
    f"COUNT(*) FILTER (WHERE NOT ({' OR '.join(c + ' IS NULL' for c in REQUIRED[t])})) AS rows_written FROM {t}"
    for t in TABLES
)

PERSIST_CLEANED_STORE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM (SELECT DISTINCT * FROM {t})" for t in TABLES
)

SALES_FACT_TABLE_SQL = """
SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.quantity, l.unit_price, i.invoice_date, i.customer_id,
  i.billing_country, t.album_id, t.genre_id, t.unit_price AS list_price,
  CAST(l.quantity * l.unit_price AS DECIMAL(38,2)) AS paid
FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON i.invoice_id = l.invoice_id
LEFT JOIN track t ON t.track_id = l.track_id
"""
