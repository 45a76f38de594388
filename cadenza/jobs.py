"""Every report as a job over a store folder: ``job(spark, store_dir) -> DataFrame``.

Each job reads the eleven extracts under ``store_dir`` (``<table>.parquet``) and
runs one report with the store's default parameters.  The caller's action
(write, count, collect) runs the report's plan.  Building a job already lists
the input files and reads the log of deduplicated copies, writes such a copy
for files not seen before, and runs the rounds of iterative reports.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import (
    affinity,
    approximate,
    audience,
    catalogue,
    cohorts,
    countries,
    cube,
    customers,
    forecast,
    loyalty,
    matching,
    models,
    patterns,
    pipeline,
    preparation,
    rankings,
    regions,
    releases,
)
from cadenza.session import shared_dir, size_tasks
from cadenza.sources.schemas import TABLES
from cadenza.sources.store import Store
from cadenza.streaming import dormancy, sales


def open_store(spark: SparkSession, store_dir: str) -> Store:
    """The raw store under ``store_dir``."""
    size_tasks(spark)
    return Store.read(spark, store_dir)


def open_distinct_store(spark: SparkSession, store_dir: str) -> Store:
    """The store under ``store_dir`` without repeated rows, deduplicated once and shared by all reports."""
    size_tasks(spark)
    return pipeline.deduplicated_store(spark, store_dir, output_dir(spark, store_dir, "deduplicated"))


def output_dir(spark: SparkSession, store_dir: str, job: str) -> str:
    """Where a writing job keeps its output for one store: below the shared checkpoint folder."""
    source = os.path.abspath(store_dir) if "://" not in store_dir else store_dir
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    name = os.path.basename(source.rstrip("/")) or "store"
    return f"{shared_dir(spark)}/cadenza/{name}-{tag}/{job}"


def table_scan(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.table_scan(open_store(spark, store_dir))


def customer_contact_fields(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.customer_contact_fields(open_store(spark, store_dir))


def duplicate_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.duplicate_keys(open_store(spark, store_dir))


def missing_value_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.missing_value_profile(open_store(spark, store_dir))


def fill_customer_nulls(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.fill_customer_nulls(open_distinct_store(spark, store_dir))


def fill_employee_manager(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.fill_employee_manager(open_distinct_store(spark, store_dir))


def fill_track_composer(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.fill_track_composer(open_distinct_store(spark, store_dir))


def add_album_release_year(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.add_album_release_year(open_distinct_store(spark, store_dir))


def reference_check(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.reference_check(open_store(spark, store_dir))


def orphan_invoice_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "orphan_invoice_lines")
    return pipeline.quarantine_orphan_lines(open_store(spark, store_dir), out)


def invoice_total_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.invoice_total_reconciliation(open_distinct_store(spark, store_dir))


def employee_reporting_chain(spark: SparkSession, store_dir: str) -> DataFrame:
    return preparation.employee_reporting_chain(open_distinct_store(spark, store_dir))


def top_tracks_sold_in_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_tracks_sold_in_country(open_distinct_store(spark, store_dir))


def top_tracks_within_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_tracks_within_country(open_distinct_store(spark, store_dir))


def top_customers_per_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_customers_per_country(open_distinct_store(spark, store_dir))


def top_track_per_customer(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_track_per_customer(open_distinct_store(spark, store_dir))


def genre_sales_share(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.genre_sales_share(open_distinct_store(spark, store_dir))


def genre_sales_rank(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.genre_sales_rank(open_distinct_store(spark, store_dir))


def top_albums(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_albums(open_distinct_store(spark, store_dir))


def top_albums_in_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_albums_in_country(open_distinct_store(spark, store_dir))


def top_genres_outside_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.top_genres_outside_country(open_distinct_store(spark, store_dir))


def artist_sales_share(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.artist_sales_share(open_distinct_store(spark, store_dir))


def genre_share_by_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return rankings.genre_share_by_country(open_distinct_store(spark, store_dir))


def churn_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.churn_rate(open_distinct_store(spark, store_dir))


def multi_genre_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.multi_genre_customers(open_distinct_store(spark, store_dir))


def inactive_customer_invoices(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.inactive_customer_invoices(open_distinct_store(spark, store_dir))


def customer_lifetime_value(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(open_distinct_store(spark, store_dir))


def dormant_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.dormant_customers(open_distinct_store(spark, store_dir))


def customer_rfm(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.customer_rfm(open_distinct_store(spark, store_dir))


def purchase_frequency(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.purchase_frequency(open_distinct_store(spark, store_dir))


def acquisition_cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.acquisition_cohort_retention(open_distinct_store(spark, store_dir))


def customer_value_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.customer_value_profile(open_distinct_store(spark, store_dir))


def support_rep_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.support_rep_revenue(open_distinct_store(spark, store_dir))


def cohort_membership(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.cohort_membership(open_distinct_store(spark, store_dir))


def lapsed_cohort_spend(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.lapsed_cohort_spend(open_distinct_store(spark, store_dir))


def recent_cohort_spend(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.recent_cohort_spend(open_distinct_store(spark, store_dir))


def lapsed_cohort_units(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.lapsed_cohort_units(open_distinct_store(spark, store_dir))


def recent_cohort_units(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.recent_cohort_units(open_distinct_store(spark, store_dir))


def lapsed_cohort_top_track(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.lapsed_cohort_top_track(open_distinct_store(spark, store_dir))


def recent_cohort_top_track(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.recent_cohort_top_track(open_distinct_store(spark, store_dir))


def cohort_behavior_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohorts.cohort_behavior_summary(open_distinct_store(spark, store_dir))


def track_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.track_pairs(open_distinct_store(spark, store_dir))


def album_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.album_pairs(open_distinct_store(spark, store_dir))


def album_pairs_canonical(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.album_pairs_canonical(open_distinct_store(spark, store_dir))


def genre_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.genre_pairs(open_distinct_store(spark, store_dir))


def artist_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.artist_pairs(open_distinct_store(spark, store_dir))


def frequently_bought_with(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.frequently_bought_with(open_distinct_store(spark, store_dir))


def track_copurchase_components(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.track_copurchase_components(open_distinct_store(spark, store_dir))


def track_copurchase_rank(spark: SparkSession, store_dir: str) -> DataFrame:
    return affinity.track_copurchase_rank(open_distinct_store(spark, store_dir))


def customer_sales_by_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.customer_sales_by_country(open_distinct_store(spark, store_dir))


def churn_by_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.churn_by_country(open_distinct_store(spark, store_dir))


def true_churn_by_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.true_churn_by_country(open_distinct_store(spark, store_dir))


def country_customer_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.country_customer_summary(open_distinct_store(spark, store_dir))


def revenue_by_location(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.revenue_by_location(open_distinct_store(spark, store_dir))


def spend_risk_by_location(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.spend_risk_by_location(open_distinct_store(spark, store_dir))


def spend_risk_by_product(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.spend_risk_by_product(open_distinct_store(spark, store_dir))


def monthly_revenue_by_country(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.monthly_revenue_by_country(open_distinct_store(spark, store_dir))


def load_raw_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return pipeline.load_raw_store(spark, store_dir, output_dir(spark, store_dir, "load_raw_store"))


def persist_cleaned_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return pipeline.persist_cleaned_store(open_store(spark, store_dir), output_dir(spark, store_dir, "cleaned_store"))


def sales_fact_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return pipeline.sales_fact_table(open_store(spark, store_dir), output_dir(spark, store_dir, "sales_fact_table"))


def store_analysis_run(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "store_analysis_run")
    files = [f"{store_dir.rstrip('/')}/{table}.parquet" for table in TABLES]
    # Changed extracts are another run; the same ones complete a run that stopped.
    run_id = pipeline.files_fingerprint(spark, files)
    return pipeline.store_analysis_run(open_store(spark, store_dir), out, run_id)


def approx_distinct_buyers_per_track(spark: SparkSession, store_dir: str) -> DataFrame:
    return approximate.approx_distinct_buyers_per_track(open_distinct_store(spark, store_dir))


def approx_heavy_hitter_tracks(spark: SparkSession, store_dir: str) -> DataFrame:
    return approximate.approx_heavy_hitter_tracks(open_distinct_store(spark, store_dir))


def approx_invoice_total_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    return approximate.approx_invoice_total_quantiles(open_distinct_store(spark, store_dir))


def approx_monthly_active_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    return approximate.approx_monthly_active_customers(open_distinct_store(spark, store_dir))


def churn_propensity(spark: SparkSession, store_dir: str) -> DataFrame:
    return models.churn_propensity(open_distinct_store(spark, store_dir))


def clv_forecast(spark: SparkSession, store_dir: str) -> DataFrame:
    return models.clv_forecast(open_distinct_store(spark, store_dir))


def track_recommendations(spark: SparkSession, store_dir: str) -> DataFrame:
    return models.track_recommendations(open_distinct_store(spark, store_dir))


def customer_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return models.customer_segments(open_distinct_store(spark, store_dir))


def table_files(store_dir: str, table: str) -> str:
    """A path pattern matching one table's files in a store folder, usable as a stream source."""
    return f"{store_dir.rstrip('/')}/{{{table}}}.parquet"


def stream_sales_ingest(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "stream_sales_ingest")
    return sales.ingest_sales_lines(spark, table_files(store_dir, "invoice_line"), out)


def stream_track_units(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "stream_track_units")
    return sales.track_units(spark, table_files(store_dir, "invoice_line"), out)


def stream_last_purchase_upsert(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "stream_last_purchase_upsert")
    return sales.last_purchase(spark, table_files(store_dir, "invoice"), out)


def stream_country_daily_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "stream_country_daily_revenue")
    return sales.country_daily_revenue(
        spark, table_files(store_dir, "invoice_line"), table_files(store_dir, "invoice"), out
    )


def stream_late_invoice_windows(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "stream_late_invoice_windows")
    return sales.late_invoice_windows(spark, table_files(store_dir, "invoice"), out)


def stream_dormancy_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "stream_dormancy_alerts")
    return dormancy.dormancy_alerts(spark, table_files(store_dir, "invoice"), out)


def playlist_catalogue_coverage(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalogue.playlist_catalogue_coverage(open_distinct_store(spark, store_dir))


def media_type_sales_share(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalogue.media_type_sales_share(open_distinct_store(spark, store_dir))


def genre_monthly_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalogue.genre_monthly_trend(open_distinct_store(spark, store_dir))


def idle_catalogue_tracks(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalogue.idle_catalogue_tracks(open_distinct_store(spark, store_dir))


def album_completion_offers(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalogue.album_completion_offers(open_distinct_store(spark, store_dir))


def stopped_customer_patterns(spark: SparkSession, store_dir: str) -> DataFrame:
    return audience.stopped_customer_patterns(open_distinct_store(spark, store_dir))


def signup_cohort_conversion(spark: SparkSession, store_dir: str) -> DataFrame:
    return audience.signup_cohort_conversion(open_distinct_store(spark, store_dir))


def employee_team_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    return audience.employee_team_revenue(open_distinct_store(spark, store_dir))


def sales_by_release_age(spark: SparkSession, store_dir: str) -> DataFrame:
    return releases.sales_by_release_age(open_distinct_store(spark, store_dir))


def fill_album_release_year(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "album_release_years")
    return releases.fill_album_release_year(open_distinct_store(spark, store_dir), out)


def standardise_countries(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "standard_countries")
    return countries.standardise_countries(open_distinct_store(spark, store_dir), out)


def next_purchase_survival(spark: SparkSession, store_dir: str) -> DataFrame:
    return loyalty.next_purchase_survival(open_distinct_store(spark, store_dir))


def buying_spells(spark: SparkSession, store_dir: str) -> DataFrame:
    return loyalty.buying_spells(open_distinct_store(spark, store_dir))


def revenue_anomalies(spark: SparkSession, store_dir: str) -> DataFrame:
    return regions.revenue_anomalies(open_distinct_store(spark, store_dir))


def cross_sell_rules(spark: SparkSession, store_dir: str) -> DataFrame:
    return patterns.cross_sell_rules(open_distinct_store(spark, store_dir))


def genre_purchase_paths(spark: SparkSession, store_dir: str) -> DataFrame:
    return patterns.genre_purchase_paths(open_distinct_store(spark, store_dir))


def similar_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    return matching.similar_customers(open_distinct_store(spark, store_dir))


def duplicate_customer_accounts(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "merged_accounts")
    return matching.duplicate_customer_accounts(open_distinct_store(spark, store_dir), out)


def genre_reach_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    out = output_dir(spark, store_dir, "genre_buyers")
    return approximate.genre_reach_overlap(open_distinct_store(spark, store_dir), out)


def label_sales_statement(spark: SparkSession, store_dir: str) -> DataFrame:
    return releases.label_sales_statement(open_distinct_store(spark, store_dir))


def sales_cube(spark: SparkSession, store_dir: str) -> DataFrame:
    return cube.sales_cube(open_distinct_store(spark, store_dir), output_dir(spark, store_dir, "sales_cube"))


def revenue_forecast(spark: SparkSession, store_dir: str) -> DataFrame:
    return forecast.revenue_forecast(open_distinct_store(spark, store_dir))
