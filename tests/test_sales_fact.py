"""The sales fact table: copies of a line count once, and lines are shuffled no more often than needed."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from cadenza.plans import pipeline
from cadenza.sources.store import Store


def _store(spark) -> Store:
    when, price = dt.datetime(2020, 5, 1), Decimal("0.99")
    lines = [(1, 1, 7, price, 2), (1, 1, 7, price, 2), (2, 1, 8, price, 1), (3, 9, 7, price, 1)]
    return Store.of({
        "invoice_line": spark.createDataFrame(
            lines, "invoice_line_id long, invoice_id long, track_id long, unit_price decimal(10,2), quantity int"),
        "invoice": spark.createDataFrame(
            [(1, when, 5, "Chile")], "invoice_id long, invoice_date timestamp_ntz, customer_id long, billing_country string"),
        "track": spark.createDataFrame(
            [(7, 3, 4, price)], "track_id long, album_id long, genre_id long, unit_price decimal(10,2)"),
    })


def test_lines_are_shuffled_once_per_join(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = pipeline.sales_fact(_store(spark))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.invoice_line_id, r.album_id, r.paid) for r in fact.where("album_id IS NOT NULL").collect())
        assert rows == [(1, 3, Decimal("1.98"))] and fact.count() == 2
        # Both sides of two joins; removing copies adds none.
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
