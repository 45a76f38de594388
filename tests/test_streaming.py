"""Streaming feeds: files arrive in several deliveries, one delivery is a
re-sent copy, and the query is stopped and restarted from its checkpoint
between deliveries.  The final tables must equal the batch answer over the
distinct rows, and a window closed by the watermark must drop later arrivals.
"""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pandas as pd

from cadenza.streaming import sales
from tests.conftest import assert_same_rows, duck, store_dir
from tests.test_merge import INVOICE, LINE


def _folder(spark, prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir=spark.conf.get("spark.checkpoint.dir"))


def _deliver(spark, rows: pd.DataFrame, schema: str, folder: str, name: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _line_deliveries():
    lines = pd.read_parquet(f"{store_dir('sf0.001')}/invoice_line.parquet")
    lines["unit_price"] = lines["unit_price"].map(lambda v: decimal.Decimal(str(v)))
    thirds = [lines.iloc[i::3] for i in range(3)]
    return lines.drop_duplicates(), thirds


def test_track_units_survive_restart_and_redelivery(spark):
    distinct, (a, b, c) = _line_deliveries()
    source, out = _folder(spark, "src-"), _folder(spark, "out-")
    _deliver(spark, a, LINE, source, "part-a")
    _deliver(spark, b, LINE, source, "part-b")
    sales.track_units(spark, f"{source}/*", out, files_per_trigger=1)
    # A restart picks up the rest, including a second delivery of part a.
    _deliver(spark, c, LINE, source, "part-c")
    _deliver(spark, a, LINE, source, "part-a-again")
    got = sales.track_units(spark, f"{source}/*", out, files_per_trigger=1).collect()
    want = distinct.groupby("track_id").agg(units=("quantity", "sum"), lines=("quantity", "size")).reset_index()
    assert_same_rows([tuple(r) for r in got], list(want.itertuples(index=False, name=None)))


def test_ingest_appends_each_line_once(spark):
    distinct, (a, b, c) = _line_deliveries()
    source, out = _folder(spark, "src-"), _folder(spark, "out-")
    _deliver(spark, a, LINE, source, "part-a")
    sales.ingest_sales_lines(spark, f"{source}/*", out)
    _deliver(spark, b, LINE, source, "part-b")
    _deliver(spark, a, LINE, source, "part-a-again")
    _deliver(spark, c, LINE, source, "part-c")
    got = sales.ingest_sales_lines(spark, f"{source}/*", out).toPandas()
    assert got["invoice_line_id"].is_unique
    assert len(got) == distinct["invoice_line_id"].nunique()


def _invoice(invoice_id: int, at: dt.datetime, country: str, total: str) -> tuple:
    return (invoice_id, 1, at, None, None, None, country, None, decimal.Decimal(total))


def test_late_invoice_after_watermark_is_dropped(spark):
    day = dt.datetime(2020, 3, 1)
    source, out = _folder(spark, "src-"), _folder(spark, "out-")
    cols = ["invoice_id", "customer_id", "invoice_date", "billing_address", "billing_city", "billing_state",
            "billing_country", "billing_postal_code", "total"]
    on_time = [
        _invoice(1, day + dt.timedelta(minutes=10), "Chile", "1.00"),
        _invoice(2, day + dt.timedelta(minutes=50), "Chile", "2.00"),
        _invoice(3, day + dt.timedelta(hours=1, minutes=5), "Chile", "4.00"),
        _invoice(4, day + dt.timedelta(minutes=20), None, "8.00"),
        _invoice(4, day + dt.timedelta(minutes=20), None, "8.00"),
    ]
    _deliver(spark, pd.DataFrame(on_time, columns=cols), INVOICE, source, "a")
    sales.late_invoice_windows(spark, f"{source}/*", out)
    # Three days later: the watermark (latest time less one day) passes the first day.
    _deliver(spark, pd.DataFrame([_invoice(5, day + dt.timedelta(days=3), "Chile", "16.00")], columns=cols),
             INVOICE, source, "b")
    sales.late_invoice_windows(spark, f"{source}/*", out)
    # An invoice for the first hour arrives after its window closed.
    _deliver(spark, pd.DataFrame([_invoice(6, day + dt.timedelta(minutes=30), "Chile", "32.00")], columns=cols),
             INVOICE, source, "c")
    got = sales.late_invoice_windows(spark, f"{source}/*", out).collect()
    hour = dt.timedelta(hours=1)
    want = [
        (day, day + hour, "Chile", 2, decimal.Decimal("3.00")),
        (day + hour, day + 2 * hour, "Chile", 1, decimal.Decimal("4.00")),
        (day, day + hour, None, 1, decimal.Decimal("8.00")),
    ]
    assert_same_rows([tuple(r) for r in got], want)


def test_last_purchase_survives_restart_late_rows_and_redelivery(spark):
    invoices = spark.read.parquet(f"{store_dir('sf0.001')}/invoice.parquet")
    source, out = _folder(spark, "src-"), _folder(spark, "out-")
    latest = invoices.where("invoice_date >= '2019-01-01'").coalesce(1)
    latest.write.parquet(f"{source}/latest-first")
    sales.last_purchase(spark, f"{source}/*", out)
    invoices.where("invoice_date < '2019-01-01'").coalesce(1).write.parquet(f"{source}/older-ones-late")
    latest.write.parquet(f"{source}/latest-again")
    got = sales.last_purchase(spark, f"{source}/*", out, files_per_trigger=1).collect()
    assert_same_rows([tuple(r) for r in got], duck(store_dir("sf0.001")).execute(sales.LAST_PURCHASE_SQL).fetchall())


def test_country_revenue_survives_restart_late_rows_and_redelivery(spark):
    lines, invoices = (spark.read.parquet(f"{store_dir('sf0.001')}/{t}.parquet") for t in ("invoice_line", "invoice"))
    line_source, invoice_source, out = _folder(spark, "lines-"), _folder(spark, "invoices-"), _folder(spark, "out-")

    def run():
        return sales.country_daily_revenue(spark, f"{line_source}/*", f"{invoice_source}/*", out)

    lines.where("invoice_line_id % 2 = 0").coalesce(1).write.parquet(f"{line_source}/a")
    invoices.where("invoice_id % 3 = 0").coalesce(1).write.parquet(f"{invoice_source}/a")
    run()
    lines.coalesce(1).write.parquet(f"{line_source}/all-again")
    invoices.where("invoice_id % 3 != 0").coalesce(1).write.parquet(f"{invoice_source}/b")
    want = duck(store_dir("sf0.001")).execute(sales.COUNTRY_DAILY_REVENUE_SQL).fetchall()
    assert_same_rows([tuple(r) for r in run().collect()], want)
