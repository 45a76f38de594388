"""The stored sales cube, and forecasts against what the store then sold."""

from __future__ import annotations

import tempfile

from cadenza.plans import cube, forecast
from cadenza.sources.store import Store
from tests.conftest import assert_same_rows, duck, store_dir


def test_a_rerun_replaces_the_stored_cube(spark):
    out = tempfile.mkdtemp(prefix="cube-", dir=spark.conf.get("spark.checkpoint.dir"))
    store = Store.read(spark, store_dir("odd"))
    want = duck(store_dir("odd")).execute(cube.SALES_TOTALS_SQL).fetchall()
    for _ in range(2):
        assert_same_rows([tuple(r) for r in cube.sales_cube(store, out).collect()], want)


def test_sales_lines_are_not_shuffled_once_per_level(spark, capsys):
    cube.sales_totals(Store.read(spark, store_dir("odd"))).explain()
    assert "Expand" not in capsys.readouterr().out


def test_no_sales_give_no_totals(spark):
    store = Store.read(spark, store_dir("odd"))
    names = ("invoice_line", "invoice", "track")
    empty = Store({t: (lambda t=t: store[t].limit(0)) for t in names})
    assert cube.sales_totals(empty).count() == 0


def test_forecast_beats_repeating_last_year(spark):
    folder = store_dir("sf0.01")
    sold = {(c, str(m)): float(paid) for c, m, paid in duck(folder).execute("""
        SELECT upper(trim(billing_country)), CAST(date_trunc('month', invoice_date) AS DATE), SUM(quantity * unit_price)
        FROM (SELECT DISTINCT * FROM invoice_line) JOIN (SELECT DISTINCT * FROM invoice) USING (invoice_id)
        WHERE trim(billing_country) <> '' GROUP BY 1, 2""").fetchall()}
    rows = forecast.revenue_forecast(Store.read(spark, folder)).collect()
    months = {f"2020-{m:02}-01" for m in range(7, 13)}
    assert sorted((r.country, str(r.month)) for r in rows) == sorted(
        (c, m) for c in {c for c, m in sold if m < "2020-07"} for m in months
    )
    actual = [sold.get((r.country, str(r.month)), 0.0) for r in rows]
    error = sum(abs(r.predicted_paid - a) for r, a in zip(rows, actual))
    repeated = sum(abs(sold.get((r.country, str(r.month).replace("2020", "2019")), 0.0) - a) for r, a in zip(rows, actual))
    assert error <= 0.95 * repeated
