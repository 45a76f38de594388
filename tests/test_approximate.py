"""Approximate reports against exact answers computed in pandas from the files.

Each sketch report must stay within its stated bound of the exact figure:
5% for distinct counts, a rank window for quantiles, and 0.1% of all units
for heavy hitters.  Run on a mid-size store and on the folder with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.plans import approximate
from cadenza.sources.store import Store
from tests.conftest import store_dir

SCALES = ["sf0.01", "odd"]


def _raw(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{store_dir(scale)}/{name}.parquet").drop_duplicates()


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_buyers_within_five_percent(spark, scale):
    lines = _raw(scale, "invoice_line")[["invoice_id", "track_id"]]
    inv = _raw(scale, "invoice")[["invoice_id", "customer_id"]]
    exact = lines.merge(inv, on="invoice_id").groupby("track_id")["customer_id"].nunique()
    got = approximate.approx_distinct_buyers_per_track(Store.read(spark, store_dir(scale))).toPandas()
    assert got["track_id"].is_unique
    assert set(got["track_id"]) == set(exact.index)
    for track, value in zip(got["track_id"], got["approx_buyers"]):
        assert abs(value - exact[track]) <= 0.05 * exact[track]


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_active_within_five_percent(spark, scale):
    inv = _raw(scale, "invoice")
    inv["month"] = pd.to_datetime(inv["invoice_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    exact = {
        (m, _key(c)): n
        for (m, c), n in inv.groupby(["month", "billing_country"], dropna=False)["customer_id"].nunique().items()
    }
    got = approximate.approx_monthly_active_customers(Store.read(spark, store_dir(scale))).collect()
    keys = [(r["month"], r["billing_country"]) for r in got]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(exact)
    for r in got:
        want = exact[(r["month"], r["billing_country"])]
        assert abs(r["approx_customers"] - want) <= 0.05 * want


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_window(spark, scale):
    inv = _raw(scale, "invoice")
    got = approximate.approx_invoice_total_quantiles(Store.read(spark, store_dir(scale))).collect()
    groups = {_key(c): g["total"].astype(float).sort_values().tolist()
              for c, g in inv.groupby("billing_country", dropna=False)}
    assert {r["billing_country"] for r in got} == set(groups)
    for r in got:
        totals = groups[r["billing_country"]]
        n = len(totals)
        assert r["invoices"] == n
        slack = max(1.0, 0.01 * n)
        values = [float(r[c]) for c in ("p50", "p90", "p99")]
        assert values == sorted(values)
        for q, value in zip((0.5, 0.9, 0.99), values):
            positions = [i + 1 for i, t in enumerate(totals) if t == value]
            assert positions, f"{value} is not a total of {r['billing_country']}"
            assert any(abs(p - q * n) <= slack for p in positions)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_exact_enough(spark, scale):
    lines = _raw(scale, "invoice_line")
    units = lines.groupby("track_id")["quantity"].sum()
    total = units.sum()
    got = approximate.approx_heavy_hitter_tracks(Store.read(spark, store_dir(scale))).toPandas()
    assert got["track_id"].is_unique
    kept = set(got["track_id"])
    assert set(units[units >= 0.01 * total].index) <= kept
    assert not kept & set(units[units < 0.009 * total].index)
    for track, value in zip(got["track_id"], got["approx_units"]):
        assert abs(value - units[track]) <= 0.001 * total


def test_sketch_path_for_large_groups(spark):
    # One group of 20,000 distinct values (each twice), one of 7 with a NULL
    # value, and a NULL key group of 3.
    big = spark.range(40000).select(F.lit(1).alias("g"), (F.col("id") % 20000).alias("v"))
    small = spark.createDataFrame([(2, 1), (2, 2), (2, 3), (2, 4), (2, 5), (2, 6), (2, 7), (2, None),
                                   (None, 1), (None, 2), (None, 3)], "g int, v long")
    got = {r["g"]: r["n"] for r in approximate.distinct_estimate(big.unionByName(small), ["g"], "v", "n").collect()}
    assert got[2] == 7 and got[None] == 3
    assert abs(got[1] - 20000) <= 0.05 * 20000


@pytest.mark.parametrize("scale", SCALES)
def test_genre_reach_within_five_percent_of_both(spark, scale, tmp_path):
    lines = _raw(scale, "invoice_line")[["invoice_id", "track_id"]].merge(_raw(scale, "invoice")[["invoice_id", "customer_id", "invoice_date"]])
    lines = lines.merge(_raw(scale, "track")[["track_id", "genre_id"]].dropna()).merge(_raw(scale, "genre")[["genre_id"]])

    def check(rows, sold):
        buyers = sold.groupby("genre_id")["customer_id"].agg(set)
        got = {(r.genre_id, r.other_genre_id): r for r in rows}
        assert set(got) == {(a, b) for a in buyers.index for b in buyers.index if a != b}
        for (a, b), r in got.items():
            either = len(buyers[a] | buyers[b])
            for value, exact in ((r.either_buyers, either), (r.both_buyers, len(buyers[a] & buyers[b])), (r.only_buyers, len(buyers[a] - buyers[b]))):
                assert value >= 0 and abs(value - exact) <= 0.05 * either
            assert (r.either_buyers, r.both_buyers) == (got[b, a].either_buyers, got[b, a].both_buyers)

    store = Store.read(spark, store_dir(scale))
    check(approximate.genre_reach_overlap(store, str(tmp_path)).collect(), lines)
    # Any choice of months is answered from the stored summaries alone.
    stored = spark.read.parquet(*map(str, tmp_path.glob("genre_buyers/attempt=*")))
    months = [dt.date(2019, 3, 1), dt.date(2020, 11, 1)]
    sold = lines[pd.to_datetime(lines["invoice_date"]).dt.strftime("%Y-%m").isin(["2019-03", "2020-11"])]
    check(approximate.reach_overlap(stored, months).collect(), sold)
