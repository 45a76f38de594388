"""Jobs that write filled or standardised tables: what they keep, what they set apart, and that reruns change nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from cadenza.plans import countries, releases
from cadenza.session import shared_dir
from cadenza.sources import sink
from cadenza.sources.store import Store
from tests.conftest import store_dir


def test_only_whole_real_dates_give_a_year(spark):
    # Made-up feed texts, several of them no dates on purpose.
    years = {
        "1998": 1998, "1998-04": 1998, " 1998-04-17 ": 1998, "2000-02-29": 2000, "0001": 1, "1998-02-30": None,
        "1998-13": None, "0000": None, "1998-4": None, "1998 reissue": None, "17/04/1998": None, "": None, "١٩٩٨": None,
    }
    rows = spark.createDataFrame([(t,) for t in years], "t string").select("t", releases.release_year("t").alias("y"))
    assert {r.t: r.y for r in rows.collect()} == years


def test_filled_albums_and_unusable_rows_are_written(spark):
    out = tempfile.mkdtemp(prefix="releases-", dir=shared_dir(spark).removeprefix("file:"))
    store = Store.read(spark, store_dir("sf0.001"))
    first = sorted(map(tuple, releases.fill_album_release_year(store, out).collect()))
    bad = sink.read_published(spark, out, "unusable_releases")
    feed = store.distinct()["album_release"]
    usable = feed.join(bad, "release_id", "left_anti").join(store["album"], "album_id")
    assert 0 < bad.count() < feed.count() == bad.count() + usable.count()
    # Years on file stay, so filling the filled table changes nothing.
    filled = Store.of({"album": sink.read_published(spark, out, "album"), "album_release": store["album_release"]})
    assert sorted(map(tuple, releases.fill_album_release_year(filled, out).collect())) == first


def test_standard_countries_are_written_and_stay(spark):
    out = tempfile.mkdtemp(prefix="countries-", dir=shared_dir(spark).removeprefix("file:"))
    store = Store.read(spark, store_dir("sf0.001")).distinct()
    spellings = countries.standardise_countries(store, out)
    assert spellings.agg(F.sum("invoices")).first()[0] == store.invoices.where("billing_country IS NOT NULL").count()
    tables = {t: sink.read_published(spark, out, t) for t in ("invoice", "store_customer")}
    for table, column in (("invoice", "billing_country"), ("store_customer", "country")):
        rest = [c for c in store[table].columns if c != column]
        assert tables[table].columns == store[table].columns
        assert tables[table].select(rest).exceptAll(store[table].select(rest)).isEmpty()
        assert tables[table].count() == store[table].count()
    again = countries.country_spellings(Store.of(tables, "distinct"))
    assert again.where("spelling != country").isEmpty()
