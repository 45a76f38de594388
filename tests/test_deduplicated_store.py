"""The shared deduplicated store: equal to deduplicating in place, written once
per version of the input files, and rebuilt when a file changes."""

from __future__ import annotations

import shutil
import tempfile

from cadenza.plans import pipeline
from cadenza.sources import sink
from cadenza.sources.store import Store
from tests.conftest import assert_same_rows, store_dir


def _copy_of(spark, scale: str) -> str:
    folder = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    for table in ("invoice_line", "invoice", "store_customer", "track", "album", "artist", "genre",
                  "media_type", "employee", "playlist", "playlist_track"):
        shutil.copyfile(f"{store_dir(scale)}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


def test_same_rows_as_in_place_and_reused(spark):
    source = _copy_of(spark, "odd")
    out = tempfile.mkdtemp(prefix="dedup-", dir=spark.conf.get("spark.checkpoint.dir"))
    in_place = Store.read(spark, source).distinct()
    shared = pipeline.deduplicated_store(spark, source, out)
    for table in ("invoice_line", "store_customer", "playlist_track", "invoice"):
        assert_same_rows([tuple(r) for r in shared[table].collect()], [tuple(r) for r in in_place[table].collect()])
    again = pipeline.deduplicated_store(spark, source, out)
    assert again["invoice_line"].count() == in_place["invoice_line"].count()
    assert sink.commits(spark, out, "invoice_line").count() == 1


def test_changed_files_are_deduplicated_again(spark):
    source = _copy_of(spark, "sf0.001")
    out = tempfile.mkdtemp(prefix="dedup-", dir=spark.conf.get("spark.checkpoint.dir"))
    before = pipeline.deduplicated_store(spark, source, out)["invoice_line"].count()
    # Replace the line file with the larger store's lines.
    shutil.copyfile(f"{store_dir('sf0.01')}/invoice_line.parquet", f"{source}/invoice_line.parquet")
    after = pipeline.deduplicated_store(spark, source, out)["invoice_line"]
    assert sink.commits(spark, out, "invoice_line").count() == 2
    assert after.count() == Store.read(spark, source).distinct()["invoice_line"].count() != before
