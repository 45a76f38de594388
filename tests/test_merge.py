"""Batch upserts by key on rows built here, including NULL keys and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.plans import pipeline
from cadenza.sources import sink

LINE = "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity int"
INVOICE = ("invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, billing_address string, "
           "billing_city string, billing_state string, billing_country string, billing_postal_code string, "
           "total decimal(10,2)")


def _out(spark) -> str:
    return tempfile.mkdtemp(prefix="merge-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_later_row_replaces_and_null_key_is_its_own_value(spark):
    out = _out(spark)
    one = spark.createDataFrame([(1, 10, 5), (2, 20, 6), (None, 30, 7)], "k bigint, v bigint, w bigint")
    two = spark.createDataFrame([(2, 21, 8), (None, 31, 9), (3, 40, 1)], "k bigint, v bigint, w bigint")
    pipeline.merge_batch(one, out, "t", "k", "b1")
    got = sorted(pipeline.merge_batch(two, out, "t", "k", "b2").collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, 10, 5), (2, 21, 8), (3, 40, 1), (None, 31, 9)]


def test_replayed_batch_id_is_skipped(spark):
    out = _out(spark)
    one = spark.createDataFrame([(1, 10)], "k bigint, v bigint")
    changed = spark.createDataFrame([(1, 99)], "k bigint, v bigint")
    pipeline.merge_batch(one, out, "t", "k", "b1")
    after = pipeline.merge_batch(changed, out, "t", "k", "b1")
    assert [tuple(r) for r in after.collect()] == [(1, 10)]
    assert sink.commits(spark, out, "t").count() == 1


def test_incremental_load_keeps_orphan_lines_and_types(spark):
    out = _out(spark)
    inv = spark.createDataFrame([(1, 7, None, None, None, None, "USA", None, "1.98")], INVOICE.replace(
        "total decimal(10,2)", "total string"))
    # Line 12 points at invoice 2, which never arrives; line 11 is repeated exactly.
    lines = spark.createDataFrame([(11, 1, 5, "0.99", 2), (11, 1, 5, "0.99", 2), (12, 2, 6, "1.29", -1)],
                                  "invoice_line_id int, invoice_id int, track_id int, unit_price string, quantity int")
    result = pipeline.incremental_sales_load([("b1", inv, lines), ("b2", inv, lines)], out)
    assert [f.simpleString() for f in result.schema] == [
        "invoice_line_id:bigint", "invoice_id:bigint", "track_id:bigint", "unit_price:decimal(10,2)", "quantity:int"]
    assert sorted((r.invoice_line_id, r.quantity) for r in result.collect()) == [(11, 2), (12, -1)]


def _files(content) -> dict[str, set[str]]:
    """The files of every partition."""
    found: dict[str, set[str]] = {}
    for path in content.inputFiles():
        found.setdefault(path.split("_part=")[1].split("/")[0], set()).add(path)
    return found


def test_a_small_batch_leaves_other_parts_unwritten(spark):
    out = _out(spark)
    part = F.floor(F.col("k") / 100)
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    before = _files(pipeline.merge_batch(rows, out, "t", "k", "b1", part))
    small = spark.createDataFrame([(205, 1), (1001, 1)], "k bigint, v int")
    content = pipeline.merge_batch(small, out, "t", "k", "b2", part)
    after = _files(content)
    assert {p for p in after if after[p] != before.get(p)} == {"2", "10"} and set(before) == {str(i) for i in range(10)}
    assert content.count() == 1001 and {r.k for r in content.where("v = 1").collect()} == {205, 1001}
    assert pipeline.merge_batch(small.limit(0), out, "t", "k", "b3", part).count() == 1001


def test_a_batch_that_stopped_before_its_rows_were_in_place_is_finished(spark, monkeypatch):
    out = _out(spark)
    one = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    two = spark.createDataFrame([(2, 21), (3, 30)], "k bigint, v bigint")
    pipeline.merge_batch(one, out, "t", "k", "b1")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sink, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            pipeline.merge_batch(two, out, "t", "k", "b2")
    for batch_id, batch in (("b1", one), ("b2", two), ("b1", one)):
        content = pipeline.merge_batch(batch, out, "t", "k", batch_id)
    assert sorted(map(tuple, content.collect())) == [(1, 10), (2, 21), (3, 30)]
