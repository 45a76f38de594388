"""Rules of reading, rejecting and ranking that reports on the stored extracts cannot show."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cadenza.operators.ranking import global_position
from cadenza.plans import pipeline
from tests.conftest import store_dir


def _shared(spark):
    return tempfile.mkdtemp(prefix="rules-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))


def test_rejected_rows_keep_the_value_that_did_not_fit(spark):
    raw = spark.createDataFrame(
        [(1, "7", 3.0), (2, "seven", 3.0), (3, "7", 1.5)], "playlist_id long, track_id string, note double"
    )
    ok, bad = pipeline.typed_and_rejected(raw.select("playlist_id", "track_id"), "playlist_track")
    assert [tuple(r) for r in ok.orderBy("playlist_id").collect()] == [(1, 7), (3, 7)]
    assert [json.loads(r.row)["track_id"] for r in bad.collect()] == ["seven"]


def test_numbers_that_lose_digits_are_rejected(spark):
    raw = spark.createDataFrame([(1.0, 5.0), (1.7, 6.0)], "playlist_id double, track_id double")
    ok, bad = pipeline.typed_and_rejected(raw, "playlist_track")
    assert [tuple(r) for r in ok.collect()] == [(1, 5)]
    assert [json.loads(r.row)["playlist_id"] for r in bad.collect()] == [1.7]


def test_positions_count_every_row_once(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select(F.xxhash64("id").alias("v"), "id", F.lit("more").alias("extra"))
        placed = global_position(rows, [F.col("v"), F.col("id")], partitions=16)
        n, least, most = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert (n, least, most) == (1_000_000, 1, 1_000_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_a_lost_deduplicated_copy_is_written_again(spark):
    out, source = _shared(spark), store_dir("sf0.001")
    first = pipeline.deduplicated_store(spark, source, out)["playlist_track"].count()
    (attempt,) = (name for name in os.listdir(f"{out}/playlist_track") if name.startswith("attempt"))
    # A copy lost to the storage's retention, made up by moving the folder this test wrote.
    shutil.move(f"{out}/playlist_track/{attempt}", f"{out}/gone")
    assert pipeline.deduplicated_store(spark, source, out)["playlist_track"].count() == first
