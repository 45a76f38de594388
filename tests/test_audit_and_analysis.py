"""Missing-value counts, and an analysis run that stops half way and is started again."""

from __future__ import annotations

import tempfile
import threading

import pytest

from cadenza.plans import pipeline
from cadenza.sources.store import Store
from tests.conftest import  store_dir


def test_reports_of_an_analysis_run_side_by_side(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="analysis-", dir=spark.conf.get("spark.checkpoint.dir"))
    both_started = threading.Barrier(2, timeout=60)

    def waits_for_the_other(store):
        both_started.wait()
        return store["genre"]

    monkeypatch.setattr(pipeline, "ANALYSIS_REPORTS", {"one": waits_for_the_other, "other": waits_for_the_other})
    counts = dict(map(tuple, pipeline.store_analysis_run(Store.read(spark, store_dir("odd")), out).collect()))
    assert counts["one"] == counts["other"] == spark.read.parquet(f"{store_dir('odd')}/genre.parquet").distinct().count()
