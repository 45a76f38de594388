"""Dormancy alerts while deliveries arrive late, twice and in any order, with restarts in between."""

from __future__ import annotations

import datetime as dt

from cadenza.streaming import dormancy
from tests.conftest import assert_same_rows, duck, store_dir
from tests.test_merge import INVOICE
from tests.test_matching import _invoice
from tests.test_streaming import _folder


def test_alerts_equal_the_batch_answer_after_restarts_and_late_files(spark):
    invoices = spark.read.parquet(f"{store_dir('sf0.001')}/invoice.parquet")
    source, out = _folder(spark, "src-"), _folder(spark, "out-")
    late = "invoice_id % 3 = 0"
    invoices.where(f"invoice_date < '2019-06-01' and not {late}").coalesce(1).write.parquet(f"{source}/a")
    dormancy.dormancy_alerts(spark, f"{source}/*", out)
    invoices.where(f"invoice_date >= '2019-06-01' and not {late}").coalesce(1).write.parquet(f"{source}/b")
    dormancy.dormancy_alerts(spark, f"{source}/*", out)
    invoices.where(late).coalesce(1).write.parquet(f"{source}/c")
    invoices.where("invoice_id % 5 = 0").coalesce(1).write.parquet(f"{source}/d")
    got = dormancy.dormancy_alerts(spark, f"{source}/*", out, files_per_trigger=1).collect()
    assert_same_rows([tuple(r) for r in got], duck(store_dir("sf0.001")).execute(dormancy.DORMANCY_ALERTS_SQL).fetchall())


def test_alerts_come_on_time_end_and_are_withdrawn(spark):
    source, out = _folder(spark, "src-"), _folder(spark, "out-")
    first, day = dt.datetime(2019, 1, 1, 12), dt.timedelta(days=1)

    def after(name: str, *purchases: tuple[int, dt.datetime]) -> list[tuple]:
        rows = [(i, customer, at, *_invoice(0, 0)[3:]) for i, (customer, at) in enumerate(purchases)]
        spark.createDataFrame(rows, INVOICE).coalesce(1).write.parquet(f"{source}/{name}")
        return sorted(tuple(r) for r in dormancy.dormancy_alerts(spark, f"{source}/*", out).collect())

    due = first + 201 * day
    assert after("a", (1, first), (2, due - dt.timedelta(seconds=1))) == []
    # Another customer's purchase moves the clock to the very moment.
    assert after("b", (2, due)) == [(1, first, due, None)]
    assert after("c", (1, due)) == [(1, first, due, due)]
    # A purchase in between arrives late: the silence was never that long.
    assert after("d", (1, first + 90 * day)) == []
    assert after("e", (2, due + 400 * day)) == [(1, due, due + 201 * day, None), (2, due, due + 201 * day, due + 400 * day)]
    assert after("f", (1, due + 300 * day)) == [(1, due, due + 201 * day, due + 300 * day), (2, due, due + 201 * day, due + 400 * day)]
