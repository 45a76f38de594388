"""Waits and spells on made-up purchases with known answers."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from cadenza.plans import loyalty
from cadenza.sources.store import Store
from tests.test_merge import INVOICE


def _store(spark, purchases) -> Store:
    rows = [(i, customer, at, None, None, None, country, None, decimal.Decimal(total))
            for i, (customer, at, country, total) in enumerate(purchases)]
    return Store.of({"invoice": spark.createDataFrame(rows, INVOICE)})


def test_a_break_needs_more_than_the_gap_in_whole_days(spark):
    start, day = dt.datetime(2019, 3, 1, 23, 59), dt.timedelta(days=1)
    almost = start + 201 * day - dt.timedelta(seconds=1)
    store = _store(spark, [
        (1, start, None, "1.00"), (1, start, None, "2.00"), (1, almost, None, "4.00"), (1, almost + 201 * day, None, "8.00"),
        (2, start, "Chile", "0.00"),
    ])
    got = {(r.customer_id, r.spell): (r.started, r.ended, r.invoices, float(r.spent), r.break_days) for r in loyalty.buying_spells(store).collect()}
    assert got == {
        (1, 1): (start, almost, 3, 7.0, None), (1, 2): (almost + 201 * day, almost + 201 * day, 1, 8.0, 201),
        (2, 1): (start, start, 1, 0.0, None),
    }


def test_open_waits_count_only_as_long_as_they_have_lasted(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    store = _store(spark, [
        (1, at("2020-12-01"), None, "1"), (1, at("2020-12-01 10:00"), None, "1"), (1, at("2020-12-11"), None, "1"),
        (2, at("2020-12-26"), None, "1"), (3, at("2020-12-01"), None, "1"), (3, at("2020-12-31 23:00"), None, "1"),
        (3, at("2021-01-05"), None, "1"),
    ])
    got = [tuple(r) for r in loyalty.next_purchase_survival(store).orderBy("days").collect()]
    # Waits: 10 and 30 days ended; 20, 5 and 0 days still open.
    assert got == [(2020, 10, 3, 1, pytest.approx(2 / 3)), (2020, 30, 1, 1, 0.0)]
