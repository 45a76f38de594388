"""People registered twice and similar collections, on made-up customers and purchases."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest

from cadenza.plans import matching
from cadenza.sources import sink
from cadenza.sources.store import Store
from tests.test_merge import INVOICE, LINE

CUSTOMER = "customer_id long, first_name string, last_name string, email string, phone string"


def _invoice(invoice_id: int, customer_id: int) -> tuple:
    return (invoice_id, customer_id, dt.datetime(2020, 1, 1), None, None, None, "Peru", None, decimal.Decimal(1))


def _accounts(spark, people, invoices=()):
    return Store.of({
        "store_customer": spark.createDataFrame(people, CUSTOMER),
        "invoice": spark.createDataFrame([_invoice(*i) for i in invoices], INVOICE),
    }, "distinct")


def test_spellings_one_error_apart_are_one_person(spark, tmp_path):
    store = _accounts(spark, [
        (1, "José", "Núñez", "a@x.org", None), (2, "JOSE ", "Nun ez", " A@X.ORG", None), (3, "Josef", "Nunes", None, "+1 (23)"),
        (4, "Jose", "Nunez", "b@x.org", "123"), (5, "Jo", "Nunez", "a@x.org", "123"), (6, "Ana", "Nunez", "a@x.org", None),
        (7, "Li", "Wu", None, None), (8, "Li", "Wu", None, None), (9, " ", "Wu", "w@x.org", None), (10, "", "Wu", "w@x.org", None),
        (11, "Nuno", "B", "n@x.org", "n/a"), (12, "Unno", "B", "n@x.org", "n/a"), (13, "A", "B", "k@x.org", None), (14, "C", "B", "k@x.org", None),
        (15, "Jose", "Nunez", "a@x.org", "123"),
    ], [(100, 2), (101, 2), (102, 7), (103, 4)])
    got = {r.customer_id: (r.person_id, r.accounts, r.invoices) for r in matching.duplicate_customer_accounts(store, str(tmp_path)).collect()}
    assert got == {1: (1, 5, 0), 2: (1, 5, 2), 3: (1, 5, 0), 4: (1, 5, 1), 15: (1, 5, 0), 13: (13, 2, 0), 14: (13, 2, 0)}
    merged = sink.read_published(spark, str(tmp_path), "invoices_by_person")
    assert merged.columns == store.invoices.columns
    assert {r.invoice_id: r.customer_id for r in merged.collect()} == {100: 1, 101: 1, 102: 7, 103: 1}


def test_a_contact_shared_by_very_many_lists_no_pairs_of_strangers(spark):
    rnd = random.Random(4)
    name = lambda: "".join(rnd.choice("abcdefghij") for _ in range(9))
    people = [(i, name(), name(), None, "000") for i in range(3000)]
    people += [(5000 + i, people[7][1], people[7][2], None, "000") for i in range(2000)]
    links = matching.account_links(spark.createDataFrame(people, CUSTOMER))
    assert links.count() == 2000


def test_similar_collections(spark):
    rnd = random.Random(8)
    owned = {}
    for k in range(60):
        base = rnd.sample(range(4000), rnd.choice([2, 3, 8, 40, 150]))
        for _ in range(5):
            own = set(base) - set(rnd.sample(base, len(base) // rnd.choice([3, 4, 9]))) | set(rnd.sample(range(4000), len(base) // 4))
            owned[len(owned)] = own
    lines = [(100_000 * c + t, c, t, decimal.Decimal(1), 1) for c, own in owned.items() for t in own]
    lines += [(90_000_000 + c, c, 9999, decimal.Decimal(1), q) for c in owned for q in (1,)] + [(95_000_000 + c, c, 9999, decimal.Decimal(1), -1) for c in owned]
    store = Store.of({"invoice_line": spark.createDataFrame(lines, LINE), "invoice": spark.createDataFrame([_invoice(c, c) for c in owned], INVOICE)})
    want = {}
    for a, x in owned.items():
        for b, y in owned.items():
            if a < b and min(len(x), len(y)) > 1 and 2 * len(x & y) >= len(x | y):
                want[a, b] = (len(x & y), pytest.approx(len(x & y) / len(x | y)))
    got = {(r.customer_id, r.other_customer_id): (r.shared_tracks, r.similarity) for r in matching.similar_customers(store).collect()}
    assert len(want) > 100 and len(got) >= 0.95 * len(want)
    assert all(want[pair] == figures for pair, figures in got.items())
