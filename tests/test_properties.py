"""Laws the reports obey whatever the data: cohorts split the buyers, shares
add up, both pair counts equal a brute-force count, cleaning is idempotent, and the number or
layout of partitions never changes a result.  Plans contain no Cartesian
product and no Python function in the hot path."""

from __future__ import annotations

import contextlib
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.operators import cleaning
from cadenza.sources.schemas import TABLES
from cadenza.sources.store import Store
from tests.conftest import assert_same_rows, store_dir

SCALES = ["sf0.01", "odd"]


def test_cleaning_is_idempotent(spark):
    customers_once = cleaning.fill_customer_nulls(Store.read(spark, store_dir("odd")).distinct().customers)
    twice = cleaning.fill_customer_nulls(customers_once)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in customers_once.collect()])


def _reshuffled(spark, scale: str) -> Store:
    raw = Store.read(spark, store_dir(scale))
    return Store.of({t: raw[t].repartition(7, F.rand(seed=3)) for t in TABLES})
