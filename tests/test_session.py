"""Task sizes that jobs give to a session."""

from __future__ import annotations

from cadenza import jobs
from cadenza.session import SPREAD, TASK_SIZES
from tests.conftest import store_dir


def test_jobs_size_tasks_but_keep_the_sizes_of_a_session(spark):
    read, shuffled = TASK_SIZES
    session = spark.newSession()
    session.conf.unset(read)
    session.conf.set(shuffled, "48m")
    jobs.open_distinct_store(session, store_dir("odd"))
    assert session.conf.get(read) == TASK_SIZES[read]
    assert session.conf.get(shuffled) == "48m"


def test_jobs_spread_sales_over_many_tasks(spark):
    session = spark.newSession()
    jobs.open_store(session, store_dir("sf0.001"))
    assert {key: session.conf.get(key) for key in SPREAD} == SPREAD
