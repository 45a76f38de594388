"""Cadenza: sales analytics for a digital music store, written as Spark jobs.

The library reads the store's eleven raw extracts (sales, catalogue,
customers, staff and playlists), audits and cleans them, and computes the
store's reports -- rankings, shares, churn, cohorts, basket affinity,
regional summaries and lifetime value -- as lazy DataFrames built only from
built-in Spark expressions, so Catalyst and Tungsten plan and run them at
cluster scale.

Entry points:

* :class:`cadenza.sources.store.Store` -- the tables, raw, deduplicated or cleaned.
* :mod:`cadenza.plans` -- one function per report, taking a ``Store``.
* :mod:`cadenza.jobs` -- the same reports as ``(spark, store_dir)`` jobs.
* :mod:`cadenza.streaming` -- incremental versions of the sales feeds.
"""

__version__ = "0.1.0"
