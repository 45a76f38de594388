"""The store's reports, one function per report, each taking a :class:`~cadenza.sources.store.Store`.

* :mod:`.preparation` -- inspection, audits and cleaning steps;
* :mod:`.rankings` -- best sellers, shares and ranks;
* :mod:`.customers` -- churn, dormancy, lifetime value and other per-customer measures;
* :mod:`.cohorts` -- recent versus lapsed customers;
* :mod:`.affinity` -- items bought together and the co-purchase graph;
* :mod:`.regions` -- sales and spending by country and location.
"""
