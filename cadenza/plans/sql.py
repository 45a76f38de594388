"""Building blocks of the DuckDB reference SQL kept beside each report.

The reference queries run over the raw tables registered as views under their
own names.  They state what a report returns in the plainest SQL, counting
exact repeated rows once; the tests compare each report with its query.
DuckDB differs from Spark in a few places, handled here: ``concat`` skips
NULLs (use ``||``), integer sums are HUGEINT (cast to BIGINT), and decimal
division yields a double (ratios are rounded in integer arithmetic).
"""

from __future__ import annotations

# White space of any kind at either end of a text.
OUTER_SPACE = r"^[\x09-\x0D\x1C-\x20\x{85}\p{Z}]+|[\x09-\x0D\x1C-\x20\x{85}\p{Z}]+$"

# Every store table with exact repeated rows counted once.
DISTINCT_TABLES = """
WITH il AS (SELECT DISTINCT * FROM invoice_line),
inv AS (SELECT DISTINCT * FROM invoice),
cust AS (SELECT DISTINCT * FROM store_customer),
trk AS (SELECT DISTINCT * FROM track),
alb AS (SELECT DISTINCT * FROM album),
art AS (SELECT DISTINCT * FROM artist),
gen AS (SELECT DISTINCT * FROM genre),
mt AS (SELECT DISTINCT * FROM media_type),
emp AS (SELECT DISTINCT * FROM employee),
pl AS (SELECT DISTINCT * FROM playlist),
pt AS (SELECT DISTINCT * FROM playlist_track)
"""


def rounded_ratio(num: str, den: str, places: int, scale_by: int = 1, unit: int = 1) -> str:
    """SQL for ``round(scale_by * num / den, places)``, half away from zero, as DOUBLE.

    ``num`` and ``den`` are multiplied by ``unit`` (100 for cent amounts) so the
    arithmetic runs on integers.
    """
    n = f"CAST(({num}) * {unit} AS HUGEINT)"
    d = f"CAST(({den}) * {unit} AS HUGEINT)"
    p = 10**places
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * {scale_by * p} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {p} END)"
    )


def rounded_mean_money(total: str, count: str, places: int = 2) -> str:
    """SQL for an exact money mean rounded half away from zero, as DECIMAL(38,2)."""
    n = f"CAST(({total}) * 100 AS HUGEINT)"
    d = f"CAST(({count}) AS HUGEINT)"
    scale = 10 ** (places - 2) if places >= 2 else 1
    return (
        f"CAST(CAST(sign({n}) * ((2 * {scale} * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL(38,2))"
    )


def full_name(first: str, last: str, sep: str = " ") -> str:
    return f"({first} || '{sep}' || {last})" if sep else f"({first} || {last})"
