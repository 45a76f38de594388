"""The store's cleaning steps: placeholder fills and the album schema extension.

Each step is a projection -- no shuffle -- and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholders the store writes into missing customer contact fields.
CUSTOMER_PLACEHOLDERS = {
    "company": "Unknown Company",
    "state": "Unknown State",
    "fax": "Not Provided",
    "postal_code": "000000",
}
# Placeholder for a track without a composer.
UNKNOWN_COMPOSER = "Unknown Composer"
# Manager id given to employees without a manager.
DEFAULT_MANAGER_ID = 2


def _fill(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs in the named columns, keeping column order and types."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()}
    )


def fill_customer_nulls(customer: DataFrame) -> DataFrame:
    """NULL company, state, fax and postal code become fixed placeholders; '' stays ''."""
    return _fill(customer, CUSTOMER_PLACEHOLDERS)


def fill_employee_manager(employee: DataFrame, default: int = DEFAULT_MANAGER_ID) -> DataFrame:
    """NULL ``reports_to`` becomes ``default`` -- also for the top manager."""
    return _fill(employee, {"reports_to": default})


def fill_track_composer(track: DataFrame) -> DataFrame:
    """NULL composer becomes 'Unknown Composer'."""
    return _fill(track, {"composer": UNKNOWN_COMPOSER})


def add_release_year(album: DataFrame) -> DataFrame:
    """Append an integer ``ReleaseYear``; an existing one keeps its values."""
    if "ReleaseYear" in album.columns:
        return album.withColumn("ReleaseYear", F.col("ReleaseYear").cast("int"))
    return album.withColumn("ReleaseYear", F.lit(None).cast("int"))
