"""The store: the eleven tables as DataFrames, in three states.

* ``raw`` -- as stored, cast to the declared schemas (repeated rows kept);
* ``distinct()`` -- exact repeated rows removed, the input of every report;
* ``cleaned()`` -- distinct rows with the store's fills and album extension.

Tables are read lazily and only when a report touches them, so each report
scans just the files (and, through column pruning, the columns) it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import cleaning
from cadenza.sources.schemas import (
    FEED_SCHEMAS,
    FEEDS,
    OPTIONAL_COLUMNS,
    ROW_KEYS,
    SCHEMAS,
    TABLES,
    UNIQUE_FIRST_COLUMN,
)


def read_table(spark: SparkSession, path: str, name: str, layout: str = "{name}.parquet") -> DataFrame:
    """Read one extract and cast it to its declared schema.

    The cast is a no-op projection when the file already carries the declared
    types, so filters and column pruning still reach the Parquet scan.
    """
    schema = SCHEMAS.get(name) or FEED_SCHEMAS[name]
    df = spark.read.parquet(f"{path.rstrip('/')}/{layout.format(name=name)}")
    optional = {column: kind for column, kind in OPTIONAL_COLUMNS.get(name, {}).items() if column in df.columns}
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        + [F.col(column).cast(kind).alias(column) for column, kind in optional.items()]
    )


def distinct_rows(name: str, df: DataFrame) -> DataFrame:
    """Remove exact repeated rows.

    Tables whose first column never repeats hold no repeated rows and are
    passed through without a shuffle.  Tables whose copies share a key
    (:data:`ROW_KEYS`) are deduplicated on that key alone, so the columns a
    report does not use are pruned before the shuffle instead of being
    compared; the rest are deduplicated on all columns.  Either way a hash
    aggregate's map-side partial step collapses a hot group of copies before
    the shuffle.
    """
    if name in UNIQUE_FIRST_COLUMN:
        return df
    if name in ROW_KEYS:
        return df.dropDuplicates([ROW_KEYS[name]])
    return df.distinct()


class Store:
    """Named DataFrames of the store's tables."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]], state: str = "raw"):
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}
        self.state = state

    @classmethod
    def read(cls, spark: SparkSession, path: str, layout: str = "{name}.parquet",
             tables: Iterable[str] = (*TABLES, *FEEDS)) -> Store:
        """The raw store under ``path``; each table is read on first use."""
        return cls({t: (lambda t=t: read_table(spark, path, t, layout)) for t in tables})

    @classmethod
    def of(cls, frames: Mapping[str, DataFrame], state: str = "raw") -> Store:
        """A store over DataFrames already at hand (missing tables are an error on use)."""
        return cls({t: (lambda df=df: df) for t, df in frames.items()}, state)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise KeyError(f"unknown store table {name!r}; known: {sorted(self._loaders)}")
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._loaders

    @property
    def names(self) -> tuple[str, ...]:
        """The store's own tables at hand, without the feeds."""
        return tuple(t for t in self._loaders if t not in FEEDS)

    def _derive(self, fn: Callable[[str, DataFrame], DataFrame], state: str) -> Store:
        return Store({t: (lambda t=t: fn(t, self[t])) for t in self._loaders}, state)

    def distinct(self) -> Store:
        """Exact repeated rows counted once, in every table."""
        if self.state != "raw":
            return self
        return self._derive(distinct_rows, "distinct")

    def cleaned(self) -> Store:
        """Distinct rows with the fills and the album's ReleaseYear applied."""
        if self.state == "cleaned":
            return self
        steps = {
            "store_customer": cleaning.fill_customer_nulls,
            "employee": cleaning.fill_employee_manager,
            "track": cleaning.fill_track_composer,
            "album": cleaning.add_release_year,
        }
        return self.distinct()._derive(lambda t, df: steps[t](df) if t in steps else df, "cleaned")

    # Short names for the tables most reports join.
    @property
    def lines(self) -> DataFrame:
        return self["invoice_line"]

    @property
    def invoices(self) -> DataFrame:
        return self["invoice"]

    @property
    def customers(self) -> DataFrame:
        return self["store_customer"]

    @property
    def tracks(self) -> DataFrame:
        return self["track"]
