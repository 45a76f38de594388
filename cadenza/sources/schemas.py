"""Declared schemas of the store's eleven extracts.

Ids are 64-bit, money is decimal(10,2), timestamps carry no time zone.
``REQUIRED`` lists the columns that are never NULL in a valid extract, and
``ROW_KEYS`` the columns on which repeated rows agree whole (so deduplicating
on them equals deduplicating on every column).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "invoice_line": _schema(
        ("invoice_line_id", LongType()),
        ("invoice_id", LongType()),
        ("track_id", LongType()),
        ("unit_price", MONEY),
        ("quantity", IntegerType()),
    ),
    "invoice": _schema(
        ("invoice_id", LongType()),
        ("customer_id", LongType()),
        ("invoice_date", TimestampNTZType()),
        ("billing_address", StringType()),
        ("billing_city", StringType()),
        ("billing_state", StringType()),
        ("billing_country", StringType()),
        ("billing_postal_code", StringType()),
        ("total", MONEY),
    ),
    "store_customer": _schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("company", StringType()),
        ("address", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("country", StringType()),
        ("postal_code", StringType()),
        ("phone", StringType()),
        ("fax", StringType()),
        ("email", StringType()),
        ("support_rep_id", LongType()),
    ),
    "track": _schema(
        ("track_id", LongType()),
        ("name", StringType()),
        ("album_id", LongType()),
        ("media_type_id", LongType()),
        ("genre_id", LongType()),
        ("composer", StringType()),
        ("milliseconds", IntegerType()),
        ("bytes", LongType()),
        ("unit_price", MONEY),
    ),
    "album": _schema(
        ("album_id", LongType()),
        ("title", StringType()),
        ("artist_id", LongType()),
    ),
    "artist": _schema(
        ("artist_id", LongType()),
        ("name", StringType()),
    ),
    "genre": _schema(
        ("genre_id", LongType()),
        ("name", StringType()),
    ),
    "media_type": _schema(
        ("media_type_id", LongType()),
        ("name", StringType()),
    ),
    "employee": _schema(
        ("employee_id", LongType()),
        ("last_name", StringType()),
        ("first_name", StringType()),
        ("title", StringType()),
        ("reports_to", LongType()),
        ("birth_date", TimestampNTZType()),
        ("hire_date", TimestampNTZType()),
        ("address", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("country", StringType()),
        ("postal_code", StringType()),
        ("phone", StringType()),
        ("fax", StringType()),
        ("email", StringType()),
    ),
    "playlist": _schema(
        ("playlist_id", LongType()),
        ("name", StringType()),
    ),
    "playlist_track": _schema(
        ("playlist_id", LongType()),
        ("track_id", LongType()),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Feeds from outside the store; only the reports that need one read it.
FEED_SCHEMAS: dict[str, StructType] = {
    "album_release": _schema(
        ("release_id", LongType()),
        ("album_id", LongType()),
        ("edition", StringType()),
        ("label", StringType()),
        ("released", StringType()),
    ),
    "customer_registration": _schema(
        ("customer_id", LongType()),
        ("signed_up_at", TimestampNTZType()),
        ("birth_date", TimestampNTZType()),
        ("gender", StringType()),
    ),
}
FEEDS: tuple[str, ...] = tuple(FEED_SCHEMAS)

# Columns a valid extract never leaves NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "invoice_line": ("invoice_id", "invoice_line_id", "quantity", "track_id", "unit_price"),
    "invoice": ("customer_id", "invoice_date", "invoice_id", "total"),
    "store_customer": ("customer_id", "first_name", "last_name"),
    "track": ("media_type_id", "milliseconds", "name", "track_id", "unit_price"),
    "album": ("album_id", "artist_id", "title"),
    "artist": ("artist_id",),
    "genre": ("genre_id", "name"),
    "media_type": ("media_type_id", "name"),
    "employee": ("employee_id", "first_name", "last_name"),
    "playlist": ("playlist_id",),
    "playlist_track": ("playlist_id", "track_id"),
}

# Tables whose first column never repeats: they hold no repeated rows.
UNIQUE_FIRST_COLUMN = frozenset(
    {"invoice", "track", "album", "artist", "genre", "media_type", "employee", "playlist", "customer_registration"}
)

# Tables whose repeated rows are whole copies of one another, with the column
# every copy shares: deduplicating on it equals deduplicating on every column,
# and lets the scan read only the columns a report uses.
ROW_KEYS: dict[str, str] = {
    "invoice_line": "invoice_line_id",
    "store_customer": "customer_id",
    "album_release": "release_id",
}

# The key each table is audited on for repeated values. The playlist bridge is
# audited on its track alone, as the store's own checks do.
AUDIT_KEYS: dict[str, str] = {
    "invoice_line": "invoice_line_id",
    "invoice": "invoice_id",
    "store_customer": "customer_id",
    "track": "track_id",
    "album": "album_id",
    "artist": "artist_id",
    "genre": "genre_id",
    "media_type": "media_type_id",
    "employee": "employee_id",
    "playlist": "playlist_id",
    "playlist_track": "track_id",
}

# Every reference between store tables: (from_table, from_column, to_table, to_column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("playlist_track", "track_id", "track", "track_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
)

# Columns an extract may have beyond the declared ones: albums already extended with their release year.
OPTIONAL_COLUMNS = {"album": {"ReleaseYear": "int"}}
