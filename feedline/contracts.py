"""Feed contracts: the declared, typed shape of each feed's silver table.

A contract carries everything that differs between feeds -- columns and their types,
the key, and whether rows with a NULL key are dropped -- so one conform routine serves
every feed and a new feed needs a declaration, not code.  Contracts are small driver-side
values; they can be declared here or loaded from a ``feed_columns`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPARK_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Contract:
    """One feed's declaration.

    ``columns`` is the ordered tuple of ``(name, type)`` pairs; ``key`` names the key
    column; ``drop_null_key`` says whether a row whose key is NULL after casting is
    dropped (True) or kept as one NULL-key group (False).
    """

    feed: str
    columns: tuple[tuple[str, str], ...]
    key: str
    drop_null_key: bool = False

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def non_key(self) -> list[str]:
        return [name for name, _ in self.columns if name != self.key]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[t]) for n, t in self.columns])

    @property
    def typed_columns(self) -> list[str]:
        """Columns whose cast can fail (everything but text)."""
        return [n for n, t in self.columns if t != "string"]


ORDERS = Contract(
    feed="orders",
    columns=(
        ("order_id", "int"),
        ("customer_id", "int"),
        ("order_date", "date"),
        ("product", "string"),
        ("quantity", "int"),
        ("unit_price", "double"),
        ("status", "string"),
        ("currency", "string"),
    ),
    key="order_id",
    drop_null_key=True,
)

CUSTOMERS = Contract(
    feed="customers",
    columns=(
        ("customer_id", "int"),
        ("name", "string"),
        ("email", "string"),
        ("country", "string"),
        ("signup_date", "date"),
    ),
    key="customer_id",
)

PAYMENTS = Contract(
    feed="payments",
    columns=(
        ("payment_id", "int"),
        ("order_id", "int"),
        ("amount", "double"),
        ("method", "string"),
        ("paid_at", "timestamp"),
    ),
    key="payment_id",
)

BUILT_IN = {c.feed: c for c in (ORDERS, CUSTOMERS, PAYMENTS)}

# Which record table holds each feed's landed CSV records.
RECORD_TABLES = {
    "orders": "order_rows",
    "customers": "customer_rows",
    "payments": "payment_rows",
}


def record_table(feed: str) -> str:
    """The record table of a feed: the known ones above, otherwise by the same naming
    rule (singular feed name + ``_rows``: ``returns`` -> ``return_rows``), so a new feed
    needs only its declaration rows and its landed tables."""
    if feed in RECORD_TABLES:
        return RECORD_TABLES[feed]
    singular = feed[:-1] if feed.endswith("s") else feed
    return f"{singular}_rows"


def contracts_from_table(feed_columns: DataFrame) -> dict[str, Contract]:
    """Build contracts from a ``feed_columns`` declaration table
    (``feed, col_no, column_name, data_type, is_key, drop_null_key``).

    The table is a declaration of a few rows per feed, so it is collected to the driver.
    """
    rows = (
        feed_columns.select("feed", "col_no", "column_name", "data_type", "is_key", "drop_null_key")
        .dropDuplicates(["feed", "col_no"])
        .collect()
    )
    by_feed: dict[str, list] = {}
    for row in rows:
        by_feed.setdefault(row.feed, []).append(row)
    contracts = {}
    for feed, cols in by_feed.items():
        cols.sort(key=lambda r: r.col_no)
        keys = [r.column_name for r in cols if r.is_key]
        if len(keys) != 1:
            raise ValueError(f"feed {feed!r} must declare exactly one key column, got {keys}")
        for r in cols:
            if r.data_type not in SPARK_TYPES:
                raise ValueError(f"feed {feed!r}: unsupported type {r.data_type!r} for {r.column_name}")
        contracts[feed] = Contract(
            feed=feed,
            columns=tuple((r.column_name, r.data_type) for r in cols),
            key=keys[0],
            drop_null_key=any(r.drop_null_key for r in cols if r.is_key),
        )
    return contracts
