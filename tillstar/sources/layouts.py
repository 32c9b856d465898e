"""The declared layout of each export. Fields are mapped by position; headers are ignored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Layout:
    """An export's raw string columns in file order, and the name of its parsed key column."""

    table: str
    columns: tuple[str, ...]
    id_column: str
    timed: bool = False

    @property
    def key(self) -> str:
        """The name of the raw key column."""
        return self.columns[0]

    @property
    def payload(self) -> tuple[str, ...]:
        """The names of the raw non-key columns."""
        return self.columns[1:]

    @property
    def file_name(self) -> str:
        """The export's file name when delivered as CSV."""
        return f"{self.table}.csv"

    @property
    def raw_name(self) -> str:
        """The export's table name when delivered as Parquet."""
        return f"raw_{self.table}"

    @property
    def raw_schema(self) -> StructType:
        """The raw Parquet schema: line number, string columns and, if ``timed``, arrival time."""
        fields = [StructField("line_no", LongType())]
        fields += [StructField(name, StringType()) for name in self.columns]
        if self.timed:
            fields.append(StructField("received_at", TimestampType()))
        return StructType(fields)

    @property
    def staged_types(self) -> dict[str, str]:
        """The staging column types. Only uploaded rows have a ``file_id`` and ``record_no``."""
        lineage_types = {
            "received_at": "timestamp_ltz",
            "file_id": "bigint",
            "record_no": "bigint",
        }
        return {
            "line_no": "bigint",
            **dict.fromkeys(self.columns, "string"),
            **lineage_types,
        }


# The exports and their columns, in file order.
CUSTOMERS = Layout(
    "customers",
    ("customer_id", "name", "city", "registration_date", "type"),
    "customer_id",
)
ORDERS = Layout(
    "orders",
    ("order_nr", "customer_name", "store", "order_date", "status"),
    "order_id",
    timed=True,
)
ORDER_ITEMS = Layout(
    "order_items",
    ("item", "order_nr", "product", "qty", "price"),
    "item_id",
    timed=True,
)
PRODUCTS = Layout("products", ("product_id", "title", "category", "cost"), "product_id")
STORES = Layout("stores", ("store_id", "title", "city", "region"), "store_id")
CUSTOMER_UPDATES = Layout(
    "customer_updates", CUSTOMERS.columns, "customer_id", timed=True
)
CARD_SCANS = Layout("card_scans", ("order_nr", "customer_id"), "order_id", timed=True)

EXPORTS = {
    layout.table: layout
    for layout in (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, STORES)
}
# Exports whose rows may be resent; deduplication keeps the first row per key.
FEEDS = (ORDERS, ORDER_ITEMS)
MAX_COLUMN_COUNT = max(len(layout.columns) for layout in EXPORTS.values())
