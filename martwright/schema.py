"""Schema definitions for the marketplace tables: columns, types and constraints.

Readers, integrity checks, loads and deletions all use these definitions. Columns are listed in
file order, which matters for two reasons: CSV fields are mapped by position, and deduplication
keeps the row that sorts first in column order for each key.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
DEGREES = DecimalType(18, 15)
TIMESTAMP_NTZ = TimestampNTZType()
INTEGER = IntegerType()
BIGINT = LongType()
TEXT = StringType()

# Maximum string lengths, in characters.
ID_LENGTH = 32
ZIP_LENGTH = 5
STATE_LENGTH = 2
LABEL_LENGTH = 20
NAME_LENGTH = 50

SCORE_RANGE = (1, 5)


class OnDelete(Enum):
    """Referential action to apply when a parent row is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column definition with its data type and constraints."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key. The referencing column has the same name as the parent's primary key."""

    parent: Table
    on_delete: OnDelete

    @property
    def column(self) -> str:
        return self.parent.key[0]


@dataclass(frozen=True)
class Table:
    """A table definition, named ``staging_name`` in staging and ``name`` once loaded.

    Loaded files are sorted by ``searched_by``, the most common filter columns, so that
    Parquet statistics enable data skipping.
    """

    name: str
    staging_name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    searched_by: tuple[str, ...] = ()

    @property
    def quarantine_name(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def struct(self) -> StructType:
        """The Spark schema. Every column is nullable because source data is unvalidated."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


CATEGORIES = Table(
    "product_categories",
    "categories_stg",
    (
        Field("product_category_name", TEXT, NAME_LENGTH),
        Field("product_category_name_english", TEXT, NAME_LENGTH),
    ),
    key=("product_category_name",),
)

CUSTOMERS = Table(
    "customers",
    "customers_stg",
    (
        Field("customer_id", TEXT, ID_LENGTH),
        Field("customer_unique_id", TEXT, ID_LENGTH, required=True),
        Field("customer_zip_code_prefix", TEXT, ZIP_LENGTH),
        Field("customer_city", TEXT, NAME_LENGTH),
        Field("customer_state", TEXT, STATE_LENGTH),
    ),
    key=("customer_id",),
    searched_by=("customer_zip_code_prefix",),
)

SELLERS = Table(
    "sellers",
    "sellers_stg",
    (
        Field("seller_id", TEXT, ID_LENGTH),
        Field("seller_zip_code_prefix", TEXT, ZIP_LENGTH),
        Field("seller_city", TEXT, NAME_LENGTH),
        Field("seller_state", TEXT, STATE_LENGTH),
    ),
    key=("seller_id",),
    searched_by=("seller_zip_code_prefix",),
)

GEOLOCATION = Table(
    "geolocation",
    "geolocation_stg",
    (
        Field("geolocation_zip_code_prefix", TEXT, ZIP_LENGTH, required=True),
        Field("geolocation_lat", DEGREES),
        Field("geolocation_lng", DEGREES),
        Field("geolocation_city", TEXT, NAME_LENGTH),
        Field("geolocation_state", TEXT, STATE_LENGTH),
    ),
    searched_by=("geolocation_zip_code_prefix",),
)

PRODUCTS = Table(
    "products",
    "products_stg",
    (
        Field("product_id", TEXT, ID_LENGTH),
        Field("product_category_name", TEXT, NAME_LENGTH),
        Field("product_name_length", INTEGER),
        Field("product_description_length", INTEGER),
        Field("product_photos_qty", INTEGER),
        Field("product_weight_g", INTEGER),
        Field("product_length_cm", INTEGER),
        Field("product_height_cm", INTEGER),
        Field("product_width_cm", INTEGER),
    ),
    key=("product_id",),
    foreign_keys=(ForeignKey(CATEGORIES, OnDelete.SET_NULL),),
)

ORDERS = Table(
    "orders",
    "orders_stg",
    (
        Field("order_id", TEXT, ID_LENGTH),
        Field("customer_id", TEXT, ID_LENGTH, required=True),
        Field("order_status", TEXT, LABEL_LENGTH),
        Field("order_purchase_timestamp", TIMESTAMP_NTZ),
        Field("order_approved_at", TIMESTAMP_NTZ),
        Field("order_delivered_carrier_date", TIMESTAMP_NTZ),
        Field("order_delivered_customer_date", TIMESTAMP_NTZ),
        Field("order_estimated_delivery_date", TIMESTAMP_NTZ),
    ),
    key=("order_id",),
    foreign_keys=(ForeignKey(CUSTOMERS, OnDelete.RESTRICT),),
    searched_by=("order_purchase_timestamp",),
)

ITEMS = Table(
    "order_items",
    "order_items_stg",
    (
        Field("order_id", TEXT, ID_LENGTH, required=True),
        Field("order_item_id", INTEGER, required=True),
        Field("product_id", TEXT, ID_LENGTH, required=True),
        Field("seller_id", TEXT, ID_LENGTH, required=True),
        Field("shipping_limit_date", TIMESTAMP_NTZ),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    foreign_keys=(
        ForeignKey(ORDERS, OnDelete.CASCADE),
        ForeignKey(PRODUCTS, OnDelete.RESTRICT),
        ForeignKey(SELLERS, OnDelete.RESTRICT),
    ),
    searched_by=("seller_id", "product_id"),
)

PAYMENTS = Table(
    "order_payments",
    "payments_stg",
    (
        Field("order_id", TEXT, ID_LENGTH, required=True),
        Field("payment_sequential", INTEGER, required=True),
        Field("payment_type", TEXT, LABEL_LENGTH),
        Field("payment_installments", INTEGER),
        Field("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    foreign_keys=(ForeignKey(ORDERS, OnDelete.CASCADE),),
)

REVIEWS = Table(
    "order_reviews",
    "reviews_stg",
    (
        Field("review_id", TEXT, ID_LENGTH),
        Field("order_id", TEXT, ID_LENGTH, required=True),
        Field("review_score", INTEGER, bounds=SCORE_RANGE),
        Field("review_comment_title", TEXT),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIMESTAMP_NTZ),
        Field("review_answer_timestamp", TIMESTAMP_NTZ),
    ),
    key=("review_id",),
    foreign_keys=(ForeignKey(ORDERS, OnDelete.RESTRICT),),
    searched_by=("review_score",),
)

# Tables reference only earlier levels, so the tables within a level can be loaded concurrently.
LOAD_LEVELS = (
    (CATEGORIES, CUSTOMERS, SELLERS, GEOLOCATION),
    (PRODUCTS, ORDERS),
    (ITEMS, PAYMENTS, REVIEWS),
)
RAW_TABLES = tuple(table for level in LOAD_LEVELS for table in level)
KEYED_TABLES = tuple(table for table in RAW_TABLES if table.key)

# CDC feed: each row is a full after-image of one order, effective from changed_at.
ORDER_UPDATES = Table(
    "order_updates",
    "order_updates",
    (Field("update_id", BIGINT), Field("changed_at", TIMESTAMP_NTZ), *ORDERS.fields),
    key=("update_id",),
)
# Version columns for the CDC feed. The update that sorts last is the order's current state.
FEED_VERSION = ("changed_at", "update_id")

# Source CSV files, split into records but not yet parsed. Record 1 of a file is its header.
CSV_RECORDS = Table(
    "csv_records",
    "csv_records",
    (
        Field("record_id", BIGINT),
        Field("file_name", TEXT),
        Field("target_table", TEXT),
        Field("record_no", INTEGER),
        Field("record_text", TEXT),
    ),
    key=("record_id",),
)

# Requests to delete the row with primary key key_value from the staging table target_table.
DELETE_REQUESTS = Table(
    "delete_requests",
    "delete_requests",
    (
        Field("request_id", BIGINT),
        Field("target_table", TEXT),
        Field("key_value", TEXT),
    ),
    key=("request_id",),
)

# Mailing tool log: each row assigns a customer to the treatment or control arm of a campaign.
CAMPAIGN_SENDS = Table(
    "campaign_sends",
    "campaign_sends",
    (
        Field("send_id", BIGINT),
        Field("campaign", TEXT),
        Field("customer_unique_id", TEXT),
        Field("arm", TEXT),
        Field("sent_at", TIMESTAMP_NTZ),
    ),
    key=("send_id",),
)

# Orders placed after the export, with their actual order value.
FOLLOWUP_ORDERS = Table(
    "followup_orders",
    "followup_orders",
    (
        Field("order_no", BIGINT),
        Field("customer_id", TEXT),
        Field("order_status", TEXT),
        Field("order_purchase_timestamp", TIMESTAMP_NTZ),
        Field("order_total_value", MONEY),
    ),
    key=("order_no",),
)
