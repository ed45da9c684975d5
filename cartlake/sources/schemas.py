"""Explicit schemas for the marketplace's exports.

Declaring them avoids the extra pass for schema inference and preserves leading zeros in zip
prefixes. Timestamps are wall-clock values without a time zone.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMNS = {
    "order_id": _TEXT,
    "customer_id": _TEXT,
    "order_status": _TEXT,
    "order_purchase_timestamp": _TIME,
    "order_approved_at": _TIME,
    "order_delivered_carrier_date": _TIME,
    "order_delivered_customer_date": _TIME,
    "order_estimated_delivery_date": _TIME,
}

# The nine tables that make up the bronze layer. The "lenght" misspelling comes from the exports.
SOURCE_SCHEMAS = {
    "orders": _schema(**_ORDER_COLUMNS),
    "customers": _schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "order_items": _schema(
        order_id=_TEXT,
        order_item_id=_INT,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIME,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "payments": _schema(
        order_id=_TEXT,
        payment_sequential=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "products": _schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_name_lenght=_INT,
        product_description_lenght=_INT,
        product_photos_qty=_INT,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
    ),
    "sellers": _schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "reviews": _schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIME,
        review_answer_timestamp=_TIME,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "translation": _schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
}

# The columns expected to uniquely identify a row. Geolocation has no business key.
BUSINESS_KEYS = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "reviews": ("review_id",),
    "translation": ("product_category_name",),
}
# Tables with free text that are expensive to shuffle, each mapped to a nearly unique column.
WIDE_TABLES = {"reviews": "review_id"}

# Feeds that arrive after the source tables: order updates and unvalidated CSV records.
FEED_SCHEMAS = {
    "order_updates": _schema(
        update_id=_LONG, **_ORDER_COLUMNS, updated_at=_TIME, exported_at=_TIME
    ),
    "csv_records": _schema(
        record_id=_LONG, file_name=_TEXT, table_name=_TEXT, record_text=_TEXT
    ),
}

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS
