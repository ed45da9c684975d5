"""Random synthetic marketplace data for tests, with ties, nulls, duplicates and hot keys."""

import random
from datetime import datetime, timedelta

from pyspark.sql.types import DoubleType, IntegerType, StructField, TimestampNTZType

from cartlake.sources.schemas import SCHEMAS

ROW_COUNTS = {
    "orders": 300,
    "customers": 200,
    "order_items": 1200,
    "payments": 400,
    "products": 150,
    "sellers": 25,
    "reviews": 400,
    "geolocation": 900,
    "translation": 14,
    "order_updates": 200,
}

# Distinct values per identifier. Foreign keys exceed the parent row count, so some are orphaned.
ID_CARDINALITIES = {
    "order_id": 330,
    "customer_id": 220,
    "customer_unique_id": 90,
    "product_id": 400,
    "seller_id": 28,
    "review_id": 300,
    "product_category_name": 16,
    "product_category_name_english": 40,
    "zip_code_prefix": 60,
}
TEXT_VALUES = {
    "status": ["delivered"] * 8 + ["canceled", "shipped", "Delivered", "canceled "],
    "type": ["credit_card", "credit_card", "boleto", "voucher", "not_defined"],
    "city": ["São Vale", "sao  vale", " SAO VALE", "serra", "Serra", " "],
    "state": ["AA", "AA", "BB", "CC", "aa"],
    "title": ["bom", '"ruim"'],
    "message": ["muito bom", "não,\r\nchegou \\", " "],
}

UNIQUE_TABLES = ("orders", "customers", "products", "sellers", "translation")
NON_NULL_SUFFIXES = (
    "_id",
    "_sequential",
    "_english",
    "purchase_timestamp",
    "updated_at",
    "exported_at",
)


def tables(seed: int) -> dict[str, list[list]]:
    """Generate rows for the source tables and order updates, keyed by table name."""
    rng = random.Random(seed)
    return {
        name: _table(rng, name, row_count) for name, row_count in ROW_COUNTS.items()
    }


def _table(rng: random.Random, name: str, row_count: int) -> list[list]:
    key_field, *other_fields = SCHEMAS[name]

    def make_row(index: int) -> list:
        if key_field.name == "update_id":
            key = index
        else:
            key = f"{index:05}" if name in UNIQUE_TABLES else _value(rng, key_field)
        return [key, *[_value_or_null(rng, field) for field in other_fields]]

    rows = [make_row(index) for index in range(row_count)]
    return rows if name in UNIQUE_TABLES else rows + rng.choices(rows, k=row_count // 5)


def _value_or_null(rng: random.Random, field: StructField) -> object:
    is_null = not field.name.endswith(NON_NULL_SUFFIXES) and rng.random() < 0.12
    return None if is_null else _value(rng, field)


def _value(rng: random.Random, field: StructField) -> object:
    if isinstance(field.dataType, TimestampNTZType):
        day = datetime(2023, 11, 1) + timedelta(days=5 * rng.randrange(30))
        return day + timedelta(seconds=rng.choice([0, 0, 0, 0.4, 9000, 86_399.7]))
    if isinstance(field.dataType, IntegerType):
        return rng.randint(0, 5)
    if field.name.endswith(("_lat", "_lng")):
        return round(rng.gauss(-30, rng.choice([0.01, 0.3, 9])), 3)
    if isinstance(field.dataType, DoubleType):
        return rng.choice(
            [0.0, 10.0, 10.0, -10.0, 0.004, 1.005, rng.randrange(99999) / 1000]
        )
    for suffix, cardinality in ID_CARDINALITIES.items():
        if field.name.endswith(suffix):
            is_hot_key = rng.random() < 1 / 3
            return f"{0 if is_hot_key else rng.randrange(cardinality):05}"
    return rng.choice(TEXT_VALUES[field.name.rpartition("_")[2]])
