"""Silver layer: typed, cleaned and enriched tables. Rows are never dropped or deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import plus_seconds
from cartlake.functions.numbers import to_money, to_smallint
from cartlake.functions.orders import APPROVED_AT, PURCHASED_AT, is_delivered

ZIP_PREFIX = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"
CATEGORY = "product_category_name_english"

MONEY_COLUMNS = frozenset({"price", "freight_value", "payment_value"})

# Counters, scores and sizes that fit in 16 bits. Product weight in grams would overflow.
SMALLINT_COLUMNS = frozenset(
    {
        "order_item_id",
        "payment_sequential",
        "payment_installments",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "review_score",
    }
)

# Payments that are exported without a type are in practice vouchers.
PAYMENT_TYPE_RECODES = {"not_defined": "voucher"}


def cast_money_to_decimal(table: DataFrame) -> DataFrame:
    """Cast any monetary columns in a source table to decimal."""
    return table.withColumns(
        {c: to_money(c) for c in table.columns if c in MONEY_COLUMNS}
    )


def typed(table: DataFrame) -> DataFrame:
    """Cast a source table's monetary columns to decimal and small integer columns to smallint."""
    smallint_casts = {c: to_smallint(c) for c in table.columns if c in SMALLINT_COLUMNS}
    return cast_money_to_decimal(table).withColumns(smallint_casts)


def recode_payment_types(bronze_payments: DataFrame) -> DataFrame:
    """Recode the `not_defined` payment type to `voucher`."""
    return bronze_payments.replace(PAYMENT_TYPE_RECODES, subset=["payment_type"])


def payments(bronze_payments: DataFrame) -> DataFrame:
    """Cast payment columns to their silver data types and recode payment types."""
    return recode_payment_types(typed(bronze_payments))


def products(bronze_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cast product columns and add the English category name, or null if untranslated."""
    return typed(bronze_products).join(translation, "product_category_name", "left")


def orders(bronze_orders: DataFrame) -> DataFrame:
    """Impute invalid approval times as the purchase time plus the mean approval delay."""
    estimate = plus_seconds(F.col(PURCHASED_AT), _mean_approval_seconds(bronze_orders))
    repaired = F.when(_approval_repair_reason().isNotNull(), estimate).otherwise(
        F.col(APPROVED_AT)
    )
    return bronze_orders.withColumn(APPROVED_AT, repaired)


def approval_repairs(bronze_orders: DataFrame) -> DataFrame:
    """Return the old value, new value and reason for each approval time that `orders` imputes."""
    return (
        bronze_orders.withColumn("reason", _approval_repair_reason())
        .withColumn("mean_delay_seconds", _mean_approval_seconds(bronze_orders))
        .dropna(subset=["reason", "mean_delay_seconds"])
        .select(
            "order_id",
            "order_status",
            "reason",
            F.col(APPROVED_AT).alias("old_approved_at"),
            plus_seconds(F.col(PURCHASED_AT), F.col("mean_delay_seconds")).alias(
                "new_approved_at"
            ),
            "mean_delay_seconds",
        )
    )


def _approval_repair_reason() -> Column:
    approved_at = F.col(APPROVED_AT)
    reason = F.when(approved_at.isNull() & is_delivered(), "missing")
    return reason.when(approved_at < F.col(PURCHASED_AT), "before_purchase")


def _mean_approval_seconds(bronze_orders: DataFrame) -> Column:
    """Return the mean approval delay, rounded half to even, as a scalar subquery evaluated once."""
    delay = F.unix_timestamp(APPROVED_AT) - F.unix_timestamp(PURCHASED_AT)
    exact_mean = F.try_divide(F.sum(delay).cast("decimal(20,0)"), F.count(delay))
    return bronze_orders.agg(F.bround(exact_mean).cast("long")).scalar()


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the centroid and the most frequent city and state for each zip prefix."""
    location_cols = ["geolocation_city", "geolocation_state"]
    # Grouping by the strings keeps the large first stage a hash aggregate; aggregating them
    # would force a sort aggregate.
    location_stats = geolocation.groupBy(ZIP_PREFIX, *location_cols).agg(
        F.count("*").alias("points"), *_coordinate_sums()
    )
    means = [
        F.try_divide(F.sum(f"{a}_sum"), F.sum(f"{a}_count")).alias(a)
        for a in (LAT, LNG)
    ]
    return (
        location_stats.groupBy(ZIP_PREFIX)
        .agg(*means, F.max(F.struct("points", *location_cols)).alias("usual"))
        .select(ZIP_PREFIX, LAT, LNG, *[f"usual.{name}" for name in location_cols])
    )


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """Compute one centroid per zip prefix, so joins on the prefix do not fan out."""
    return geolocation.groupBy(ZIP_PREFIX).agg(
        *[F.avg(axis).alias(axis) for axis in (LAT, LNG)]
    )


def zip_sums(geolocation: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Compute coordinate sums and counts per zip prefix, merged with any `earlier` totals."""
    sums = geolocation.groupBy(ZIP_PREFIX).agg(*_coordinate_sums())
    if earlier is None:
        return sums
    return sums.unionByName(earlier).groupBy(ZIP_PREFIX).sum().toDF(*sums.columns)


def positions_from_sums(sums: DataFrame) -> DataFrame:
    """Compute the same centroids as `zip_positions` from the output of `zip_sums`."""
    means = [
        F.try_divide(f"{axis}_sum", f"{axis}_count").alias(axis) for axis in (LAT, LNG)
    ]
    return sums.select(ZIP_PREFIX, *means)


def _coordinate_sums() -> list[Column]:
    sums = [F.sum(axis).alias(f"{axis}_sum") for axis in (LAT, LNG)]
    return sums + [F.count(axis).alias(f"{axis}_count") for axis in (LAT, LNG)]


def with_coordinates(addresses: DataFrame, positions: DataFrame) -> DataFrame:
    """Add zip prefix coordinates to customers or sellers, with nulls for unmatched prefixes."""
    (zip_col,) = [
        name for name in addresses.columns if name.endswith("zip_code_prefix")
    ]
    geocoded = addresses.join(
        positions.withColumnRenamed(ZIP_PREFIX, zip_col), zip_col, "left"
    )
    return geocoded.select(*addresses.columns, LAT, LNG)
