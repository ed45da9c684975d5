"""Column expressions for order business rules. Status comparisons are exact string matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.dates import month_label

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"

# Sort key for an order's updates; the highest value is the latest update.
UPDATE_ORDER = ("updated_at", "update_id")


def is_delivered() -> Column:
    """Return whether the order is marked delivered."""
    return F.col("order_status") == "delivered"


def is_sale() -> Column:
    """Return whether the order counts as a sale: its status is neither null nor canceled."""
    return F.col("order_status") != "canceled"


def is_late() -> Column:
    """Return whether delivery was after the estimated time; false if either timestamp is null."""
    return F.coalesce(F.col(DELIVERED_AT) > F.col(PROMISED_AT), F.lit(False))


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery, ignoring the time of day."""
    return F.datediff(DELIVERED_AT, PURCHASED_AT)


def purchase_month() -> Column:
    """Return the purchase month as 'yyyy-MM'."""
    return month_label(F.col(PURCHASED_AT))
