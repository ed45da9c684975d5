"""Top-down forecasting of monthly revenue by category.

Most categories have too few monthly sales to estimate their own trend or seasonality. Total market
revenue is therefore forecast as a linear trend times a monthly seasonal index, then allocated to
categories by their historical revenue share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import month_number, numbered_month_label
from cartlake.functions.numbers import money_sum, zero_if_null, ratio
from cartlake.functions.orders import PURCHASED_AT, is_sale
from cartlake.plans.gold import MONTH
from cartlake.plans.silver import CATEGORY
from cartlake.sources.scratch import materialize


def monthly_category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue (`ca`) by category and `month` number, omitting months without sales."""
    return (
        items.join(orders.filter(is_sale()), "order_id")
        .join(products, "product_id")
        .groupBy(CATEGORY, month_number(F.col(PURCHASED_AT)).alias("month"))
        .agg(zero_if_null(money_sum("price")).alias("ca"))
    )


def forecast(revenue: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Return forecast and actual revenue per category for `months` months from `first_month`.

    The model is fitted on the `monthly_category_revenue` rows before `first_month`.
    """
    revenue = materialize(
        revenue.withColumn("step", F.col("month") - _month_index(first_month))
    )
    step, is_past = F.col("step"), F.col("step") < 0
    market_ratios = _forecast_market_ratios(revenue.filter(is_past), months).scalar()
    actuals = [
        zero_if_null(money_sum(F.when(step == offset, F.col("ca"))))
        for offset in range(months)
    ]
    return (
        revenue.groupBy(CATEGORY)
        .agg(
            F.sum(F.when(is_past, F.col("ca"))).alias("so_far"),
            F.array(*actuals).alias("actual"),
        )
        .dropna(subset=["so_far"])
        .select(CATEGORY, "so_far", F.posexplode("actual").alias("step", "actual_ca"))
        .select(
            CATEGORY,
            numbered_month_label(_month_index(first_month) + step).alias(MONTH),
            "actual_ca",
            F.greatest(F.col("so_far") * F.get(market_ratios, step), F.lit(0.0)).alias(
                "forecast_ca"
            ),
        )
    )


def _month_index(month: date) -> Column:
    return month_number(F.lit(month))


def _forecast_market_ratios(history: DataFrame, months: int) -> DataFrame:
    """Return a single array of monthly market forecasts as fractions of total past revenue."""
    step, total = F.col("step"), F.col("total")
    series = history.groupBy(step).agg(F.sum("ca").cast("double").alias("total"))
    global_window = Window.partitionBy()
    coefficients = {
        "slope": zero_if_null(F.regr_slope(total, step).over(global_window)),
        "level": F.coalesce(F.regr_intercept(total, step).over(global_window), total),
    }
    fitted = series.withColumns(coefficients).withColumn(
        "trend", F.col("level") + F.col("slope") * step
    )

    def forecast_ratio(offset: int) -> Column:
        same_season = (F.pmod(step - offset, F.lit(12)) == 0) & (F.col("trend") > 0)
        seasonal_index = F.coalesce(
            F.avg(F.when(same_season, ratio(total, F.col("trend")))), F.lit(1.0)
        )
        return ratio(
            (F.max("level") + F.max("slope") * offset) * seasonal_index, F.sum(total)
        )

    return fitted.agg(F.array(*map(forecast_ratio, range(months))))
