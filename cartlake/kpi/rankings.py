"""Category, seller and product revenue rankings from gold products_sellers or a rollup of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import MONEY_TOTAL, money_sum, percent
from cartlake.operators.shares import top_n_with_share, top_n_per_group
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.plans.silver import CATEGORY


def _aggregate_revenue(product_sales: DataFrame, *group_cols: str) -> DataFrame:
    return product_sales.groupBy(*group_cols).agg(money_sum("price").alias("ca"))


def top_categories(product_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by revenue. Uncategorized products rank as the null category."""
    return top_n_with_share(
        _aggregate_revenue(product_sales, CATEGORY), CATEGORY, "ca", limit
    )


def top_sellers(product_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top sellers by revenue, with their city and state."""
    seller_revenue = _aggregate_revenue(
        product_sales, "seller_id", "seller_city", "seller_state"
    )
    return top_n_with_share(seller_revenue, "seller_id", "ca", limit)


def top_sellers_by_category(product_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top sellers per category, with their share of category revenue."""
    seller_revenue = _aggregate_revenue(product_sales, CATEGORY, "seller_id").dropna(
        subset=["ca"]
    )
    ranked = top_n_per_group(seller_revenue, CATEGORY, "seller_id", "ca", limit)
    return ranked.select(CATEGORY, "rank", "seller_id", "ca", "share_pct")


def product_concentration(product_sales: DataFrame) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue and cumulative share."""
    product_revenue = _aggregate_revenue(product_sales, "product_id").dropna(
        subset=["ca"]
    )
    ranked = slice_by_range(product_revenue, [], [F.desc("ca"), "product_id"])
    total_revenue = ranked.agg(F.sum("ca")).scalar()
    return with_sliced_windows(
        ranked, [], sums={"rank": F.lit(1), "running_ca": F.col("ca")}
    ).select(
        "product_id",
        "ca",
        "rank",
        F.col("running_ca").cast(MONEY_TOTAL).alias("cumulative_ca"),
        percent(F.col("running_ca"), total_revenue).alias("cumulative_pct"),
    )
