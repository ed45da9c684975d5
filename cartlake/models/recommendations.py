"""Product recommendations based on popularity and buyer-seller affinity.

A product's score for a buyer is its share of its seller's buyers, times the buyer's likelihood of
choosing that seller. Scores are monotonic in popularity within one seller, and across all sellers
new to the buyer. The exact top-k products can therefore be read from the top of a few popularity
rankings (keyed by `shelf`), without scoring any buyer against the full catalogue.

Rankings are paginated. Usually only the first page is needed, so the joins shuffle one row per
buyer and ranking. Buyers who have purchased many of a ranking's products get additional pages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.orders import PURCHASED_AT, is_sale
from cartlake.operators.joins import join_aggregate
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.sources.scratch import materialize

BUYER = "customer_unique_id"

# Number of purchased products at which a buyer's history has the same weight as the market prior.
PRIOR_PRODUCTS = 6
# Additive smoothing of each seller's buyer count, to avoid inflated scores for low-volume sellers.
PRIOR_BUYERS = 5

# Fits ten recommendations plus two purchased products. A page's slot bitmask must fit in 31 bits.
PAGE_SIZE = 12
# Every buyer joins to the global ranking's first page, so that hot key is salted this many ways.
FIRST_PAGE_REPLICAS = 4096
_GLOBAL_RANKING_KEY = "market"


def build_purchase_history(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the items of orders that count as sales, with their buyer and purchase time."""
    customer_orders = orders.filter(is_sale()).join(customers, "customer_id")
    return items.join(customer_orders, "order_id").select(
        BUYER, "product_id", "seller_id", PURCHASED_AT
    )


def recommend(history: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each buyer's top `limit` unpurchased products, given `build_purchase_history` rows."""
    history = materialize(history.select(BUYER, "product_id", "seller_id").distinct())
    rankings = materialize(_build_popularity_rankings(history))
    candidate_pages = _with_page_products(
        _select_candidate_pages(history, rankings, limit), rankings
    )

    def score_product(product: Column) -> Column:
        score = F.col("owned") * product["loyalty"] + product["appeal"]
        return F.struct(
            (-score).alias("minus_score"), product["product_id"].alias("product_id")
        )

    unpurchased = F.filter(
        "products", lambda product: F.bit_get("taken", product["slot"]) == 0
    )
    top_candidates = F.slice(
        F.sort_array(F.transform(unpurchased, score_product)), 1, limit
    )
    return _merge_top_candidates(
        candidate_pages.select(BUYER, top_candidates.alias("offers")), limit
    )


def _build_popularity_rankings(history: DataFrame) -> DataFrame:
    """Assign each product a `page` and `slot` by popularity, globally and within its main seller.

    `appeal` is the base score for all buyers. `loyalty` is added once for each product the buyer
    has purchased from the same ranking.
    """
    buyer_counts = history.groupBy("product_id", "seller_id").agg(
        F.count("*").alias("buyers")
    )
    products = buyer_counts.groupBy("product_id").agg(
        F.sum("buyers").alias("buyers"),
        F.max(F.struct("buyers", "seller_id"))["seller_id"].alias("seller_id"),
    )
    ranking_key = F.explode(
        F.array(F.lit(_GLOBAL_RANKING_KEY), F.concat(F.lit("seller "), "seller_id"))
    )
    entries = products.select(ranking_key.alias("shelf"), "product_id", "buyers")
    ordered = slice_by_range(entries, ["shelf"], [F.desc("buyers"), "product_id"])
    ranking_totals = ordered.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    ranked = with_sliced_windows(ordered, ["shelf"], sums={"place": F.lit(1)})

    buyers = F.col("buyers")
    total_sales = history.agg(F.count("*")).scalar()
    share = buyers / (F.col("shelf_buyers") + PRIOR_BUYERS)
    return join_aggregate(ranked, ranking_totals, "shelf").select(
        "shelf",
        _page_for_rank(F.col("place")).alias("page"),
        (F.col("place") % PAGE_SIZE).cast("int").alias("slot"),
        "product_id",
        F.when(F.col("shelf") == _GLOBAL_RANKING_KEY, 0.0)
        .otherwise(share)
        .alias("loyalty"),
        (PRIOR_PRODUCTS * buyers / total_sales).alias("appeal"),
    )


def _select_candidate_pages(
    history: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Select pages covering the top `limit` unpurchased products per buyer and ranking.

    Only rankings the buyer has purchased from are included. `owned` counts the buyer's purchased
    products in the ranking, and `taken` is a bitmask of those on the page.
    """
    group_keys = [BUYER, "shelf"]
    purchased_masks = (
        history.join(rankings, "product_id")
        .groupBy(*group_keys, "page")
        .agg(F.bit_or(F.expr("shiftleft(1, slot)")).alias("taken"))
    )
    last_page = _page_for_rank(F.col("owned") + limit)
    return (
        purchased_masks.groupBy(*group_keys)
        .agg(F.sum(F.bit_count("taken")).alias("owned"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), last_page)))
        .join(purchased_masks, [*group_keys, "page"], "left")
        .fillna({"taken": 0})
    )


def _with_page_products(candidate_pages: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each candidate page to its `products`, salting the first global page to avoid skew."""
    is_first_global_page = (F.col("shelf") == _GLOBAL_RANKING_KEY) & (
        F.col("page") == 0
    )
    num_replicas = F.when(is_first_global_page, FIRST_PAGE_REPLICAS).otherwise(1)
    pages = (
        rankings.groupBy("shelf", "page")
        .agg(
            F.collect_list(F.struct("slot", "product_id", "loyalty", "appeal")).alias(
                "products"
            )
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
    )
    salted = candidate_pages.withColumn("copy", F.pmod(F.hash(BUYER), num_replicas))
    return salted.join(pages, ["shelf", "page", "copy"])


def _merge_top_candidates(pages: DataFrame, limit: int) -> DataFrame:
    """Merge the sorted `offers` of each buyer's pages into one deduplicated ranking.

    Each product appears in two rankings, so only the top 2 * `limit` pages by best candidate are
    needed. Spark prunes the rest before the shuffle.
    """
    page_window = Window.partitionBy(BUYER).orderBy(F.get("offers", 0).asc_nulls_last())
    sorted_product_ids = F.sort_array(F.flatten(F.collect_list("offers")))["product_id"]
    return (
        pages.withColumn("turn", F.row_number().over(page_window))
        .filter(F.col("turn") <= 2 * limit)
        .groupBy(BUYER)
        .agg(F.slice(F.array_distinct(sorted_product_ids), 1, limit).alias("best"))
        .select(BUYER, F.posexplode("best").alias("rank", "product_id"))
        .withColumn("rank", F.col("rank") + 1)
    )


def _page_for_rank(rank: Column) -> Column:
    return F.floor((rank - 1) / PAGE_SIZE)
