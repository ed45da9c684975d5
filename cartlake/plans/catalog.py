"""Catalogs that resolve lake tables by name, whether persisted or derived on demand."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake import __version__
from cartlake.operators.joins import repartition_for_adaptive_join
from cartlake.plans import gold, silver
from cartlake.sources import files
from cartlake.sources.bucketing import Buckets
from cartlake.sources.lake import Lake, Snapshot, TableSource
from cartlake.sources.scratch import materialize

# Appended to the gold sales lineage string (`origin`) once order updates have been applied.
REFRESHED_SUFFIX = " refreshed"


class TablePlan(NamedTuple):
    """A table's build function, upstream tables, and partitioning and bucketing settings."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: str | None = None
    buckets: Buckets | None = None

    def apply(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Build the table, loading each input with `read_table`."""
        return self.build(*map(read_table, self.inputs))

    def origin(self, get_version: Callable[[str], str]) -> str:
        """Return the lineage string stored with the table: plan signature and input versions."""
        signature = f"{__version__} {self.build.__name__} {self.buckets}"
        return " ".join([signature, *map(get_version, self.inputs)])


# These plans receive geolocation pre-aggregated to one coordinate pair per zip prefix.
SILVER_TABLES = {
    "orders": TablePlan(silver.orders, ("orders",)),
    "customers": TablePlan(silver.with_coordinates, ("customers", "geolocation")),
    "order_items": TablePlan(silver.typed, ("order_items",)),
    "payments": TablePlan(silver.payments, ("payments",)),
    "products": TablePlan(silver.products, ("products", "translation")),
    "sellers": TablePlan(silver.with_coordinates, ("sellers", "geolocation")),
    "reviews": TablePlan(silver.typed, ("reviews",)),
}

# The silver tables that nearly every query joins on `order_id`.
ORDER_TABLES = ("orders", "order_items", "payments", "reviews")

GOLD_TABLES = {
    "sales": TablePlan(gold.sales, ("orders", "payments"), gold.MONTH),
    "deliveries_reviews": TablePlan(gold.deliveries_reviews, ("orders", "reviews")),
    "products_sellers": TablePlan(
        gold.products_sellers, ("order_items", "products", "sellers")
    ),
    "geo_customers": TablePlan(gold.geo_customers, ("orders", "customers")),
}

# The analysts' gold layer, where sales has one row per payment-item pair within an order.
ITEM_LEVEL_GOLD_TABLES = GOLD_TABLES | {
    "sales": TablePlan(
        gold.sales_items, ("orders", "payments", "order_items"), gold.MONTH
    )
}


class Catalog:
    """Silver and gold tables as views over bronze. Spark reads only what a query uses."""

    def __init__(self, source: TableSource, positions: DataFrame | None = None) -> None:
        self.source = source
        self._positions = positions

    def located(self) -> "Catalog":
        """Return a catalog with materialized zip centroids, for queries that use coordinates.

        Spark then knows the lookup's size at planning time and can avoid shuffling customers.
        """
        return Catalog(
            self.source, materialize(silver.zip_positions(self.bronze("geolocation")))
        )

    def bronze(self, name: str) -> DataFrame:
        """Read a raw source table or feed."""
        return self.source.read(name)

    def silver(self, name: str) -> DataFrame:
        """Return a typed, cleaned and enriched silver table."""
        return SILVER_TABLES[name].apply(self._silver_input)

    def gold(self, name: str) -> DataFrame:
        """Return a gold table for analysis."""
        return GOLD_TABLES[name].apply(self.silver)

    def gold_origin(self, name: str) -> str:
        """Return the lineage string the gold table would have if it were written now."""
        return GOLD_TABLES[name].origin(self._silver_version)

    def has_stored(self, gold_table: str) -> bool:
        """Return whether an up-to-date gold table is persisted, so reading it needs no joins."""
        return False

    def silver_tables(self, *names: str) -> list[DataFrame]:
        """Return the named silver tables in the given order."""
        return [self.silver(name) for name in names]

    def _silver_version(self, name: str) -> str:
        return SILVER_TABLES[name].origin(self.source.version)

    def _silver_input(self, name: str) -> DataFrame:
        if name != "geolocation":
            return self.bronze(name)
        if self._positions is not None:
            return self._positions
        return repartition_for_adaptive_join(
            silver.zip_positions(self.bronze(name)), silver.ZIP_PREFIX
        )


class LakeCatalog(Catalog):
    """Catalog backed by the persisted tables of a lake built at least up to silver."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.bronze)
        self.lake = lake

    def located(self) -> Catalog:
        return self

    def silver(self, name: str) -> DataFrame:
        return self.lake.silver.read(name)

    def gold(self, name: str) -> DataFrame:
        return (
            self.lake.gold.read(name) if self.has_stored(name) else super().gold(name)
        )

    def has_stored(self, gold_table: str) -> bool:
        # Reject gold built from stale silver, as well as the analysts' item-level sales table.
        expected = self.gold_origin(gold_table)
        return self.lake.gold.table(gold_table).origin() in (
            expected,
            expected + REFRESHED_SUFFIX,
        )

    def _silver_version(self, name: str) -> str:
        return self.lake.silver.version(name)


def open_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Open a catalog for a lake directory or a snapshot of `raw_<table>.parquet` files."""
    lake = Lake(spark, data_dir)
    if files.exists(spark, lake.bronze.folder) or files.exists(
        spark, lake.silver.folder
    ):
        return LakeCatalog(lake)
    return Catalog(Snapshot(spark, data_dir))
