"""Data quality reports on a lake or snapshot folder, one function per report."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.catalog import open_catalog
from cartlake.quality import checks, coverage, join_keys, profile
from cartlake.session import run_concurrently
from cartlake.sources.lake import Snapshot
from cartlake.sources.schemas import BUSINESS_KEYS, SOURCE_SCHEMAS, WIDE_TABLES


def _bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    catalog = open_catalog(spark, data_dir)
    return {name: catalog.bronze(name) for name in SOURCE_SCHEMAS}


def _tables_with_file_schemas(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the source tables with their actual file schemas instead of the declared ones."""
    source = open_catalog(spark, data_dir).source
    if not isinstance(source, Snapshot):
        return _bronze_tables(spark, data_dir)
    return run_concurrently(
        spark, lambda name: spark.read.parquet(source.path(name)), SOURCE_SCHEMAS
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and schema of every source table."""
    return profile.summarize_tables(_tables_with_file_schemas(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each source column that contains nulls."""
    return profile.null_counts(_bronze_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's cardinality, to identify keys and categorical columns."""
    return profile.estimate_distinct_counts(_bronze_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each source table, comparing monetary amounts in cents."""
    tables = checks.normalize_for_dedup(_bronze_tables(spark, data_dir))
    return profile.duplicate_rows(tables, WIDE_TABLES)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source table's duplicate business keys, and those with conflicting rows."""
    return profile.repeated_keys(
        _bronze_tables(spark, data_dir), BUSINESS_KEYS, WIDE_TABLES
    )


def join_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rates of the join keys that source tables share by name."""
    return join_keys.match_rates(_tables_with_file_schemas(spark, data_dir))


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gold table's coverage of silver rows and amounts, with exclusion reasons."""
    return coverage.gold_coverage(open_catalog(spark, data_dir))


def nulls_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a null approval, carrier or delivery timestamp, by order status."""
    return checks.nulls_by_status(open_catalog(spark, data_dir).bronze("orders"))


def delivered_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders with a null approval, carrier or delivery timestamp."""
    return checks.delivered_gaps(open_catalog(spark, data_dir).bronze("orders"))


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with out-of-sequence purchase, approval, carrier or delivery timestamps."""
    return checks.find_timeline_violations(
        open_catalog(spark, data_dir).bronze("orders")
    )


def zero_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-value payments for inspection."""
    return checks.zero_payments(open_catalog(spark, data_dir).bronze("payments"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not equal their item prices plus freight."""
    catalog = open_catalog(spark, data_dir)
    return checks.find_unreconciled_orders(
        *catalog.silver_tables("order_items", "payments")
    )


def repeated_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate zip prefixes in geolocation, which would cause join fan-out."""
    return checks.repeated_zips(open_catalog(spark, data_dir).bronze("geolocation"))


def geo_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of geolocation before and after reducing it to one row per zip prefix."""
    return checks.geo_reduction(open_catalog(spark, data_dir).bronze("geolocation"))
