"""Tests for the shuffle volume and output compression of lake jobs. All IDs are synthetic."""

from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartlake.jobs import deliveries, inventory
from cartlake.plans.catalog import GOLD_TABLES
from cartlake.session import temporary_settings
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SOURCE_SCHEMAS
from cartlake.sources.table import StoredTable
from tests.support import assert_same_rows, data_files, make_df


def measure_shuffle_bytes(spark, action):
    """Run the action with auto-broadcast disabled and return its result and shuffle write bytes."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def made_up_id(kind):
    return F.md5(F.concat(F.lit(kind), F.col("id").cast("string"))).alias(f"{kind}_id")


def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path):
    def read_codecs():
        footers = (pq.read_metadata(tmp_path / file) for file in data_files(tmp_path))
        return {footer.row_group(0).column(0).compression for footer in footers}

    table = StoredTable(spark, str(tmp_path))
    df = spark.range(5).coalesce(1)
    table.write(df)
    table.append(df)
    assert read_codecs() == {"ZSTD"}
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        table.write(df)
    assert read_codecs() == {"GZIP"}


def test_summary_is_exact_without_shuffling_full_unique_rows(spark, monkeypatch):
    # The first two rows differ, but their hashes collide because hashing skips nulls.
    edge_cases = [("a", None, None), (None, "a", None), *[(None, None, None)] * 2]
    df = spark.range(20_000).select(*map(made_up_id, ("order", "customer", "seller")))
    df = df.union(make_df(spark, "a string, b string, c string", edge_cases))
    monkeypatch.setattr(
        inventory, "stored_tables", lambda lake: {"gold": {"sales": df}}
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: inventory.build_summary(None, {"gold": ["sales"]}).collect()
    )
    assert actual == [("gold", "sales", 20_004, 20_003, False)]
    assert 0 < shuffle_bytes < 20_000 * 32


def test_small_delivery_avoids_full_table_shuffle(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    num_orders = 10_000
    updated_at = datetime(2024, 3, 1)
    month = F.when(F.col("id") == 0, "2024-03-01").otherwise("2024-01-01")
    orders_df = spark.range(num_orders, numPartitions=1).select(
        *map(made_up_id, ("order", "customer")),
        F.lit("delivered").alias("order_status"),
        month.cast("timestamp_ntz").alias("order_purchase_timestamp"),
    )
    for name, schema in SOURCE_SCHEMAS.items():
        df = make_df(spark, name, [])
        if shared_columns := [
            column for column in schema.names if column in orders_df.columns
        ]:
            df = df.unionByName(
                orders_df.select(shared_columns), allowMissingColumns=True
            )
        lake.bronze.table(name).write(df)
    empty_records = make_df(spark, "csv_records", [])
    deliveries.apply_new_deliveries(
        lake, make_df(spark, "order_updates", []), empty_records, 1
    )

    first, second = orders_df.take(2)
    change = first.asDict() | {
        "customer_id": second.customer_id,
        "updated_at": updated_at,
    }
    changes = [change | {"order_status": "canceled"}, change | {"order_id": None}]
    updates = make_df(spark, "order_updates", changes)
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: deliveries.apply_delivery(lake, updates, empty_records)
    )
    assert 0 < shuffle_bytes < num_orders * 16
    for name, plan in GOLD_TABLES.items():
        assert_same_rows(lake.gold.read(name), plan.apply(lake.silver.read).collect())
