"""File sources, checkpointing and sinks shared by the streaming jobs.

Every job resumes from its checkpoint, and every sink is idempotent when a micro-batch is
replayed. No job uses a watermark, because late data must never be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cartlake.operators.merge import upsert
from cartlake.session import temporary_settings, unset_settings
from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.table import StoredTable

# Keep unbounded state on disk in RocksDB and checkpoint only its changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTarget:
    """The output table, checkpoint location and trigger settings of a streaming job.

    Without an `interval` such as "1 minute", the job processes the available files and stops.
    `state_partitions` defaults to the session's shuffle partition count. Every micro-batch
    processes all state partitions, and their number is fixed once the checkpoint is created.
    """

    table_dir: str
    checkpoint_dir: str
    interval: str | None = None
    max_files_per_batch: int = 1000
    state_partitions: int | None = None

    def reader(
        self, spark: SparkSession, source: str | None = None
    ) -> DataStreamReader:
        """Return a file stream reader, using the schema of the `source` table or feed if given."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.schema(SCHEMAS[source]) if source else reader

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append the stream to the table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", self.table_dir)
        return self._start(df.sparkSession, writer)

    def replace(self, df: DataFrame) -> StreamingQuery:
        """Overwrite the table on each micro-batch. Intended for low-cardinality aggregates."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.table(batch_df.sparkSession).write(batch_df)

        return self.for_each_batch(df, "complete", process_batch)

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Add each batch's counts and sums from `aggregate_fn` to low-cardinality running totals.

        Streaming aggregations disable adaptive query execution. Running each micro-batch as a
        regular batch query lets Spark optimise skewed joins.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Alternate between two tables so a replayed batch can still read the previous totals.
            previous_table, current_table = (
                StoredTable(
                    batch_df.sparkSession, f"{self.checkpoint_dir}/totals/{i % 2}"
                )
                for i in (batch_id - 1, batch_id)
            )
            totals = aggregate_fn(batch_df)
            sums = [
                F.sum(col).cast(dtype).alias(col)
                for col, dtype in totals.drop(*keys).dtypes
            ]
            if batch_id > 0:
                totals = (
                    totals.unionByName(previous_table.read()).groupBy(*keys).agg(*sums)
                )
            current_table.write(totals)
            self.table(batch_df.sparkSession).write(current_table.read())

        return self.for_each_batch(df, "append", process_batch)

    def upsert(
        self, df: DataFrame, key: str, count_col: str, partition_by: str
    ) -> StreamingQuery:
        """Upsert the groups updated by each batch, using `count_col` as the version column."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            table = self.table(batch_df.sparkSession)
            if table.exists():
                upsert(table, batch_df, key, [count_col])
            else:
                table.write(batch_df, partition_by)

        return self.for_each_batch(df, "update", process_batch)

    def for_each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to `process_batch`, which must be idempotent."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def table(self, spark: SparkSession) -> StoredTable:
        """Return the job's output table."""
        return StoredTable(spark, self.table_dir)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = unset_settings(spark, LARGE_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session config on start, so it is safe to restore afterwards.
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
