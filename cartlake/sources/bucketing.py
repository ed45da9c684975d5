"""Bucketed Parquet folders, which Spark can join and group on the bucket key without a shuffle.

Spark only tracks bucketing in its catalog. Each folder is registered as an external table just
long enough to write or open it, so the lake needs no metastore.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.files import qualify_path


class Buckets(NamedTuple):
    """The column to bucket and sort by, and the number of buckets (one file each)."""

    key: str
    files: int

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the folder with one sorted file per bucket."""
        writer = df.repartition(self.files, self.key).write.bucketBy(
            self.files, self.key
        )
        location = qualify_path(df.sparkSession, path)
        with _temporary_table_name(df.sparkSession) as name:
            writer.sortBy(self.key).saveAsTable(
                name, "parquet", "overwrite", path=location
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with this bucket spec."""
        with _temporary_table_name(spark) as name:
            statement = (
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.files} BUCKETS "
                "LOCATION {path}"
            )
            spark.sql(statement, path=qualify_path(spark, path))
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its data files."""
    name = f"cartlake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
