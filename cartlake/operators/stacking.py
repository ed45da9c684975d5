"""Helpers for unioning DataFrames and building small DataFrames from literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        (df,) = dfs
        return df
    # Spark analyses the whole subplan at each union, so a balanced tree is far faster than a chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers `createDataFrame` uses."""
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1).select(
        F.inline(structs.cast(ArrayType(StructType.fromDDL(schema))))
    )
