"""Exact top-k search by integer inner product, over M-trees stored as a table of pages.

Vectors are hash-partitioned by id into bounded-size shards, with one tree per shard. Queries are
partitioned into blocks, every block searches every shard, and Spark merges the partial top-k
results. Task size is therefore independent of table size, no broadcast is needed, and duplicate
vectors do not cause skew.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import is_finite
from cartlake.llm.mtree import Page, KnnSearch, build_pages
from cartlake.llm.tasks import ship_library
from cartlake.sources.scratch import materialize

# Default target number of vector components per shard or query block.
COMPONENTS_PER_TASK = 1 << 21

_QUERY_BATCH_SIZE = 2048
_MIN_ROW_WIDTH = 16
_PAGE_SCHEMA = (
    "shard int, page long, ids array<long>, vectors array<long>, parent_distances array<double>,"
    " radii array<double>, children array<long>"
)


class VectorIndex(NamedTuple):
    """A sharded M-tree index: its materialized pages, shard count and vector dimensionality."""

    pages: DataFrame
    shards: int
    dimensions: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if it is null, non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(is_finite(scaled) & (F.abs(scaled) < 2.0**63), F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, *, page_entries: int = 128, shard_rows: int | None = None
) -> VectorIndex:
    """Build an index from (vec_id, vector) rows, where each vector is an integer array.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if page_entries < 2:
        raise ValueError("a page needs room for two entries")
    rows, num_shards, dimensions = _assign_partitions(vectors, "shard", shard_rows)

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        pages = build_pages(*_to_ids_and_matrix(shard, dimensions), page_entries)
        columns = {
            name: [getattr(page, name).ravel() for page in pages]
            for name in Page._fields
        }
        key_columns = {
            "shard": pa.repeat(key[0], len(pages)),
            "page": np.arange(len(pages)),
        }
        return pa.table(key_columns | columns)

    pages = (
        rows.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, _PAGE_SCHEMA)
    )
    return VectorIndex(materialize(pages), num_shards, dimensions)


def top_k(
    index: VectorIndex, queries: DataFrame, k: int, *, block_rows: int | None = None
) -> DataFrame:
    """Return each query's top k matches as (query_id, rank, vec_id, score), excluding self-matches.

    Queries use the same input format as `build_index`. Ranks start at 1, and ties are broken by
    ascending vec_id. A query with fewer than k candidates returns all of them. Extra columns are
    ignored, and the result is empty if there are no queries or no candidates.
    """
    query_rows, num_blocks, _ = _assign_partitions(
        queries, "block", block_rows, index.dimensions
    )
    num_shards = index.shards
    dimensions = index.dimensions

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if shard.num_rows and block.num_rows:
            pages, (ids, vectors) = _load_pages(shard, dimensions), _to_ids_and_matrix(
                block, dimensions
            )
            for batch_indices in np.array_split(
                np.arange(len(ids)), ceil(len(ids) / _QUERY_BATCH_SIZE)
            ):
                knn = KnnSearch(pages, ids[batch_indices], vectors[batch_indices], k)
                valid_mask = knn.run()
                query_ids = ids[batch_indices].repeat(valid_mask.sum(axis=1))
                results.append([query_ids, knn.ids[valid_mask], knn.scores[valid_mask]])
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.repartition(
            num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicate_and_group(index.pages, "block", num_blocks)
        .cogroup(replicate_and_group(query_rows, "shard", num_shards))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_partitions(
    vectors: DataFrame,
    partition_col: str,
    partition_rows: int | None,
    min_dimensions: int = 1,
) -> tuple[DataFrame, int, int]:
    """Return (valid deduplicated rows with `partition_col`, partition count, dimensionality)."""
    ship_library(vectors.sparkSession)
    valid_rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )
    row_count, max_length = valid_rows.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    dimensions = max(max_length or 0, min_dimensions)
    partition_rows = partition_rows or ceil(
        COMPONENTS_PER_TASK / max(dimensions, _MIN_ROW_WIDTH)
    )
    num_partitions = max(ceil(row_count / partition_rows), 1)
    deduplicated = valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return (
        deduplicated.withColumn(partition_col, partition_id),
        num_partitions,
        dimensions,
    )


def _to_ids_and_matrix(
    rows: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of vectors zero-padded or truncated to `dimensions`."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    )
    return rows["vec_id"].to_numpy(), matrix[:, :dimensions]


def _load_pages(shard: pa.Table, dimensions: int) -> list[Page]:
    columns = shard.sort_by("page").select(Page._fields).columns
    pages = map(Page, *(column.to_numpy() for column in columns))
    return [
        page._replace(vectors=page.vectors.reshape(-1, dimensions)) for page in pages
    ]
