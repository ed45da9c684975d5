"""Near-duplicate detection using DartMinHash LSH, verified by exact weighted Jaccard similarity.

Two texts are linked if they share an LSH band and meet the similarity threshold; duplicate classes
are the connected components. Every such link is accounted for without expanding a bucket into all
of its pairs:

1. Deduplicate texts with identical bags of shingles.
2. Compare each text with one pivot, the most central text in its buckets. This assigns a group of
   near duplicates of any size to one cluster (the `clan` column) in linear time.
3. Keep a text as a cross-cluster candidate only if most of its shingles occur in other clusters.
   This filters out texts that share a bucket because of boilerplate.
4. Pool the remaining bucket members around each large cluster and compare them once, in tiles of
   bounded size, skipping comparisons within that cluster. Each tile returns only a spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.darts import dart_signatures
from cartlake.llm.shingles import are_similar, shingle_bags
from cartlake.llm.tasks import TEXT_COLUMN, decoded, map_texts
from cartlake.operators.components import connected_components
from cartlake.operators.joins import join_aggregate, bloom_prefilter
from cartlake.sources.scratch import materialize, materialize_result, release

# Each text counts as at least this many shingles in a block, which also caps the texts per tile.
_MIN_LOAD = 500


def near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Assign each document (doc_id, text) to a class of near duplicates.

    Returns doc_id, class_id (the smallest id in the class), class_size and kept (true for that
    smallest id). A pair with similarity s shares no band with probability
    (1 - s ** band_rows) ** bands: by default 5e-5 at 0.8 and 2e-10 at 0.9.

    The full text is lowercased and tokenized on whitespace. Texts shorter than one shingle match
    only texts with the same words, so null and blank texts form one class. Ids can be of any
    sortable type and must each identify one text, as `copies.deduplicate_documents` ensures.
    Duplicate rows count as one document, and rows with a null id are dropped. Other columns are
    ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())

    def compute_labels() -> DataFrame:
        signatures = materialize(
            _compute_signatures(docs, shingle_words, bands, band_rows)
        )
        representative_aggs = F.min("doc_id").alias("id"), F.first("buckets").alias(
            "buckets"
        )
        unique_texts = materialize(signatures.groupBy("bag").agg(*representative_aggs))
        members = materialize(_shared_buckets(unique_texts))
        pivots = materialize(_select_pivots(members))
        shingle_sets = materialize(_shingle_sets(docs, pivots, shingle_words))
        clustered_sets = materialize(_assign_clusters(shingle_sets, threshold))
        release(pivots, shingle_sets)
        clusters = clustered_sets.drop("shingles")
        candidates = _find_candidates(
            members.join(clusters, "id"), clustered_sets, threshold
        )
        edges = _link_clusters(candidates, clustered_sets, threshold, block_shingles)
        return (
            signatures.select("doc_id", "bag")
            .join(
                unique_texts.select("bag", "id").join(
                    _merge_clusters(clusters, edges), "id", "left"
                ),
                "bag",
            )
            .groupBy("doc_id")
            .agg(F.min(F.coalesce("component", "clan", "id")).alias("label"))
        )

    labels = materialize_result(compute_labels)
    class_stats = labels.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    is_canonical = (F.col("doc_id") == F.col("class_id")).alias("kept")
    return join_aggregate(labels, class_stats, "label").select(
        "doc_id", "class_id", "class_size", is_canonical
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    """Return (doc_id, bag, buckets): a 128-bit digest of the shingle bag and one key per band."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        bags = shingle_bags(decoded(batch[TEXT_COLUMN]), shingle_words)
        signatures = dart_signatures(*bags, bands * band_rows)
        # Darts are random and each belongs to one coordinate, so their sum is a hash of the band.
        buckets = signatures.reshape(-1, bands, band_rows).sum(axis=2).view(np.int64)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in bags.occurrences()]
        return {"bag": digests, "buckets": list(buckets)}

    return map_texts(
        docs, "text", hash_batch, "bag binary, buckets array<long>", ["doc_id"]
    )


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return (bucket, id, bucket_size) for buckets that contain more than one text."""
    members = texts.select("id", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return join_aggregate(members, bucket_sizes.filter("bucket_size > 1"), "bucket")


def _select_pivots(members: DataFrame) -> DataFrame:
    """Return (id, pivot), choosing the member of each text's buckets with the most collisions."""
    centrality = members.groupBy("id").agg(
        F.sum(F.col("bucket_size") - 1).alias("collisions")
    )
    bucket_pivots = (
        members.join(centrality, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("collisions", "id")).alias("leader"))
    )
    with_pivots = join_aggregate(members, bucket_pivots, "bucket")
    return with_pivots.groupBy("id").agg(F.max("leader")["id"].alias("pivot"))


def _shingle_sets(docs: DataFrame, pivots: DataFrame, shingle_words: int) -> DataFrame:
    """Return (id, pivot, shingles). Few texts collide, so shingles are recomputed, not stored."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {
            "shingles": shingle_bags(
                decoded(batch[TEXT_COLUMN]), shingle_words
            ).occurrences()
        }

    prefiltered = bloom_prefilter(docs.withColumnRenamed("doc_id", "id"), pivots, "id")
    matched = (
        prefiltered.join(pivots, "id")
        .groupBy("id", "pivot")
        .agg(F.max("text").alias("text"))
    )
    return map_texts(
        matched, "text", shingle_batch, "shingles array<long>", ["id", "pivot"]
    )


def _assign_clusters(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (id, clan, shingles). The cluster id is the text's pivot if similar, else its own id."""
    non_pivots = shingle_sets.filter(F.col("id") != F.col("pivot"))
    pivot_sets = shingle_sets.select(
        F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles")
    )
    total_size = F.size("shingles") + F.size("pivot_shingles")
    is_similar = F.col("shared") / (total_size - F.col("shared")) >= threshold
    cluster_id = F.when(is_similar, F.col("pivot")).otherwise(F.col("id"))
    return (
        non_pivots.join(bloom_prefilter(pivot_sets, non_pivots, "pivot"), "pivot")
        .withColumn("shared", F.size(F.array_intersect("shingles", "pivot_shingles")))
        .select("id", cluster_id.alias("clan"), "shingles")
        .union(shingle_sets.filter(F.col("id") == F.col("pivot")))
    )


def _find_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return (bucket, id, clan, size) for texts that could still match one in another cluster."""
    spans_clusters = (F.min("clan") != F.max("clan")).alias("several_clans")
    mixed_buckets = (
        members.groupBy("bucket").agg(spans_clusters).filter("several_clans")
    )
    candidates = materialize(
        join_aggregate(members, mixed_buckets, "bucket").select("bucket", "id", "clan")
    )

    exploded_shingles = (
        bloom_prefilter(shingle_sets, candidates, "id")
        .withColumn("size", F.size("shingles"))
        .select("id", "clan", "size", F.explode("shingles").alias("shingle"))
    )
    shared_shingles = (
        exploded_shingles.groupBy("shingle").agg(spans_clusters).filter("several_clans")
    )
    high_overlap_texts = (
        join_aggregate(exploded_shingles, shared_shingles, "shingle")
        .groupBy("id", "size")
        .count()
        .filter(F.col("count") / F.col("size") >= threshold)
    )
    return materialize(candidates.join(high_overlap_texts.drop("count"), "id"))


def _link_clusters(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    block_shingles: int,
) -> DataFrame:
    """Return edges (a, b) between clusters that contain similar texts.

    A bucket's hub is its largest cluster. For each hub, every block of non-hub texts is compared
    with itself and with all later blocks. Near duplicates share many bands, so pooling buckets by
    hub shuffles each text to its tiles once instead of once per band.
    """
    load = F.greatest("size", F.lit(_MIN_LOAD))
    in_hub = F.col("clan") == F.col("hub")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, load)) / block_shingles).cast("int")

    hubs = (
        candidates.groupBy("bucket", "clan")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "clan"))["clan"].alias("hub"),
            F.count("*").alias("clans"),
        )
        .filter("clans > 1")
    )
    hub_candidates = materialize(
        join_aggregate(candidates, hubs, "bucket")
        .select("hub", "id", "clan", "size")
        .distinct()
    )
    block_counts = hub_candidates.groupBy("hub").agg(
        count_blocks(~in_hub).alias("outer_blocks"),
        count_blocks(in_hub).alias("inner_blocks"),
    )
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    id_hash = F.hash("id")
    block_id = F.when(in_hub, num_outer + F.pmod(id_hash, num_inner)).otherwise(
        F.pmod(id_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_hub, num_outer).otherwise(num_outer + num_inner) - 1
    )
    tiles = (
        join_aggregate(hub_candidates, block_counts, "hub")
        .join(bloom_prefilter(shingle_sets.drop("clan"), hub_candidates, "id"), "id")
        .withColumn("block", block_id)
        .select(
            "hub",
            "clan",
            "shingles",
            "block",
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def find_edges(key: tuple, tile: pa.Table) -> pa.Table:
        cluster_ids = tile["clan"].to_numpy().astype(str)
        block_ids = tile["block"].to_numpy()
        shingles = tile["shingles"].to_numpy()
        left, right = (np.flatnonzero(block_ids == block.as_py()) for block in key[1:])
        is_similar = are_similar(shingles[left], shingles[right], threshold)
        edges = np.array(
            list(_spanning_forest(cluster_ids, left, right, is_similar)), int
        ).reshape(-1, 2)
        return pa.table(
            {"a": tile["clan"].take(edges[:, 0]), "b": tile["clan"].take(edges[:, 1])}
        )

    schema = candidates.select(
        F.col("clan").alias("a"), F.col("clan").alias("b")
    ).schema
    return tiles.groupBy("hub", "low", "high").applyInArrow(find_edges, schema)


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each linked cluster's `component`. A pivot assigned to another cluster links the two."""
    pivot_ids = clusters.select(F.col("clan").alias("id")).distinct()
    components = connected_components(edges.union(clusters.join(pivot_ids, "id")))
    return clusters.join(components.withColumnRenamed("node", "clan"), "clan", "left")


def _spanning_forest(
    cluster_ids: np.ndarray, left: np.ndarray, right: np.ndarray, is_similar: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar row pairs that preserves connectivity between clusters."""
    components = np.unique(cluster_ids, return_inverse=True)[1]
    for index in np.flatnonzero(is_similar.any(axis=1)):
        row = left[index]
        neighbors = right[is_similar[index] & (components[right] != components[row])]
        if len(neighbors):
            merged, first_indices = np.unique(components[neighbors], return_index=True)
            yield from ((row, neighbor) for neighbor in neighbors[first_indices])
            components[np.isin(components, merged)] = components[row]
