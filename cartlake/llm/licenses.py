"""License notice detection with MinHash LSH over sliding windows, using only Spark SQL functions.

Templates are split into short pieces, and texts into windows that overlap enough for any piece to
fit entirely in one. A template becomes a candidate when one of its pieces shares a band with a
window. Exact containment is then computed by comparing its shingle strings with the nearby text.

All windows are hashed and looked up in the scan stage. Only excerpts around hits are shuffled.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.license_templates import COMMON_NOTICES

# Templates are broadcast, so larger sets are split into batches up to this size, one scan each.
MAX_SHELF_CHARACTERS = 1_000_000


@dataclass(frozen=True)
class BandingConfig:
    """Windowing and LSH banding parameters. Window and piece sizes are measured in shingles.

    The worst case is a piece sharing one shingle with a window, such as "All rights reserved". Such
    low similarity requires one row per band; the band count is derived from `miss_probability`.
    """

    shingle_words: int = 3
    window: int = 6
    piece: int = 3
    rows: int = 1
    miss_probability: float = 1e-5

    @property
    def stride(self) -> int:
        return self.window - self.piece + 1

    @property
    def bands(self) -> int:
        """Number of bands needed to meet `miss_probability` when only one shingle is shared."""
        min_similarity = 1 / (self.window + self.piece - 1)
        return ceil(log(self.miss_probability) / log(1 - min_similarity**self.rows))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = COMMON_NOTICES,
    *,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return doc_id, licenses and matches for each document (doc_id, text).

    `templates` maps each license to its notice texts. A template matches when a span about five
    times its length contains at least `min_containment` of its shingles, ignoring case, punctuation
    and line breaks. When matches overlap, such as two versions of a license, the one with the most
    shared shingles is kept, including ties. `licenses` is the sorted list of names, and `matches`
    holds each one's containment and 1-based first and last word positions.

    Texts are not truncated; null and empty texts get empty lists. Rows with the same id, including
    null, count as one document. Templates shorter than a shingle never match. Other columns are
    ignored, and empty input produces empty output.
    """
    tokenized_df = docs.select("doc_id", _words("text").alias("words"))
    matches_df = reduce(
        DataFrame.union,
        [
            _match_templates(tokenized_df, batch, banding)
            for batch in _batch_templates(docs.sparkSession, templates)
        ],
    ).filter(F.col("containment") >= min_containment)

    sort_key = F.struct("containment", "shared", -F.col("first_word"), "last_word")
    match = F.struct("license", "containment", "shared", "first_word", "last_word")
    best_df = matches_df.groupBy("doc_id", "license").agg(
        F.max_by(match, sort_key).alias("match")
    )
    return (
        best_df.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list("match")).alias("matches"))
        .withColumn("matches", _drop_dominated_matches(F.col("matches")))
        .select("doc_id", F.col("matches.license").alias("licenses"), "matches")
    )


def _batch_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> Iterator[DataFrame]:
    """Yield templates as (template, license, words) DataFrames, each small enough to broadcast."""
    batches, batch_chars = [[]], 0
    for name, notices in templates.items():
        for text in notices:
            if len(text) > MAX_SHELF_CHARACTERS:
                raise ValueError(
                    f"a template of {name} has over {MAX_SHELF_CHARACTERS} characters"
                )
            if (batch_chars := batch_chars + len(text)) > MAX_SHELF_CHARACTERS:
                batches, batch_chars = [*batches, []], len(text)
            batches[-1].append(
                {"template": len(batches[-1]), "license": name, "text": text}
            )
    for batch in batches:
        schema = "array<struct<template int, license string, text string>>"
        batch_df = spark.range(1).select(
            F.inline(F.from_json(F.lit(json.dumps(batch)), schema))
        )
        yield batch_df.select("template", "license", _words("text").alias("words"))


def _match_templates(
    tokenized_df: DataFrame, templates_df: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Find candidate templates for each window and compute exact containment in the nearby text."""
    template_keys_df = _band_keys(templates_df, banding.piece, banding.piece, banding)
    index_df = template_keys_df.select(
        "key", "template", F.size("words").alias("length")
    ).distinct()

    # Bucket hits into template-length blocks so that nearby hits share one excerpt.
    block_start = F.col("start") - F.col("start") % F.col("length")
    excerpt = F.slice(
        "words", F.col("offset") + 1, 5 * F.col("length") + banding.window
    )
    excerpts_df = (
        _band_keys(tokenized_df, banding.window, banding.stride, banding)
        .join(F.broadcast(index_df), "key")
        .withColumn("offset", F.greatest(block_start - 2 * F.col("length"), F.lit(0)))
        .select(
            "doc_id", "template", "offset", F.array_join(excerpt, " ").alias("excerpt")
        )
        .distinct()
        .withColumn("words", F.split("excerpt", " "))
    )

    shingles = _shingles(F.col("words"), banding.shingle_words)
    template_shingles_df = templates_df.select(
        "template", "license", F.array_distinct(shingles).alias("wanted")
    )
    shared = F.array_intersect("wanted", "shingles")
    positions = F.transform(
        shared, lambda x: F.col("offset") + F.array_position("shingles", x)
    )
    return (
        excerpts_df.withColumn("shingles", shingles)
        .join(F.broadcast(template_shingles_df), "template")
        .select("doc_id", "license", "wanted", positions.alias("places"))
        .select(
            "doc_id",
            "license",
            (F.size("places") / F.size("wanted")).alias("containment"),
            F.size("places").alias("shared"),
            F.array_min("places").alias("first_word"),
            (F.array_max("places") + banding.shingle_words - 1).alias("last_word"),
        )
    )


def _band_keys(
    rows: DataFrame, width: int, stride: int, banding: BandingConfig
) -> DataFrame:
    """Add `start` and `key`, with one row per LSH band of each `width`-shingle window of `words`.

    Windows that extend past the end are padded by repeating the last shingle.
    """
    last_shingle = F.size("words") - banding.shingle_words
    starts = F.when(
        last_shingle >= 0, F.sequence(F.lit(0), last_shingle, F.lit(stride))
    )

    def hash_shingle(offset: int) -> Column:
        first_word = F.least(F.col("start") + offset, last_shingle)
        return F.xxhash64(
            *(F.get("words", first_word + n) for n in range(banding.shingle_words))
        )

    def min_hash(row: int) -> Column:
        seed = F.col("band") * banding.rows + row
        hashes = [F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingle_hashes]
        return F.least(*hashes) if width > 1 else hashes[0]

    # Use explode_outer: plain explode makes Spark infer a filter that tokenizes every text again.
    shingle_hashes = {
        f"shingle_{offset}": hash_shingle(offset) for offset in range(width)
    }
    return (
        rows.withColumn("start", F.explode_outer(starts))
        .filter(F.col("start").isNotNull())
        .withColumns(shingle_hashes)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(banding.bands - 1))))
        .withColumn("key", F.xxhash64(*map(min_hash, range(banding.rows))))
    )


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0)


def _shingles(words: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, n), " ")
    )


def _drop_dominated_matches(matches: Column) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        overlap = F.least(other.last_word, match.last_word) - F.greatest(
            other.first_word, match.first_word
        )
        ranks_higher = (other.shared > match.shared) | (
            (other.shared == match.shared) & (other.containment > match.containment)
        )
        return ranks_higher & (2 * overlap > match.last_word - match.first_word)

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: dominates(other, match))
    )
