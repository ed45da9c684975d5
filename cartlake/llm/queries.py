"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import bpe, language, mixing, quality, vector_search
from cartlake.llm.exact_dedup import exact_duplicates
from cartlake.llm.licenses import scan_licenses
from cartlake.llm.main_text import extract_main_text
from cartlake.llm.near_dedup import near_duplicates

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = mixing.repeating_weights([5, 2, 1])
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from a local directory or URI (default: $TOKENIZER_DIR)."""
    location = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    location = location if "://" in location else f"file://{os.path.abspath(location)}"
    return bpe.Tokenizer(spark, f"{location}/{RANK_FILE}")


def with_token_checksums(round_trips: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 checksums of `token_ids` and `decoded`; drop `decoded`."""
    token_ids = F.col("token_ids")
    return round_trips.select(
        "*",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ).drop("decoded")


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize("embedding", 256).alias("vector")
    )
    index = vector_search.build_index(vectors)
    return vector_search.top_k(index, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their match positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", F.size("licenses").alias("n_licenses"), "licenses", "matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit_quality_model(
        docs, labels.select("doc_id", labels.quality.alias("label"))
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep per group."""
    return exact_duplicates(
        read_table(spark, data_dir, "documents"), fold_ascii_case=True
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = default_tokenizer(spark, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return with_token_checksums(tokenizer.encode(docs, round_trip=True)).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized data mix."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
