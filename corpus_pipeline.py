"""From raw documents to training tokens: filter by language, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve the input columns. Texts are never truncated, and empty input produces
empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.copies import deduplicate_documents
from cartlake.llm.exact_dedup import exact_duplicates
from cartlake.llm.language import fit_language_model, identify_languages
from cartlake.llm.mixing import apply_mix, plan_mix
from cartlake.llm.near_dedup import near_duplicates
from cartlake.sources.scratch import materialize_result, release

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    Drops texts that are null, have no letters or score too low. A null `lang` is filled with the
    prediction. If there are no labels to train on, any text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Pass the text separately from the row struct so it is sent to Python only once.
    packed_df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    restored_row = F.col("row").withField("text", F.col("text"))
    return (
        identify_languages(packed_df, model, keep=["row", "text"])
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(
            restored_row.withField("lang", F.coalesce("row.lang", "lang_pred")).alias(
                "row"
            )
        )
        .select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest doc_id.

    Null and empty texts are treated as equal. Identical rows collapse to one, texts sharing a
    doc_id are evaluated independently, and non-null IDs take precedence over null IDs.
    """
    return deduplicate_documents(
        docs, partial(exact_duplicates, fold_ascii_case=True), keeps_largest=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id from each near-duplicate cluster.

    Null and blank texts form one cluster. Identical rows collapse to one, texts sharing a doc_id
    are evaluated independently, and non-null IDs take precedence over null IDs.
    """
    return deduplicate_documents(docs, near_duplicates, keeps_largest=False)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count.

    Repeated rows keep their doc_id. A null source is its own group, and null text has zero words.
    """
    return apply_mix(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token IDs with checksums to verify the round trip.

    Null or empty text produces no tokens. Only doc_id, lang and source are passed through.
    """
    tokenizer = queries.default_tokenizer(spark)
    encoded = tokenizer.encode(docs, keep=["doc_id", "lang", "source"], round_trip=True)
    return queries.with_token_checksums(encoded)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = source_docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
