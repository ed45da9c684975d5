"""Topic modelling for short texts using a mixture of unigrams (one topic per text).

Topics are seeded with words that rarely co-occur, which also determines the number of topics.
Naive Bayes then alternates between estimating word distributions and reassigning texts until
convergence. Unlike LDA, this needs no random initialization, so the results are deterministic.

The vocabulary is joined rather than collected, so every word is available for seeding and scoring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.sources.scratch import materialize, materialized, release

TERMS_PER_TOPIC = 10
# A new seed's co-occurrence rate with earlier seeds must be this many standard errors below the
# baseline, so that rare words do not qualify by chance.
MIN_AVOIDANCE = 3.0

_LOG_SCALE_FACTOR = 10**6


def assign_topics(texts: DataFrame) -> DataFrame:
    """Add a `topic` to materialized texts that have a unique `text_id` and distinct `words`.

    Topics are numbered from 1. Texts not transitively linked to a seed by shared words get null.
    """
    seeds = F.lit(_select_seed_words(texts)).cast("array<string>")
    topic_ids = F.transform(
        F.array_intersect(seeds, "words"), lambda s: F.array_position(seeds, s)
    )
    labelled, checksum = _materialize_with_checksum(
        texts.withColumn("topic", F.array_max(topic_ids).cast("int"))
    )
    seen = set()
    while checksum not in seen:
        seen.add(checksum)
        previous = labelled
        with materialized(_count_words_by_topic(previous)) as counts:
            labelled, checksum = _materialize_with_checksum(
                texts.join(_most_likely_topics(texts, counts), "text_id", "left")
            )
        release(previous)
    return labelled


def top_terms_per_topic(labelled: DataFrame) -> DataFrame:
    """Return (topic, top_terms) with each topic's top words by document frequency."""
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("uses"), "word")
    )
    return (
        _count_words_by_topic(labelled)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "top_terms"
            )
        )
    )


def _select_seed_words(texts: DataFrame) -> list[str]:
    """Greedily select the most frequent words negatively associated with every earlier seed."""
    seeds: list[str] = []
    tokens = texts.withColumn("word", F.explode("words"))
    candidates = tokens.groupBy("word").count()
    while best := candidates.orderBy(F.desc("count"), "word").first():
        seeds.append(best.word)
        seed_flags = [F.array_contains("words", seed).cast("int") for seed in seeds]
        seed_rates = F.avg(F.signum(sum(seed_flags))).alias("any"), F.array(
            *map(F.avg, seed_flags)
        ).alias("each")
        baseline = texts.filter(F.size("words") > 0).agg(*seed_rates).first()
        std_error = F.sqrt(baseline.any * (1 - baseline.any) / F.col("count"))
        candidates = (
            tokens.groupBy("word")
            .agg(F.count("*").alias("count"), *seed_rates)
            .filter(F.col("any") < baseline.any - MIN_AVOIDANCE * std_error)
            .filter(
                F.array_max(
                    F.zip_with("each", F.lit(baseline.each), lambda a, b: a - b)
                )
                < 0
            )
        )
    return seeds


def _count_words_by_topic(labelled: DataFrame) -> DataFrame:
    tokens = labelled.dropna(subset=["topic"]).select(
        "topic", F.explode("words").alias("word")
    )
    return tokens.groupBy("topic", "word").agg(F.count("*").alias("uses"))


def _most_likely_topics(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (text_id, topic) with the most likely topic that shares a word with each text."""

    def scaled_log(value: Column) -> Column:
        # Integer sums are order-independent, so floating-point error cannot break ties.
        return F.round(F.log(value) * _LOG_SCALE_FACTOR).cast("long")

    vocab_size = counts.agg(F.count_distinct("word")).scalar()
    topic_sizes = counts.groupBy("topic").agg(F.sum("uses").alias("size"))
    log_score = (
        scaled_log(F.col("size"))
        + F.col("evidence")
        - F.col("length") * scaled_log(F.col("size") + vocab_size)
    )
    return (
        texts.select(
            "text_id", F.size("words").alias("length"), F.explode("words").alias("word")
        )
        .join(counts, "word")
        .groupBy("text_id", "length", "topic")
        .agg(F.sum(scaled_log(F.col("uses") + 1)).alias("evidence"))
        .join(topic_sizes, "topic")
        .withColumn("fit", log_score)
        .groupBy("text_id")
        .agg(F.max(F.struct("fit", "topic"))["topic"].alias("topic"))
    )


def _materialize_with_checksum(labelled: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized rows and a checksum of their topic assignments."""
    materialized_df = materialize(labelled)
    return (
        materialized_df,
        materialized_df.agg(F.bit_xor(F.xxhash64("text_id", "topic"))).first()[0],
    )
