"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words get
the mean score of their longest known character n-grams. Each text is assigned the language with
the highest total score. Training counts are aggregated in Spark; prediction requires no shuffle.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.tasks import (
    TEXT_COLUMN,
    decoded,
    map_batches,
    map_texts,
    get_offsets_and_bytes,
    iter_text_chunks,
    utf8,
)
from cartlake.llm.words import (
    TokenizedTexts,
    positions_within_runs,
    run_start_offsets,
    split_words,
)
from cartlake.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Smoothing: an unseen feature counts as this fraction of one occurrence in the largest language.
UNSEEN_PSEUDOCOUNT = 0.1

_WORD_FEATURE_ORDER = 0
_MIN_SAMPLED_DOCUMENTS = 100
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Per-language weights for each word (order 0) and character n-gram (order n).

    A weight is the log frequency minus that of an unseen feature, which keeps the model sparse.
    Features are looked up in Arrow; Python objects would use several times the worker memory.
    """

    languages: list[str]
    features: pa.Table
    max_ngram: int

    def word_scores(self, words: Sequence[str] | pa.Array) -> np.ndarray:
        """Return a (languages, words) score matrix, with zeros for words with no known features."""
        word_indices, rows = self._back_off(pa.array(words, pa.string()))
        offsets, languages, weights = self._uses
        counts = offsets[rows + 1] - offsets[rows]
        entries = np.repeat(offsets[rows], counts) + positions_within_runs(counts)
        scores = np.zeros((len(self.languages), len(words)))
        np.add.at(
            scores,
            (languages[entries], np.repeat(word_indices, counts)),
            weights[entries],
        )
        return scores / np.maximum(np.bincount(word_indices, minlength=len(words)), 1)

    def _back_off(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pair word indices with `features` rows, backing off to the longest known n-grams."""
        matched_words = []
        matched_rows = []
        is_unknown = np.ones(len(words), bool)
        for order in (_WORD_FEATURE_ORDER, *range(self.max_ngram, 0, -1)):
            word_indices = np.flatnonzero(is_unknown)
            lookup_keys = words
            if order != _WORD_FEATURE_ORDER:
                source_indices, lookup_keys = _ngrams(words.take(word_indices), order)
                word_indices = word_indices[source_indices]
            rows = np.flatnonzero(self.features["order"].to_numpy() == order)
            features = self.features["feature"].take(rows).cast(pa.string())
            match_indices = pc.index_in(lookup_keys, features).fill_null(-1).to_numpy()
            matched_words.append(word_indices[match_indices >= 0])
            matched_rows.append(rows[match_indices[match_indices >= 0]])
            is_unknown[matched_words[-1]] = False
        return np.concatenate(matched_words), np.concatenate(matched_rows)

    @cached_property
    def _uses(self) -> tuple[np.ndarray, ...]:
        entries = self.features["uses"].combine_chunks()
        return entries.offsets.to_numpy(), *(
            field.to_numpy() for field in entries.values.flatten()
        )


def fit_language_model(
    docs: DataFrame, *, max_training_bytes: int = 16 << 20, max_ngram: int = 5
) -> LanguageModel:
    """Train on the documents (doc_id, text, lang) that have non-empty text and a language label.

    `max_training_bytes` is split evenly across languages. Whole documents are sampled in a fixed
    pseudorandom order until each quota is reached, which also bounds the broadcast model's size.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & (F.col("text") != "")).select(
        "doc_id", "lang", utf8("text").alias(TEXT_COLUMN)
    )
    languages, sample_df = _training_sample(labelled_df, max_training_bytes)
    word_counts_df = materialize(
        map_batches(sample_df, _count_words, "language int, word string, uses long")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    feature_counts_df = materialize(_with_ngrams(word_counts_df, max_ngram))
    totals_df = (
        feature_counts_df.groupBy("order", "language")
        .agg(F.sum("uses").alias("total"))
        .withColumn(
            "unseen",
            UNSEEN_PSEUDOCOUNT / F.max("total").over(Window.partitionBy("order")),
        )
    )
    weight = (
        F.log(F.col("uses") / F.col("total") / F.col("unseen"))
        .cast("float")
        .alias("gain")
    )
    features_df = (
        feature_counts_df.join(totals_df, ["order", "language"])
        .groupBy("order", "feature")
        .agg(F.collect_list(F.struct("language", weight)).alias("uses"))
    )
    return LanguageModel(languages, features_df.toArrow(), max_ngram)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of `text_col` and return the `keep` columns, lang_pred and score.

    The score (0 to 1) is the top language's probability times the fraction of words with any known
    feature, so it is low for mixed-language texts and unseen scripts. Ties go to the language that
    sorts first. Null texts and texts without letters get `und` and 0, as do all texts if the model
    has no languages. Texts are not truncated and duplicate rows are preserved. The two new columns
    overwrite existing ones of the same name, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        return _predict(broadcast_model.value, decoded(batch[TEXT_COLUMN]))

    return map_texts(
        docs, text_col, predict_batch, "lang_pred string, score double", keep
    )


def _predict(model: LanguageModel, texts: list[str]) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = _extract_words(texts)
    scores = model.word_scores(words.vocabulary)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(words.owners, values[words.codes], len(texts))
        return sums / np.maximum(words.per_text, 1)

    # Words in a text are not independent, so scale only by the square root of the word count.
    logits = np.array([mean_per_text(row) for row in scores]) * np.sqrt(words.per_text)
    probability = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    has_letter = np.array([_LETTER.search(text) is not None for text in texts])
    predictions = np.array(model.languages, object)[logits.argmax(axis=0)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": has_letter * probability * mean_per_text(scores.any(axis=0)),
    }


def _ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, pa.Array]:
    """Return source word indices and character n-grams, in order, for the space-padded words."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    _, content = get_offsets_and_bytes(padded)
    offsets = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
    counts = np.maximum(lengths - n + 1, 0)
    starts = np.repeat(run_start_offsets(lengths), counts) + positions_within_runs(
        counts
    )
    characters = _build_string_array(offsets, content)
    parts = [characters.take(starts + i) for i in range(n)]
    return np.repeat(np.arange(len(words)), counts), pc.binary_join_element_wise(
        *parts, ""
    )


def _build_string_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(
        pa.string()
    )


def _training_sample(
    labelled_df: DataFrame, max_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of texts with their language index."""
    text_bytes = F.length(TEXT_COLUMN)
    totals_df = materialize(
        labelled_df.groupBy("lang")
        .agg(F.sum(text_bytes).alias("bytes"), F.count("*").alias("documents"))
        .withColumn("language", F.row_number().over(Window.orderBy("lang")) - 1)
    )
    languages = [
        row.lang for row in totals_df.orderBy("language").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has over {MAX_LANGUAGES} values, so they cannot be languages"
        )
    byte_quota = max_bytes / max(len(languages), 1)

    # Pre-sample with a safety margin to keep window partitions small, even for large languages.
    draw = F.xxhash64("doc_id", TEXT_COLUMN) / 2.0**64 + 0.5
    is_sampled = draw <= F.greatest(
        1.5 * byte_quota / totals_df.bytes, _MIN_SAMPLED_DOCUMENTS / totals_df.documents
    )
    running_window = (
        Window.partitionBy("lang")
        .orderBy(draw)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return languages, (
        labelled_df.join(F.broadcast(totals_df), "lang")
        .filter(is_sampled)
        .withColumn("bytes_before", F.sum(text_bytes).over(running_window) - text_bytes)
        .filter(F.col("bytes_before") < byte_quota)
        .select("language", TEXT_COLUMN)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches):
        words = _extract_words(decoded(chunk[TEXT_COLUMN]))
        tokens = pa.table(
            {"language": chunk["language"].take(words.owners), "code": words.codes}
        )
        counts = tokens.group_by(tokens.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        for batch in counts.to_batches():
            word = words.vocabulary.take(batch["code"])
            yield {
                "language": batch["language"],
                "word": word,
                "uses": batch["count_all"],
            }


def _with_ngrams(word_counts_df: DataFrame, max_ngram: int) -> DataFrame:
    """Return (order, feature, language, uses) counts for words and their space-padded n-grams."""
    last_start = F.length("padded") - F.col("order") + 1
    ngrams_df = (
        word_counts_df.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" ")))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(max_ngram))))
        .filter(last_start >= 1)
        .withColumn("characters", F.split("padded", ""))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn(
            "feature", F.array_join(F.slice("characters", "start", "order"), "")
        )
        .groupBy("order", "feature", "language")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("feature") != " ")
    )
    return ngrams_df.union(
        word_counts_df.select(F.lit(_WORD_FEATURE_ORDER), "word", "language", "uses")
    )


def _extract_words(texts: list[str]) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    letter_lookup = _build_letter_lookup()

    def mask_non_letters(text: str) -> str:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        return letter_lookup.take(code_points).tobytes().decode("utf-32-le")

    return split_words([mask_non_letters(text) for text in texts])


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point table that preserves letters and marks and maps the rest to a space."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = table.tobytes().decode("utf-32-le", errors="surrogatepass")
    for run in regex.finditer(r"[^\p{L}\p{M}]+", all_characters):
        table[run.start() : run.end()] = ord(" ")
    return table
