"""Vectorized word tokenization and hashing over flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """A batch's words in order, each with a text index (`owners`) and vocabulary index (`codes`)."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and machines."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: list[str], lower: bool = True) -> TokenizedTexts:
    """Tokenize texts on whitespace."""
    strings = pa.array(texts, pa.large_string())
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(strings) if lower else strings)
    is_nonempty = pc.not_equal(pc.binary_length(tokens.values), 0)
    text_ids = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    encoded = tokens.values.filter(is_nonempty).dictionary_encode()
    word_counts = np.bincount(text_ids, minlength=len(texts))
    return TokenizedTexts(
        text_ids, encoded.indices.to_numpy(), encoded.dictionary, word_counts
    )


def ngram_hashes(hashes: np.ndarray, word_counts: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word, truncating n-grams at the start of each text."""
    positions = positions_within_runs(word_counts)
    combined = hashes
    for lag in range(1, n):
        combined = combined * GOLDEN_GAMMA + np.roll(hashes, lag) * (positions >= lag)
    return mix(combined)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def run_start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, e.g. lengths [2, 3] give [0, 2]."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(run_start_offsets(lengths), lengths)
