"""Split texts into passages and compute a fixed-length feature vector for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.tasks import get_offsets_and_bytes
from cartlake.llm.words import (
    mix,
    ngram_hashes,
    positions_within_runs,
    run_start_offsets,
    split_words,
)

PASSAGE_WORDS = 96

_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 20
# Character classes for a word's first and last characters. All other bytes share one extra class.
_EDGE_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]{}<>",
    "#$%&*+-/=@\\^_`|~",
)
_NUM_CHAR_CLASSES = len(_EDGE_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_EDGE_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_SHAPE_TESTS = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_alpha, pc.utf8_is_alnum)

NUM_FEATURES = (
    _WORD_BUCKETS + _MAX_WORD_LENGTH + _NUM_CHAR_CLASSES**2 + 2 ** len(_SHAPE_TESTS) + 5
)


class Passages(NamedTuple):
    """A feature matrix with one row per passage, in order, and the passage count of each text."""

    features: np.ndarray
    per_text: np.ndarray

    def of_texts(self, text_indices: np.ndarray) -> "Passages":
        counts = self.per_text[text_indices]
        rows = np.repeat(
            run_start_offsets(self.per_text)[text_indices], counts
        ) + positions_within_runs(counts)
        return Passages(self.features[rows], counts)


def extract_passage_features(texts: list[str]) -> Passages:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and extract features.

    An empty text yields one passage. The features are the relative frequencies of hashed words,
    word lengths, first/last character classes and word shapes, three repetition metrics, and the
    passage and text lengths.
    """
    words = split_words(texts, lower=False)
    passage_counts = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    positions = positions_within_runs(words.per_text)
    text_ids = words.owners
    passage_ids = (
        run_start_offsets(passage_counts)[text_ids]
        + positions * passage_counts[text_ids] // words.per_text[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=passage_counts.sum())

    def histogram(bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bin_ids, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)

    hashes, (lengths, edge_classes, shapes) = words.hashes(), _orthographic_features(
        words.vocabulary
    )
    repetition_masks = (
        (hashes == np.roll(hashes, 1)) & (positions > 0),
        _is_duplicate_in_group(hashes, passage_ids),
        _is_duplicate_in_group(ngram_hashes(hashes, words.per_text, 4), text_ids),
    )
    counts = np.column_stack(
        [
            histogram(
                (hashes % np.uint64(_WORD_BUCKETS)).view(np.int64), _WORD_BUCKETS
            ),
            histogram(lengths[words.codes], _MAX_WORD_LENGTH),
            histogram(edge_classes[words.codes], _NUM_CHAR_CLASSES**2),
            histogram(shapes[words.codes], 2 ** len(_SHAPE_TESTS)),
            *(
                np.bincount(passage_ids[mask], minlength=len(sizes))
                for mask in repetition_masks
            ),
        ]
    )
    sqrt_frequencies = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    log_lengths = np.log1p([sizes, np.repeat(words.per_text, passage_counts)]).T / 2
    return Passages(
        np.hstack([sqrt_frequencies, log_lengths]).astype(np.float16), passage_counts
    )


def _orthographic_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's bin indices for length, first/last character class pair and shape."""
    offsets, content = get_offsets_and_bytes(vocabulary)
    edge_classes = (
        _BYTE_TO_CHAR_CLASS[content[offsets[:-1]]] * _NUM_CHAR_CLASSES
        + _BYTE_TO_CHAR_CLASS[content[offsets[1:] - 1]]
    )
    shape_masks = (
        predicate(vocabulary).to_numpy(zero_copy_only=False)
        for predicate in _SHAPE_TESTS
    )
    shapes = sum(mask.astype(int) << bit for bit, mask in enumerate(shape_masks))
    return (
        np.clip(pc.utf8_length(vocabulary).to_numpy(), 1, _MAX_WORD_LENGTH) - 1,
        edge_classes,
        shapes,
    )


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same group.

    Original indices are packed into the low bits of the sort keys.
    """
    index_bits = np.uint64(len(hashes).bit_length())
    keys = mix(hashes + group_ids.astype(np.uint64)) << index_bits
    sorted_keys = np.sort(keys | np.arange(len(hashes), dtype=np.uint64))
    duplicate_keys = sorted_keys[1:][
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    ]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys - (duplicate_keys >> index_bits << index_bits)] = True
    return is_duplicate
