"""Bags (multisets) of word shingles and their exact weighted Jaccard similarity.

A shingle's weight is its occurrence count. The similarity of two bags is the sum of the per-shingle
minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cartlake.llm.words import (
    GOLDEN_GAMMA,
    ngram_hashes,
    positions_within_runs,
    split_words,
)

_MATRIX_CELLS = 1 << 22


class ShingleBags(NamedTuple):
    """The distinct shingles of each text as 64-bit hashes with weights, ordered by text index."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    texts: int

    def occurrences(self) -> list[np.ndarray]:
        """Expand each bag into a set with a distinct element for each shingle occurrence.

        The unweighted Jaccard similarity of these sets equals the weighted similarity of the bags.
        """
        occurrence_indices = positions_within_runs(self.weights).view(np.uint64)
        elements = (
            np.repeat(self.shingles, self.weights) + occurrence_indices * GOLDEN_GAMMA
        )
        sizes = np.bincount(self.owners, self.weights, self.texts).astype(int)
        return np.split(elements.view(np.int64), np.cumsum(sizes)[:-1])


def shingle_bags(texts: list[str], shingle_size: int) -> ShingleBags:
    """Build bags of lowercase shingles. A text with too few words, or none, yields one shingle."""
    words = split_words(texts)
    hashes = ngram_hashes(words.hashes(), words.per_text, shingle_size)
    bags = [
        (
            np.sort(ngrams[min(shingle_size, len(ngrams)) - 1 :])
            if len(ngrams)
            else np.zeros(1, np.uint64)
        )
        for ngrams in np.split(hashes, np.cumsum(words.per_text)[:-1])
    ]
    shingles = np.concatenate(bags)
    text_ids = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    is_run_start = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = np.flatnonzero(np.append(True, is_run_start))
    return ShingleBags(
        text_ids[starts],
        shingles[starts],
        np.diff(starts, append=len(text_ids)),
        len(texts),
    )


def are_similar(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking (left, right) pairs with Jaccard similarity >= `threshold`."""
    sets = [*left, *right]
    sizes = np.array([len(elements) for elements in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    distinct, element_ids = np.unique(np.concatenate(sets), return_inverse=True)
    present_by_side = np.zeros((2, len(distinct)), bool)
    present_by_side[(rows >= len(left)).astype(int), element_ids] = True
    in_both = present_by_side.all(axis=0)

    # Multiply the incidence matrices in column blocks, using only elements present on both sides.
    rows = rows[in_both[element_ids]]
    columns = (np.cumsum(in_both) - 1)[element_ids[in_both[element_ids]]]
    intersection = np.zeros((len(left), len(right)))
    block_width = max(min(_MATRIX_CELLS // len(sets), in_both.sum()), 1)
    for start in range(0, in_both.sum(), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection += incidence[: len(left)] @ incidence[len(left) :].T
    return (
        intersection / (sizes[: len(left), None] + sizes[len(left) :] - intersection)
        >= threshold
    )
