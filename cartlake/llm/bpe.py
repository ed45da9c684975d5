"""Linear-time byte-level BPE that produces the same tokens as standard rank-ordered merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding just the pair's bytes yields those two tokens. Each piece is therefore
encoded by greedily taking the longest token compatible with the previous one, and backtracking
when there is none. Each prefix has a unique encoding, so no position is reached twice.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton matches strings.
Encoding and decoding require no shuffle; only the vocabulary is broadcast.
"""

import base64
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.tasks import (
    TEXT_COLUMN,
    split_by_size,
    map_texts,
    get_offsets_and_bytes,
    ship_library,
)
from cartlake.sources import files

# Pre-tokenize into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PIECE = regex.compile(SPLIT_PATTERN)

# Letters and digits added after Unicode 16. They are treated as symbols to match tiktoken.
_AFTER_UNICODE_16 = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F"
    r"\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F"
    r"\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)

# Byte lookup tables: ASCII letters, other ASCII, and bytes that cannot start whitespace.
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_OTHER = ~_IS_LETTER & (np.arange(256) < 128)
_IS_VISIBLE = (np.arange(256) > 32) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

# Per-worker cache limits. They never affect the output.
_REMEMBERED_SEGMENTS = 600_000
_REMEMBERED_PAIRS = 500_000
_MAX_CACHED_SEGMENT_BYTES = 32


class Tokenizer:
    """BPE tokenizer loaded from a rank file with one base64 token and its id per line."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ranks = parse_ranks(files.read_bytes(spark, path))
        if sum(len(token) == 1 for token in ranks) < 256:
            raise ValueError(f"{path} does not have a token for every byte")
        ship_library(spark)
        self._vocabulary = spark.sparkContext.broadcast(_Vocabulary(ranks))

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        round_trip: bool = False,
    ) -> DataFrame:
        """Return the `keep` columns and the token_ids of each row's `text`, without special tokens.

        `round_trip` also decodes the ids into a `decoded` column in the same pass. Texts are not
        truncated, and null or empty texts produce no ids. Duplicate rows are preserved, new columns
        overwrite existing ones of the same name, and empty input produces empty output.
        """
        vocabulary = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> dict:
            ids = vocabulary.value.encoder.encode(batch[TEXT_COLUMN])
            decoded = vocabulary.value.decode(ids) if round_trip else None
            return {"token_ids": ids, "decoded": decoded}

        schema = (
            "token_ids array<int>, decoded binary"
            if round_trip
            else "token_ids array<int>"
        )
        return map_texts(docs, "text", encode_batch, schema, keep)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if the list is null or contains an unknown id."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = split_by_size(id_lists, id_lists.value_lengths().fill_null(0))
            return pa.concat_arrays(map(vocabulary.value.decode, chunks))

        return decode(ids)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(slots=True, eq=False)
class _Token:
    text: str
    length: int
    packed: bytes
    shorter: "_Token | None"
    compatible: dict["_Token", bool]


class _SegmentCache:
    """Cache of packed ids for recent short segments, using flat arrays instead of Python objects.

    Hashes can collide, so a segment's bytes are compared before its cached ids are used.
    """

    def __init__(self) -> None:
        self._forget()

    def __len__(self) -> int:
        return len(self._segments) - 1

    def look_up(self, segments: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the packed ids of each segment, calling `encode` on cache misses."""
        keys = segments.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, keys), np.int64) % len(self._places)
        indices = self._places[slots]
        is_miss = pc.not_equal(self._segments.take(indices), segments).to_numpy(
            zero_copy_only=False
        )
        new_ids = pa.array(list(map(encode, keys[is_miss])), pa.large_binary())
        ids = pc.replace_with_mask(self._ids.take(indices), is_miss, new_ids)

        is_cacheable = (
            pc.binary_length(segments).to_numpy() <= _MAX_CACHED_SEGMENT_BYTES
        )
        to_insert = np.flatnonzero(is_miss & is_cacheable)[:_REMEMBERED_SEGMENTS]
        if len(self) + len(to_insert) > _REMEMBERED_SEGMENTS:
            self._forget()
        self._places[slots[to_insert]] = len(self._segments) + np.arange(len(to_insert))
        self._segments = pa.concat_arrays([self._segments, segments.take(to_insert)])
        self._ids = pa.concat_arrays([self._ids, ids.take(to_insert)])
        return ids

    def _forget(self) -> None:
        # Unused slots point to a sentinel: the empty segment, which has no ids.
        self._places = np.zeros(4 * _REMEMBERED_SEGMENTS, np.int32)
        self._segments = self._ids = pa.array([b""], pa.large_binary())


class Encoder:
    """BPE encoder for batches of texts. `len()` returns the number of cached segments."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        tokens: dict[str, _Token] = {}
        for text in sorted(self._ranks):
            prefix_token = tokens.get(self._longest_proper_prefix(text))
            packed_id = array("i", [self._ranks[text]]).tobytes()
            tokens[text] = _Token(text, len(text), packed_id, prefix_token, {})
            self._automaton.add_word(text, tokens[text])
        self._automaton.make_automaton()
        self._tokens = tokens
        self._known_pairs = 0
        self._recent = _SegmentCache()

    def __len__(self) -> int:
        return len(self._recent)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts to token ids, looking up each distinct segment once per batch."""
        segments, text_boundaries = _segments(texts)
        distinct = segments.dictionary_encode()
        packed_ids = self._recent.look_up(distinct.dictionary, self._encode_segment)
        offsets, ids = get_offsets_and_bytes(packed_ids.take(distinct.indices))
        return pa.ListArray.from_arrays(
            offsets[text_boundaries] // 4, ids.view(np.int32)
        )

    def _encode_segment(self, segment: bytes) -> bytes:
        return b"".join(
            map(self._encode_piece, _pieces(segment.decode(errors="replace")))
        )

    def _encode_piece(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        if exact_match := self._tokens.get(piece):
            return exact_match.packed
        longest_matches = [None] * (len(piece) + 1)
        for last_index, token in self._automaton.iter(piece):
            longest_matches[last_index + 1 - token.length] = token

        stack, position, end, token = [], 0, len(piece), longest_matches[0]
        while position < end:
            if token is None:
                token = stack.pop()
                position -= token.length
                token = token.shorter
                continue
            is_compatible = stack[-1].compatible.get(token) if stack else True
            if is_compatible or (
                is_compatible is None and self._learn_pair(stack[-1], token)
            ):
                stack.append(token)
                position += token.length
                token = longest_matches[position]
            else:
                token = token.shorter
        return b"".join([token.packed for token in stack])

    def _learn_pair(self, left: _Token, right: _Token) -> bool:
        self._known_pairs += 1
        if self._known_pairs % _REMEMBERED_PAIRS == 0:
            for token in self._tokens.values():
                token.compatible.clear()
        left.compatible[right] = self._survive_merging(left.text, right.text)
        return left.compatible[right]

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next(filter(self._ranks.__contains__, prefixes), "")

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether rank-ordered merging of two tokens' bytes yields the same two tokens."""
        parts = list(left + right)
        get_rank = self._ranks.get
        ranks = [get_rank(a + b, inf) for a, b in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts == [left, right]


def _pieces(text: str) -> list[str]:
    """Pre-tokenize text with the split pattern, classifying letters and digits per Unicode 16."""
    if text.isascii() or not _AFTER_UNICODE_16.search(text):
        return _PIECE.findall(text)
    masked_text = _AFTER_UNICODE_16.sub("?", text)
    return [text[piece.start() : piece.end()] for piece in _PIECE.finditer(masked_text)]


def _segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at byte-detectable piece boundaries; return the segments and per-text offsets.

    Splits occur between a letter and other ASCII, and before a space preceding a visible character.
    """
    text_offsets, content = get_offsets_and_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[content[:-1]] & _IS_OTHER[content[1:]]
    is_boundary[:-2] |= (content[:-1] == ord(" ")) & _IS_VISIBLE[content[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments, np.searchsorted(offsets, text_offsets)


@dataclass
class _Vocabulary:
    """Broadcast vocabulary. Lookup tables are built once per worker and released with it."""

    ranks: dict[bytes, int]

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )
