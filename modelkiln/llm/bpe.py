"""Byte-level BPE as a reduction over a monoid of token sequences.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Two encodings can therefore be joined by re-encoding a window around the boundary:
once the window's outermost tokens are unchanged, every adjacent pair is known to be valid, and
nothing outside the window can change. This join is associative, so text is encoded by recursively
splitting it in half and joining the results. Repeated halves are memoized.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkiln.llm.documents import text_or_empty
from modelkiln.llm.staging import broadcast_model, slices
from modelkiln.llm.word_memory import WordCache

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

_SLICE_BYTES = 2**22
_MAX_CACHE_ENTRIES = 2**17
_MAX_CACHED_LENGTH = 32
_LEAF_TOKENS = 1024

Tokens = tuple[int, ...]


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Codec:
    """BPE encoder and decoder with bounded caches for words, substrings and merge windows."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ranks = vocabulary.ranks
        self._bytes_of = {
            rank: token for token, rank in self._ranks.items()
        }.__getitem__
        self._split = regex.compile(vocabulary.pattern).findall
        self._words = (
            WordCache(self._encode_each)
            if vocabulary.pattern == SPLIT_PATTERN
            else None
        )
        self._reduce_short = lru_cache(_MAX_CACHE_ENTRIES)(self._reduce)
        self._merge_short = lru_cache(_MAX_CACHE_ENTRIES)(self._merge)

    def __reduce__(self) -> tuple:
        return Codec, (self._vocabulary,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Texts must not be null."""
        return self._words.encode(texts) if self._words else self._encode_each(texts)

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes by recursively concatenating short chunks."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self._bytes_of, ids))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left or right
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            merged = (
                self._merge_short if len(window) <= _MAX_CACHED_LENGTH else self._merge
            )(window)
            if merged == window:
                return left + right
            left_stable = n_left >= len(left) or merged[0] == window[0]
            right_stable = n_right >= len(right) or merged[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + merged + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for piece in map(str.encode, self._split(text)):
                ids.extend(
                    (self._ranks[piece],)
                    if piece in self._ranks
                    else self._reduce(piece)
                )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids))

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        reduce = self._reduce_short if len(data) <= _MAX_CACHED_LENGTH else self._reduce
        middle = len(data) // 2
        return self.join(reduce(data[:middle]), reduce(data[middle:]))

    def _merge(self, window: Tokens) -> Tokens:
        """Apply standard BPE to one window by repeatedly merging the leftmost lowest-rank pair."""
        data = self.decode(window)
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pairs = [(get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            for lo, split, hi in ((starts[start], start, end), (start, end, ends[end])):
                if (
                    lo >= 0
                    and hi <= size
                    and (rank := get_rank(data[lo:hi])) is not None
                ):
                    heapq.heappush(heap, (rank, lo, split, hi))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends[:size]) if end]
        )


def _encode_batches(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        )


def _decode_batches(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def try_decode(ids: pa.ListScalar) -> bytes | None:
        try:
            return (
                codec.decode(np.asarray(ids.values).tolist()) if ids.is_valid else b""
            )
        except KeyError:
            return None

    for batch in batches:
        yield batch.append_column(
            "decoded", pa.array(map(try_decode, batch["ids"]), pa.binary())
        )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of every row, including duplicates, returning ``doc_id`` and ``ids``.

    Each match of the split pattern is encoded independently, regardless of length, and there are no
    special tokens. A null or empty text produces no token ids. Other columns are ignored.
    """
    codec_bc = broadcast_model(docs.sparkSession, Codec(vocabulary))
    return _texts(docs).mapInArrow(
        lambda batches: _encode_batches(codec_bc.value, batches), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    codec_bc = broadcast_model(encoded_df.sparkSession, Codec(vocabulary))
    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        lambda batches: _decode_batches(codec_bc.value, batches), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in one pass, so token ids are serialized to the JVM only once."""
    codec_bc = broadcast_model(docs.sparkSession, Codec(vocabulary))

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(codec_bc.value, _encode_batches(codec_bc.value, batches))

    return _texts(docs).mapInArrow(encode_and_decode, _DECODED_SCHEMA)
