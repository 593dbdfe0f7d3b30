"""Word-level encoding cache for tokenizers that use standard byte-level pre-tokenization."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_REMEMBERED_BYTES = 2**26
_WORDS_PER_CALL = 8192


def contents(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated bytes and its zero-based offsets."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where splitting does not change the byte-level regex's matches.

    In ASCII, it is safe to split before a space adjacent to a visible character, and at the end of
    a run of letters.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_letter = np.pad(((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")), 1)
    at_space = (data == 0x20) & (is_visible[:-2] | is_visible[2:])
    after_letters = is_letter[:-2] & ~is_letter[1:-1] & (data < 0x80)
    return np.append(at_space | after_letters, False)


class WordCache:
    """A cache of token IDs by word, with a size limit in bytes.

    Most words in a corpus are repeats, so only cache misses are passed to ``encode_words``.
    """

    def __init__(self, encode_words: Callable[[pa.StringArray], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Texts must be non-null."""
        data, offsets = contents(texts.cast(pa.string()))
        split_mask = find_word_starts(data)
        split_mask[offsets] = True
        splits = np.flatnonzero(split_mask)
        words = to_string_array(data, splits).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(splits.searchsorted(offsets)), ids.values
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        # Evict the newest entries first, since words seen early tend to be frequent.
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        hits = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)
