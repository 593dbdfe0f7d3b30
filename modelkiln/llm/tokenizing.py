"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from modelkiln.llm.word_memory import (
    TOKEN_IDS_TYPE,
    WordCache,
    contents,
    to_string_array,
    find_word_starts,
)

_WORDS_PER_STRING = 64


def _supports_word_caching(definition: dict) -> bool:
    """Check that a tokenizer only splits on the standard byte-level regex and keeps every byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


class TextEncoder:
    """Encodes texts as token IDs without truncation and without adding or parsing special tokens.

    If the tokenizer supports word caching, only uncached words are passed to the library. When
    broadcast, the encoder reuses its word cache across tasks.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _supports_word_caching(json.loads(self._definition))
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_lengths = np.zeros(self.n_ids, np.int32)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Texts must be non-null."""
        return (
            self._memory.encode(texts)
            if self._by_word
            else self._through_library(texts)
        )

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark tasks already use all cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _through_library(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, concatenating them where safe to reduce per-string tokenizer overhead."""
        data, offsets = contents(words)
        split_mask = ~find_word_starts(data)[offsets]
        split_mask[::_WORDS_PER_STRING] = True
        ids = self._through_library(
            to_string_array(data, offsets[split_mask])
        ).flatten()
        token_ends = np.cumsum(self._token_lengths[ids.to_numpy()])
        return pa.ListArray.from_arrays(token_ends.searchsorted(offsets, "right"), ids)
