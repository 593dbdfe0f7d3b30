"""Word shingles and circulant MinHash signatures for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """Shingles of ``width`` words for a batch of texts.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        n_words = np.bincount(text_indices, minlength=len(texts))

        # Pack all texts into one array, each followed by zero padding, which matches no word id.
        self._width = width
        self._vocabulary = words.dictionary
        self._words = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.int64)
        self._words[np.arange(len(text_indices)) + text_indices * width] = (
            words.indices.to_numpy() + 1
        )
        starts = np.cumsum(n_words + width) - n_words - width
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        self._spans = list(map(slice, starts.tolist(), (starts + n_shingles).tolist()))

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as ids that are collision-free within this batch."""
        base = len(self._vocabulary) + 1
        shingle_ids = np.zeros(len(self._words) - self._width, np.int64)
        for offset in range(self._width):
            if (int(shingle_ids.max(initial=0)) + 1) * base >= 2**63:
                shingle_ids = factorize(shingle_ids)
            shingle_ids = (
                shingle_ids * base + self._words[offset : offset + len(shingle_ids)]
            )
        sorted_ids = (np.sort(shingle_ids[span]) for span in self._spans)
        return [
            np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]])
            for ids in sorted_ids
        ]

    def hashes(self) -> list[np.ndarray]:
        """Return each text's shingles as 64-bit hashes that are stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self._vocabulary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.array([0, *vocab_hashes], np.uint64)[self._words]
        hashes = np.zeros(len(word_hashes) - self._width, np.uint64)
        for offset in range(self._width):
            hashes = (
                hashes ^ (hashes >> 32) ^ word_hashes[offset : offset + len(hashes)]
            ) * _ODD_MULTIPLIER
        return [hashes[span] for span in self._spans]


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as consecutive integers starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which uses two permutations instead of one per coordinate.

    ``scatter`` is the initial permutation, which removes any structure in the sets. Coordinate k is
    the minimum of ``shifted``, circularly shifted by k, over the permuted positions, so a single
    contiguous read per shingle covers all coordinates. ``mixers`` holds one row of multipliers per
    band, used to hash the band's coordinates into a single key.
    """

    scatter: np.ndarray
    shifted: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, n_bands: int, band_rows: int, seed: int) -> "CirculantMinHash":
        """Generate the two random permutations, which take 8 MB regardless of signature length."""
        rng = np.random.default_rng(seed)
        initial_perm, circulant_perm = (
            rng.permutation(2**_UNIVERSE_BITS).astype(np.int32) for _ in "12"
        )
        multipliers = rng.integers(
            2**64, size=(n_bands, band_rows), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            initial_perm,
            np.concatenate([circulant_perm, circulant_perm[: multipliers.size - 1]]),
            multipliers,
        )

    def signatures(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per text from its shingle hashes."""
        rotations = sliding_window_view(self.shifted, self.mixers.size)
        signatures = np.full(
            (len(hashes), self.mixers.size), 2**_UNIVERSE_BITS, np.int32
        )
        for signature, shingle_hashes in zip(signatures, hashes):
            positions = self.scatter[shingle_hashes >> (64 - _UNIVERSE_BITS)]
            for offset in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                batch_min = rotations[
                    positions[offset : offset + _SHINGLE_BATCH_SIZE]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def band_keys(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Return a row per text with one LSH key per band; keys differ across bands."""
        bands = (
            self.signatures(hashes).astype(np.uint64).reshape(-1, *self.mixers.shape)
        )
        return ((bands + 1) * self.mixers).sum(axis=2).view(np.int64)
