"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and any character that is not a letter or combining mark is treated as a word
boundary. The features are the n-grams of each word, including its two boundaries, hashed into a
fixed number of buckets, so model size depends on the number of languages rather than corpus size.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import collect_at_most
from modelkiln.llm.documents import text_or_empty
from modelkiln.llm.staging import broadcast_model, slices

UNDETERMINED = "und"

_SLICE_BYTES = 2**21
_WINDOW_CHARS = 2**16
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Unicode groups letters by script, so a *page* of 128 code points serves as a proxy for the script.
_PAGE_BITS = 7
_N_PAGES = (sys.maxunicode + 1) >> _PAGE_BITS


def _to_normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased text, with word boundaries mapped to 0."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(lookup).tolist():
        is_word_char = unicodedata.category(chr(code))[0] in "LM"
        lookup[code] = ord(chr(code).lower()[0]) if is_word_char else 0
    return lookup[codes]


class NgramWindow(NamedTuple):
    """N-gram features for one window of characters.

    ``rows`` selects the texts that overlap the window, and ``starts`` holds their offsets in it.
    For each position, ``buckets`` holds one bucket per n-gram order and ``pages`` the Unicode page.
    """

    rows: slice
    starts: np.ndarray
    buckets: np.ndarray
    pages: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of 1 to ``max_order`` characters into ``2 ** bits`` buckets.

    An additional bucket, 0, marks positions with no n-gram.
    """

    max_order: int = 4
    bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 2**self.bits + 1

    def windows(self, texts: list[str]) -> Iterator[NgramWindow]:
        """Yield the sparse count matrix of the texts in character windows of bounded size.

        A long text spans multiple windows.
        """
        stream = " " + " ".join(texts) + " " * self.max_order
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        for offset in range(0, bounds[-1], _WINDOW_CHARS):
            size = min(_WINDOW_CHARS, bounds[-1] - offset)
            codes = _to_normalized_code_points(
                stream[offset : offset + size + self.max_order]
            )
            rows = slice(
                bounds.searchsorted(offset, "right") - 1,
                bounds.searchsorted(offset + size),
            )
            starts = np.maximum(bounds[rows] - offset, 0)
            yield NgramWindow(
                rows, starts, self._buckets(codes, size), codes[:size] >> _PAGE_BITS
            )

    def _buckets(self, codes: np.ndarray, size: int) -> np.ndarray:
        is_word_char = codes > 0
        hashes = np.ones(size, np.uint32)
        buckets = np.empty((self.max_order, size), np.intp)
        for offset in range(self.max_order):
            hashes = (
                (hashes ^ (hashes >> 15)) + codes[offset : offset + size]
            ) * _FIBONACCI_HASH_MULTIPLIER
            if offset < 2:
                within_word = is_word_char[:size] | is_word_char[offset : offset + size]
            else:
                within_word = within_word & is_word_char[offset - 1 : offset - 1 + size]
            buckets[offset] = ((hashes >> (32 - self.bits)) + 1) * within_word
        return buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors by language and log probabilities by bucket and language.

    ``foreign`` is a mask by page and language, true where the language rarely uses that page.
    """

    ngrams: HashedNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    foreign: np.ndarray

    def predict(
        self, spark: SparkSession, text: Column, min_familiar: float = 0.0
    ) -> Column:
        """Return a struct of the most likely ``lang`` and its posterior probability, ``score``.

        Ties go to the language that sorts first. The result is ``und`` with a score of 0 if the
        text is null or has no letters, or if the model has no languages.

        The posterior only compares trained languages, so it can be high even for a script that
        none of them uses. The score is therefore set to 0 if the fraction of letters in a script
        used by the predicted language is below ``min_familiar``.
        """
        model_broadcast = broadcast_model(spark, self)

        @F.arrow_udf("lang string, score double")
        def identify(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": texts}) for texts in arrays)
            for batch in slices(batches, "text", _SLICE_BYTES):
                yield model_broadcast.value.identify(
                    batch["text"].fill_null("").to_pylist(), min_familiar
                )

        return identify(text)

    def identify(self, texts: list[str], min_familiar: float = 0.0) -> pa.StructArray:
        """Return the language and score of each text in a batch, as described in ``predict``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            posteriors, script_coverage = self._weigh(texts)
            best_indices = posteriors[has_letter].argmax(axis=1)
            labels[has_letter] = np.array(self.languages, object)[best_indices]
            scores[has_letter] = (posteriors * (script_coverage >= min_familiar))[
                has_letter, best_indices
            ]
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    def _weigh(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the posterior and the fraction of in-script letters per text and language."""
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        n_foreign = np.zeros_like(log_joint)
        n_letters = np.zeros(len(texts))
        for rows, starts, buckets, pages in self.ngrams.windows(texts):
            log_likelihoods = sum(
                self.log_probabilities.take(bucket_ids, axis=0)
                for bucket_ids in buckets
            )
            log_joint[rows] += np.add.reduceat(
                log_likelihoods, starts, axis=0, dtype=np.float64
            )
            is_letter = buckets[0] > 0
            is_foreign = self.foreign.take(pages, axis=0) & is_letter[:, None]
            n_foreign[rows] += np.add.reduceat(
                is_foreign, starts, axis=0, dtype=np.int32
            )
            n_letters[rows] += np.add.reduceat(is_letter, starts, dtype=np.int32)
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        script_coverage = 1 - n_foreign / np.maximum(n_letters, 1)[:, None]
        return odds / odds.sum(axis=1, keepdims=True), script_coverage


def _count_ngrams(
    ngrams: HashedNgrams, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram and page counts, keyed by flat index into the count matrix.

    The matrix has a row per bucket followed by a row per page, and a column per language.
    """
    counts_by_lang = defaultdict(
        lambda: np.zeros(ngrams.n_buckets + _N_PAGES, np.int64)
    )
    for batch in slices(batches, "text", _SLICE_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            bucket_counts, page_counts = np.split(
                counts_by_lang[lang], [ngrams.n_buckets]
            )
            for _, _, buckets, pages in ngrams.windows(texts):
                bucket_counts += np.bincount(
                    buckets.ravel(), minlength=ngrams.n_buckets
                )
                page_counts += np.bincount(
                    pages.compress(buckets[0] > 0), minlength=_N_PAGES
                )
    for lang, counts in counts_by_lang.items():
        nonzero_indices = np.flatnonzero(counts)
        cells = nonzero_indices * len(languages) + languages.index(lang)
        yield pa.record_batch({"cell": cells, "n": counts[nonzero_indices]})


def train_language_model(
    docs: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full ``text`` and the ``lang`` label of each row.

    Rows with a null ``lang`` or a null or empty text are ignored; duplicate rows count each time.
    Only the aggregated count matrix is collected to the driver. It takes 0.5 MB per language, and
    an error is raised if there are more than ``max_languages`` languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty())
    labelled = labelled.filter("lang IS NOT NULL AND text != ''")
    doc_counts = dict(
        collect_at_most(labelled.groupBy("lang").count(), max_languages, "languages")
    )
    languages = sorted(doc_counts)
    cell_counts = (
        labelled.mapInArrow(
            partial(_count_ngrams, ngrams, languages), "cell bigint, n bigint"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros((ngrams.n_buckets + _N_PAGES, len(languages)))
    totals.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    bucket_counts = totals[: ngrams.n_buckets] + smoothing
    page_counts = totals[ngrams.n_buckets :]
    log_probabilities = np.log(bucket_counts / bucket_counts[1:].sum(axis=0)).astype(
        np.float32
    )
    log_probabilities[0] = 0
    n_docs = np.array([doc_counts[lang] for lang in languages], float)
    log_priors = np.log(n_docs / n_docs.sum())
    is_foreign = page_counts <= page_counts.mean(axis=0)
    return LanguageModel(ngrams, languages, log_priors, log_probabilities, is_foreign)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    languages: Collection[str] | None = None,
    min_familiar: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages, and
    undetermined texts are always dropped. A text written mostly in a script that its predicted
    language does not use scores 0; see ``LanguageModel.predict``.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = model.predict(
        docs.sparkSession, F.col("text").cast("string"), min_familiar
    )
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )
