"""Benchmark decontamination by size-partitioned MinHash containment search.

A test item has leaked into a document if the document contains most of the item's word shingles.
Items are short and documents may be long, so Jaccard similarity is a poor signal, and no single
signature length suits all pairs. Documents and items are therefore partitioned by shingle set
size. For each pair of partitions, the containment threshold determines the minimum overlap, and
thus the signature length needed to include a shared shingle with high probability. Candidate pairs
that share a min-hash are then verified against their full shingle sets.

Test items often share a template, such as the wording of a question. Indexing it would pair each
of them with every document containing the phrase, so items are indexed by non-template shingles.

An item shorter than the shingle width is treated as a single shingle. Each such length in the
benchmark requires an additional search over document shingles of that width.

Signatures are bottom-k MinHash, the k smallest values of one hash function, so one sorted array
serves every partition. Only built-in functions are used. As long as the item signatures pass the
broadcast size check, the search shuffles only matching rows.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.frames import prepare_for_skew_join
from modelkiln.functions.columns import let
from modelkiln.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    text_or_empty,
    exclude_docs,
)
from modelkiln.llm.staging import (
    MAX_BROADCAST_ROWS,
    broadcast_staged_if_small,
    write_to_staging,
)

# Approximate ratio of the largest to the smallest set size within a size partition.
_PARTITION_RATIO = 1.25

# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\uFF66-\uFF9F"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)


def _words(text: Column) -> Column:
    """Tokenize into lowercase alphanumeric words, or single characters for unspaced scripts."""
    spaced_text = F.regexp_replace(F.lower(text), _UNSPACED_SCRIPT_PATTERN, " $0 ")
    return F.array_remove(F.split(spaced_text, r"[^\p{L}\p{M}\p{N}]+"), "")


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    An item has leaked if a document contains at least ``min_percent`` of its distinct shingles of
    ``shingle_words`` words.

    ``miss_rate`` bounds the false negative probability for a leak exactly at the threshold; leaks
    with higher containment are missed far less often. A shingle shared by at least
    ``template_items`` items is treated as template text. This affects the cost of the search, but
    not that bound or the definition of a leak.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    template_items: int = 8

    def shingles(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit hashes of the text's lowercase word shingles."""

        def hash_shingles(words: Column) -> Column:
            last_start = F.size(words) - self.shingle_words
            hashes = F.transform(
                F.sequence(F.lit(0), last_start),
                lambda start: F.xxhash64(
                    *(words[start + i] for i in range(self.shingle_words))
                ),
            )
            return F.when(last_start >= 0, hashes).otherwise(F.array())

        return F.sort_array(F.array_distinct(let(_words(text), hash_shingles)))

    def signature_length(self, partition: Column, item_partition: Column) -> Column:
        """Return the number of min-hashes needed to match ``partition`` against ``item_partition``.

        If s of at most u shingles are shared, the probability that none is among the k smallest is
        at most (1 - k / u) ** s, and at least one is always among the u - s + 1 smallest.
        """
        max_size = F.ceil(F.pow(F.lit(_PARTITION_RATIO), partition + 1))
        min_overlap = F.floor(F.pow(F.lit(_PARTITION_RATIO), item_partition))
        k_for_miss_rate = F.ceil(
            max_size * (1 - F.pow(F.lit(self.miss_rate), 1 / min_overlap))
        )
        return F.greatest(
            F.least(k_for_miss_rate, max_size - min_overlap + 1), F.lit(0)
        ).cast("int")


def _get_size_partition(size: Column) -> Column:
    return F.floor(F.log(_PARTITION_RATIO, F.greatest(size, F.lit(1))))


def _index(items: DataFrame, search: ContainmentConfig) -> DataFrame:
    """Build the item min-hash index, partitioned by the minimum overlap a leak must have.

    A leak may omit up to ``spare`` of an item's shingles, so its overlap with any larger subset is
    at least the subset size minus ``spare``. The indexed subset is the non-template shingles,
    padded with the rarest template shingles if there are too few.
    """
    item_hashes = items.select("item", F.explode("item_shingles").alias("hash"))
    hash_counts = item_hashes.groupBy("hash").agg(F.count("*").alias("n_items"))
    min_shared = F.greatest(F.ceil(F.count("*") * search.min_percent / 100), F.lit(1))
    size = F.col("size")
    max_missing = F.col("spare")
    item_partition = F.col("item_partition")
    rarest_hashes = F.sort_array(F.slice("by_rarity.hash", 1, size))
    signature = F.slice(
        rarest_hashes,
        1,
        search.signature_length(_get_size_partition(size), item_partition),
    )
    return write_to_staging(
        item_hashes.join(prepare_for_skew_join(hash_counts), "hash")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_items", "hash"))).alias(
                "by_rarity"
            ),
            F.count_if(F.col("n_items") < search.template_items).alias("n_own"),
            (F.count("*") - min_shared).alias("spare"),
        )
        .withColumn("size", F.greatest("n_own", max_missing + 1).cast("int"))
        .withColumn("item_partition", _get_size_partition(size - max_missing))
        .select("item", "item_partition", F.explode(signature).alias("hash"))
    )


def _candidates(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """Return document-item pairs sharing a min-hash within their partitions' signature lengths."""
    shingles = F.col("shingles")
    partition = F.col("partition")
    index = _index(items, search)
    item_partition = F.col("item_partition")
    # The partition with the smallest overlap requires the longest signatures.
    min_item_partition = index.agg(F.min(item_partition)).first()[0] or 0
    signature = F.slice(
        shingles, 1, search.signature_length(partition, F.lit(min_item_partition))
    )
    return (
        docs.select(
            *DOC_KEY_COLUMNS, search.shingles(text_or_empty()).alias("shingles")
        )
        .withColumn("partition", _get_size_partition(F.size(shingles)))
        .select(
            *DOC_KEY_COLUMNS,
            "partition",
            F.posexplode(signature).alias("position", "hash")
        )
        .join(broadcast_staged_if_small(index, search.max_broadcast_rows), "hash")
        .filter(F.col("position") < search.signature_length(partition, item_partition))
        .select(*DOC_KEY_COLUMNS, "item")
        .distinct()
    )


def _find_leaks_for_width(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentConfig
) -> DataFrame:
    docs = with_doc_key(docs)
    items = write_to_staging(
        benchmark.select("item_id", text_or_empty())
        .distinct()
        .select(
            "item_id",
            F.monotonically_increasing_id().alias("item"),
            search.shingles(F.col("text")).alias("item_shingles"),
        )
    )
    candidates = write_to_staging(_candidates(docs, items, search))
    candidate_docs = (
        docs.join(
            broadcast_staged_if_small(candidates, search.max_broadcast_rows),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        .select(*DOC_KEY_COLUMNS, "doc_id", "text")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select(
            *DOC_KEY_COLUMNS, "doc_id", search.shingles(F.col("text")).alias("shingles")
        )
    )
    return (
        candidates.join(items, "item")
        .join(candidate_docs, DOC_KEY_COLUMNS)
        .withColumn("n_shared", F.size(F.array_intersect("shingles", "item_shingles")))
        .withColumn("n_shingles", F.size("item_shingles"))
        .filter(
            F.col("n_shared") * 100.0 >= F.col("n_shingles") * float(search.min_percent)
        )
    )


def _find_leaks_across_widths(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """Search for every item with at least one word, capping shingle width at its word count."""
    item_width = F.least(F.size(_words(text_or_empty())), F.lit(search.shingle_words))
    widths = sorted(
        width
        for (width,) in benchmark.select(item_width).distinct().collect()
        if width > 0
    )
    leak_dfs = (
        _find_leaks_for_width(
            docs,
            benchmark.filter(item_width == width),
            replace(search, shingle_words=width),
        )
        for width in widths or [search.shingle_words]
    )
    return reduce(lambda acc, df: acc.unionByName(df), leak_dfs)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row for each pair of a document and a ``benchmark`` item that leaked into it.

    The columns are ``doc_id``, ``item_id``, ``n_shingles`` (the item's shingle count), ``n_shared``
    (how many of those are in the document) and ``containment`` (``n_shared / n_shingles``).

    Texts of any length are tokenized in full into runs of letters and digits, ignoring case,
    punctuation and line breaks; in scripts without spaces, each character is a word. An item
    shorter than one shingle matches wherever all its words appear consecutively, so an item
    consisting of one common word matches many documents.

    Documents and items whose text is null or has no words never match. Null ids are reported as
    null, rows are deduplicated by id and text, and other columns are ignored. An empty input
    produces an empty result.
    """
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    leaks = _find_leaks_across_widths(docs, benchmark, search)
    return leaks.select("doc_id", "item_id", "n_shingles", "n_shared", containment)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    return exclude_docs(docs, _find_leaks_across_widths(docs, benchmark, search))
