"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Identical texts form one *node*, and nodes whose signatures match in a band share a *bucket*.
Buckets are never capped or expanded into pairs. Edges are verified in two passes:

1. Compare each node with at most two *pivots*, where a pivot is the smallest node in one of its
   buckets. This connects a group of close duplicates of any size in linear time.
2. Skip buckets whose nodes are already in one connected component. In each remaining bucket,
   compare the *unmatched* nodes (those outside its largest component, flagged ``stray``) with all
   of its nodes, so that no match is missed.

Both passes run in *tiles* of bounded byte size, each of which returns only a spanning forest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkiln.frames import prepare_for_skew_join
from modelkiln.llm.components import compose_labels, connected_components, relabel
from modelkiln.llm.documents import DOC_KEY_COLUMNS, digest, with_doc_key, text_or_empty
from modelkiln.llm.minhash import CirculantMinHash, Shingles, factorize
from modelkiln.llm.staging import (
    broadcast_staged_if_small,
    write_to_staging,
    broadcast_model,
    slices,
)

_SLICE_BYTES = 2**21
_ROW_BYTES = 256

_SIGNATURE_SCHEMA = (
    "doc bigint, variant bigint, doc_id bigint, digest binary, "
    "n_shingles bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if their shingles of ``shingle_words`` words have a Jaccard similarity of at
    least ``min_percent``. With the default bands, the false negative rate is five in a million at
    exactly 80% similarity, and below one in a hundred million at 85%. A tile holds about twice
    ``block_bytes`` of text.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 40
    band_rows: int = 6
    seed: int = 42
    block_bytes: int = 2**21


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, text digest, distinct shingle count and LSH buckets."""
    minhash = CirculantMinHash.draw(config.n_bands, config.band_rows, config.seed)
    minhash_broadcast = broadcast_model(docs.sparkSession, minhash)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            shingles = Shingles(batch["text"], config.shingle_words)
            sizes = pa.array(map(len, shingles.sets()), pa.int64())
            buckets = pa.array(
                list(minhash_broadcast.value.band_keys(shingles.hashes()))
            )
            output_batch = batch.drop_columns("text").append_column("n_shingles", sizes)
            yield output_batch.append_column("buckets", buckets)

    return write_to_staging(docs.mapInArrow(hash_batches, _SIGNATURE_SCHEMA))


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Match a tile's probes to its targets by exact Jaccard and return edges between labels."""
    shingle_sets = Shingles(tile["text"].combine_chunks(), config.shingle_words).sets()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_sets = np.split(
        factorize(np.concatenate(shingle_sets)), np.cumsum(sizes)[:-1]
    )
    targets = np.flatnonzero(tile["target"].to_numpy())
    target_shingles = np.concatenate([shingle_sets[target] for target in targets])
    target_starts = np.cumsum(sizes[targets]) - sizes[targets]

    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    probe_mask = np.zeros(sizes.sum(), np.int32)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        if (labels[targets] == labels[probe]).all():
            continue
        probe_mask[shingle_sets[probe]] = 1
        intersection = np.add.reduceat(
            probe_mask.take(target_shingles), target_starts, dtype=np.int32
        )
        probe_mask[shingle_sets[probe]] = 0
        union = sizes[probe] + sizes[targets] - intersection
        matches = targets[
            100 * intersection.astype(np.int64) >= config.min_percent * union
        ]
        labels_to_merge = np.append(labels[matches], labels[probe])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"a": initial_labels, "b": labels}).filter(initial_labels != labels)


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify the candidates in each tile and return the connected components of their labels."""
    grouped = tiles.select("tile", "label", "text", "probe", "target").groupBy("tile")
    edges = grouped.applyInArrow(
        lambda tile: _find_spanning_edges(tile, config), "a bigint, b bigint"
    )
    return connected_components(edges)


def _with_block_salt(
    texts: DataFrame, keys: Sequence[str], block_bytes: int
) -> DataFrame:
    """Add a salted ``block`` key that splits each group into blocks of about ``block_bytes``."""
    n_blocks = F.ceil(F.sum(F.octet_length("text") + _ROW_BYTES) / block_bytes)
    block_counts = texts.groupBy(*keys).agg(n_blocks.alias("n_blocks"))
    block = F.xxhash64(*keys, F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    return texts.join(prepare_for_skew_join(block_counts), list(keys)).withColumn(
        "block", block
    )


def _link_to_pivots(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare each pivot with the nodes assigned to it, one block at a time."""
    candidates = texts.select("node", "text", F.explode("pivots").alias("pivot"))
    candidates = _with_block_salt(
        candidates.filter("node != pivot"), ["pivot"], config.block_bytes
    )
    candidates = write_to_staging(candidates.select("block", "pivot", "node", "text"))
    pivots = (
        candidates.select("block", F.col("pivot").alias("node"))
        .distinct()
        .join(texts, "node")
    )
    columns = ["block AS tile", "node AS label", "text"]
    probes = pivots.selectExpr(*columns, "true AS probe", "false AS target")
    targets = candidates.selectExpr(*columns, "false AS probe", "true AS target")
    return _verify_candidates(probes.union(targets), config)


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components."""
    labelled = relabel(members.withColumn("label", F.col("node")), "label", labels)
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    is_unmatched = (F.col("label") != F.col("largest")).alias("stray")
    joined = labelled.join(prepare_for_skew_join(unresolved_buckets), "bucket")
    return write_to_staging(
        joined.select("bucket", "node", "pivot", "label", is_unmatched)
    )


def _link_unmatched_nodes(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare unmatched nodes with all nodes in their buckets, one pair of blocks at a time.

    Nodes are blocked by their smallest pivot, so a pair that collides in many bands is still
    compared once. A tile includes only the nodes from its two blocks that share a bucket.
    """
    blocking_keys = unresolved.groupBy("node", "label").agg(
        F.min("pivot").alias("home"), F.max("stray").alias("ever_stray")
    )
    salted_nodes = _with_block_salt(
        blocking_keys.join(texts, "node"), ["home", "ever_stray"], config.block_bytes
    )
    salted_nodes = write_to_staging(
        salted_nodes.select("node", "label", "text", "block")
    )
    bucket_blocks = (
        unresolved.join(salted_nodes.select("node", "block"), "node")
        .groupBy("bucket", "block", "stray")
        .agg(F.collect_list("node").alias("nodes"))
    )
    unmatched_blocks = bucket_blocks.filter("stray").selectExpr(
        "bucket", "block AS stray_block", "nodes AS strays"
    )
    block_pairs = (
        unmatched_blocks.join(bucket_blocks, "bucket")
        .filter("NOT stray OR stray_block <= block")
        .groupBy(F.xxhash64("stray_block", "block").alias("tile"))
        .agg(
            F.array_distinct(F.flatten(F.collect_set("strays"))).alias("probes"),
            F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("targets"),
        )
    )
    node_roles = F.transform(
        F.array_union("probes", "targets"),
        lambda node: F.struct(
            node.alias("node"),
            F.array_contains("probes", node).alias("probe"),
            F.array_contains("targets", node).alias("target"),
        ),
    )
    return _verify_candidates(
        block_pairs.select("tile", F.inline(node_roles)).join(salted_nodes, "node"),
        config,
    )


def _label_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a component label for each node that matches at least one other node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    members = write_to_staging(
        node_buckets.join(
            prepare_for_skew_join(pivots.filter("n > 1").drop("n")), "bucket"
        )
    )

    # The smallest pivot may be an outlier; the most frequent one is likely a near-duplicate.
    selected_pivots = F.array_distinct(
        F.array(F.min("pivot"), F.mode("pivot", deterministic=True))
    )
    candidates = members.groupBy("node").agg(selected_pivots.alias("pivots"))
    candidates = write_to_staging(
        candidates.join(nodes.select("node", "digest"), "node")
    )
    texts = docs.join(broadcast_staged_if_small(candidates), "digest").select(
        "node", "pivots", "text"
    )
    texts = write_to_staging(texts.dropDuplicates(["node"]))

    labels = _link_to_pivots(texts, config)
    unresolved = _find_unresolved_members(members, labels)
    if unresolved.isEmpty():
        return labels
    return compose_labels(labels, _link_unmatched_nodes(unresolved, texts, config))


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and group representative (``first``)."""
    docs = with_doc_key(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", digest("text").alias("digest"), text_or_empty()
    )
    signatures = _compute_signatures(docs, config)
    doc_ref = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    nodes = write_to_staging(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(doc_ref).alias("first"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labels = _label_nodes(docs, nodes, config)
    labelled = relabel(
        nodes.selectExpr("digest", "first", "node AS label"), "label", labels
    )
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    groups_by_digest = labelled.drop("first").join(
        prepare_for_skew_join(representatives), "label"
    )
    return signatures.join(groups_by_digest, "digest", "left").select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        F.coalesce("first", doc_ref).alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Full texts of any length are compared, as described in ``Shingles``.
    Null, empty and whitespace-only texts never match. Null ids sort last. Rows that share an id are
    each evaluated on their own text, and duplicate input rows each produce an output row.
    Other columns are ignored, and an empty input gives an empty result.
    """
    component_id = F.col("first.doc_id")
    is_representative = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    groups = _assign_groups(docs, config)
    return groups.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    Ties on id are broken by a hash of the text. If both id and text are equal, an arbitrary row
    is kept.
    """
    representatives = _assign_groups(docs, config).filter(
        "first.doc = doc AND first.variant = variant"
    )
    distinct_docs = (
        with_doc_key(docs)
        .select(*DOC_KEY_COLUMNS, "row")
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    return distinct_docs.join(
        write_to_staging(representatives.select(*DOC_KEY_COLUMNS).distinct()),
        DOC_KEY_COLUMNS,
        "left_semi",
    ).select("row.*")
