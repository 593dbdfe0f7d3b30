import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from modelkiln.llm import queries
from modelkiln.llm.components import connected_components
from modelkiln.llm.minhash import CirculantMinHash, Shingles
from modelkiln.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, random_text, read_docs
from tests.support import assert_rows_equal


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_duplicate_groups(docs, width):
    """Group near-duplicates by brute force, using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets_are_exact(width):
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + ["A b a B a\vb\fa", "É é"]
    shingles = Shingles(pa.array(["left out", *texts])[1:], width)
    sizes = [len(shingle_set(text, width)) for text in texts]
    assert (
        list(map(len, shingles.sets()))
        == [len(set(hashes)) for hashes in shingles.hashes()]
        == sizes
    )


def test_signatures_use_circular_shifts_of_one_permutation_and_estimate_jaccard():
    minhash = CirculantMinHash.draw(n_bands=200, band_rows=5, seed=1)
    hashes = np.random.default_rng(0).integers(2**64, size=1500, dtype=np.uint64)
    first, second = minhash.signatures([hashes[:1200], hashes[300:]])
    assert (first == second).mean() == pytest.approx(0.6, abs=0.05)
    permutation = minhash.shifted[: 2**20]
    positions = minhash.scatter[hashes[:1200] >> 44]
    assert [np.roll(permutation, -k)[positions].min() for k in range(9)] == first[
        :9
    ].tolist()


def test_query_matches_brute_force(spark, tiny):
    assert_rows_equal(
        queries.near_duplicates(spark, tiny),
        reference_duplicate_groups(read_docs(tiny), 2),
    )


def test_large_group_near_threshold_matches_brute_force(spark):
    base = random_text(1, 100)
    chain = [random_text(2, 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 4, step))
    texts = (
        [apply_random_edits(base, 2 + n % 5, n) for n in range(240)]
        + chain
        + [random_text(3, 30)] * 120
    )
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    expected = reference_duplicate_groups(docs, 2)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 200
    small_block_config = SimilarityConfig(shingle_words=2, block_bytes=20_000)
    assert_rows_equal(
        find_near_duplicate_groups(make_docs_df(spark, docs), small_block_config),
        expected,
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = random_text(4, 15).split()
    text_jaccard_80 = " ".join(words[:12])
    text_jaccard_73 = " ".join(words[::-1][:12])
    extra_docs = [
        (30, " ".join(words[:14])),
        (31, text_jaccard_80),
        (32, " ".join(words[::-1])),
        (33, text_jaccard_73),
    ]
    extra_docs += [(40, "A  TEXT without an\nid"), (41, "")]
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, EDGE_CASE_DOCS + extra_docs)
    )
    duplicate_of = {text_jaccard_80: 30, "a text without an id": 40}
    expected = [
        (
            doc_id,
            len(shingle_set(text, 5)),
            duplicate_of.get(text, doc_id),
            text not in duplicate_of,
        )
        for doc_id, text in EDGE_CASE_DOCS + extra_docs
    ]
    assert_rows_equal(groups_df, expected)


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = make_docs_df(spark, [*EDGE_CASE_DOCS, (50, "The same row TWICE")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_DOCS))


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_connected_components_of_sorted_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(20)] + [(150, n) for n in range(100, 200)]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).toPandas()
    components = sorted(map(sorted, labels.groupby("label").node.agg(list)))
    assert components == [list(range(21)), list(range(100, 200))]
