import re

import pytest

from modelkiln.llm import decontamination, queries
from modelkiln.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    make_docs_df,
    random_text,
    read_docs,
)
from tests.support import assert_rows_equal, read_input


def reference_contamination(docs, items):
    """Find leaks by brute force, comparing every document with every benchmark item."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def iter_shingle_sets(rows, width):
        for row_id, text in set(rows):
            words = tokenize(text)
            yield row_id, set(zip(*(words[offset:] for offset in range(width))))

    items_by_width = {
        width: list(
            iter_shingle_sets(
                [row for row in items if min(len(tokenize(row[1])), 5) == width], width
            )
        )
        for width in range(1, 6)
    }
    return [
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for width in filter(items_by_width.get, items_by_width)
        for doc_id, doc in iter_shingle_sets(docs, width)
        for item_id, item in items_by_width[width]
        if 100 * len(item & doc) >= 80 * len(item)
    ]


def make_items_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_query_matches_brute_force(spark, small):
    items = [(row["item_id"], row["text"]) for row in read_input(small, "benchmark")]
    expected = reference_contamination(read_docs(small), items)
    assert expected
    assert_rows_equal(queries.benchmark_leaks(spark, small), expected)


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(max_broadcast_rows=0)]
)
def test_finds_leaks_across_item_and_document_sizes(spark, search):
    items = [
        (n_words, random_text(n_words, n_words)) for n_words in (5, 6, 14, 54, 404)
    ]
    docs = []
    for n_words, item in items:
        threshold_words = 4 + -(-(n_words - 4) * 4 // 5)
        for padding in (0, 30, 8000):
            for n_quoted in (n_words, threshold_words, threshold_words - 1):
                quote = ",\n".join(item.upper().split()[:n_quoted])
                docs.append(
                    (
                        len(docs),
                        f"{random_text(-1, padding)} {quote}. {random_text(-2, padding)}",
                    )
                )
    expected = reference_contamination(docs, items)
    assert len(expected) == 2 * len(docs) / 3
    leaks_df = find_leaks(
        make_docs_df(spark, docs), make_items_df(spark, items), search
    )
    assert_no_python_udfs(leaks_df)
    assert_rows_equal(leaks_df, expected)


def test_shared_template_does_not_inflate_candidate_pairs(spark, monkeypatch):
    template = random_text(9999, 30)
    items = [(n, f"{template} {random_text(n, 7 + n % 30)}") for n in range(200)]
    docs = [(n, f"{random_text(1000 + n, 50)} {template}") for n in range(200)]
    docs += [
        (200 + n, f"{random_text(2000 + n, 500)} {items[n][1][:-36]}")
        for n in range(30)
    ]
    find_candidates = decontamination._candidates
    candidate_counts = []

    def spy_on_candidates(*args):
        candidates_df = find_candidates(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(decontamination, "_candidates", spy_on_candidates)
    expected = reference_contamination(docs, items)
    assert_rows_equal(
        find_leaks(make_docs_df(spark, docs), make_items_df(spark, items)), expected
    )
    assert candidate_counts == [len(expected)] == [30]


def test_template_dominated_items_match_on_template_alone(spark):
    template = random_text(9999, 44)
    items = [(n, f"{template} {random_text(n, n % 13)}") for n in range(65)]
    docs = [(n, f"{random_text(100 + n, 3000)} {template[6 * n :]}") for n in range(10)]
    expected = reference_contamination(docs, items)
    assert 0 < len(expected) < len(docs) * len(items)
    assert_rows_equal(
        find_leaks(make_docs_df(spark, docs), make_items_df(spark, items)), expected
    )


def test_finds_short_items_and_items_without_spaces(spark):
    items = [(1, "Name three primes"), (2, "水的沸点是多少"), (3, "?!")]
    docs = [
        (1, f"{random_text(1, 900)} name THREE,\nprimes."),
        (2, "请问水的沸点是多少度呢"),
    ]
    docs += [(3, "name three odd primes?!"), (4, "水的颜色")]
    leaks_df = find_leaks(make_docs_df(spark, docs), make_items_df(spark, items))
    assert_no_python_udfs(leaks_df)
    assert_rows_equal(leaks_df, [(1, 1, 1, 1, 1.0), (2, 2, 3, 3, 1.0)])


def test_handles_edge_case_documents_and_items(spark):
    docs = EDGE_CASE_DOCS + EDGE_CASE_DOCS[3:4]
    items_df = make_items_df(spark, EDGE_CASE_DOCS[:8] * 2)
    assert_rows_equal(
        find_leaks(make_docs_df(spark, docs), items_df),
        reference_contamination(docs, EDGE_CASE_DOCS[:8]),
    )
    clean_df = drop_contaminated(make_docs_df(spark, docs), items_df)
    assert clean_df.dtypes == make_docs_df(spark, []).dtypes
    contaminated = (EDGE_CASE_DOCS[3], EDGE_CASE_DOCS[5], EDGE_CASE_DOCS[7])
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in docs if row not in contaminated],
    )


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        make_docs_df(spark, []), make_items_df(spark, EDGE_CASE_DOCS[:8])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_docs_df(spark, EDGE_CASE_DOCS[:8]), make_items_df(spark, [])
        ).count()
        == 8
    )
