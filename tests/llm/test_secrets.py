import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from modelkiln.llm import queries, secrets
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    make_docs_df,
    read_docs,
)
from tests.support import assert_rows_equal

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def fake_credential(alphabet, length, seed=0):
    """Generate a fake credential. All credentials in this file are synthetic."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(pattern_index for _, pattern_index, _ in spans)
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_known_patterns_match_reference_regexes(spark, small, tmp_path):
    digits = fake_credential("0123456789abcdef", 24)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        ":",
        " = ",
        '"',
        "😀",
        " ",
        "\n",
        "abcde",
        "f",
        digits,
    ]
    fragments += ["AKIA", "B" * 15, "7", digits[1:]]
    docs = (
        read_docs(small)
        + EDGE_CASE_DOCS
        + [(-n, fake_credential(fragments, 60, n)) for n in range(10, 150)]
    )
    docs += [(-1, "token: token: abcdefg"), (-2, f"é {digits} secret=abcdef " * 3000)]
    make_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.document_secrets(spark, str(tmp_path))
    assert_no_python_udfs(report_df)
    assert_rows_equal(report_df.drop("spans"), [reference_report(*doc) for doc in docs])


@pytest.mark.parametrize("window", [1, 4, 20])
def test_incremental_entropy_matches_brute_force(spark, window):
    def compute_entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    values = [
        fake_credential(string.ascii_letters[: 1 + n % 40], 20 + n, n)
        for n in range(60)
    ]
    docs_df = make_docs_df(spark, list(enumerate(values)))
    expected = [
        (
            value,
            max(
                compute_entropy(value[start : start + window])
                for start in range(len(value) - window + 1)
            ),
        )
        for value in values
    ]
    assert_rows_equal(
        docs_df.select("text", secrets.max_window_entropy(F.col("text"), window)),
        expected,
    )


def test_detects_high_entropy_strings_and_ignores_benign_strings(spark):
    base64 = fake_credential(string.ascii_letters + string.digits + "+/", 40)
    expected_kinds = {
        base64: "entropy_base64",
        "a" * 300 + base64[:22] + "a" * 300: "entropy_base64",
        fake_credential("0123456789ABCDEF", 32): "entropy_hex",
        fake_credential(string.ascii_uppercase + "234567", 26): "entropy_upper",
    }
    benign_texts = [
        "QuickBrownFoxJumpsOverLazyDogs",
        "/docs/quick-brown_fox/jumps2/2024/lazy",
        "1b4e28ba-2fa1-4d3c-9e57-0016d3cca427",
        "EXAMPLE" + base64,
        string.ascii_lowercase + string.digits,
        "Zz1" * 30,
    ]
    texts = [*expected_kinds, *benign_texts]
    docs_df = make_docs_df(spark, [(n, f"😀 {text}.") for n, text in enumerate(texts)])
    spans = {
        texts[row.doc_id]: row.spans for row in secrets.find_secrets(docs_df).collect()
    }
    assert all(
        (2, 2 + len(text), kind) in spans[text] for text, kind in expected_kinds.items()
    )
    assert not any(spans[text] for text in benign_texts)
    unfiltered_df = secrets.find_secrets(docs_df, allow_list=[]).filter(
        F.size("spans") > 0
    )
    assert unfiltered_df.count() >= len(expected_kinds) + 4


def test_detects_single_case_keys_and_ignores_long_words(spark):
    # These keys are synthetic test data.
    expected_kinds = {
        "k3x9q3m7k2v9z5x8w7b2": "entropy_lower",
        "qzvkwpxaudmtrjbfoslg": "entropy_lower",
        "QZVKWPXAUDMTRJBFOSLG": "entropy_upper",
    }
    words = [
        "geschwindigkeitsbegrenzung",
        "GESCHICHTSSCHREIBUNGSFORM",
        "quickbrownfoxjumpsover",
    ]
    texts = [*expected_kinds, *words]
    rows = secrets.find_secrets(make_docs_df(spark, list(enumerate(texts)))).collect()
    spans = {texts[row.doc_id]: row.spans for row in rows}
    assert all(
        (0, len(key), kind) in spans[key] for key, kind in expected_kinds.items()
    )
    assert not any(spans[word] for word in words)


def test_empty_table_has_no_secrets(spark):
    assert secrets.find_secrets(make_docs_df(spark, [])).isEmpty()
