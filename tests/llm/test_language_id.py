import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelkiln.llm import language_id, queries
from modelkiln.llm.language_id import filter_by_language, train_language_model
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df
from tests.support import assert_rows_equal, read_input

LABELLED = [
    ("the other thing", "en"),
    ("This, that!", "en"),
    ("das andere Ding", "de"),
    ("другая вещь", "ru"),
    ("unlabelled", None),
    (None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED, "text string, lang string")
    )


def ngrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ends = ((word, end) for word in words for end in range(len(word) + 1))
    grams = (
        word[start:end] for word, end in ends for start in range(max(0, end - 4), end)
    )
    return Counter(gram for gram in grams if gram != " ")


def test_posteriors_match_reference_naive_bayes(model, monkeypatch):
    def compute_joint_likelihood(text, lang):
        doc_ngrams = [
            ngrams(train_text) for train_text, label in LABELLED if label == lang
        ]
        counts = sum(doc_ngrams, Counter())
        total = counts.total() + 0.1 * 2**17
        likelihoods = (
            ((counts[gram] + 0.1) / total) ** n for gram, n in ngrams(text).items()
        )
        return len(doc_ngrams) * np.prod(list(likelihoods))

    monkeypatch.setattr(language_id, "_WINDOW_CHARS", 3)
    texts = ["ing", "DIN 4 th", "вещ", "q"]
    assert model.languages == ["de", "en", "ru"]
    for text, prediction in zip(texts, model.identify(texts).to_pylist()):
        joint_scores = {
            lang: compute_joint_likelihood(text, lang) for lang in model.languages
        }
        assert prediction["lang"] == max(joint_scores, key=joint_scores.get)
        assert prediction["score"] == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), 1e-4
        )


def test_query_is_accurate_on_held_out_documents(spark, small):
    docs = pd.DataFrame(read_input(small, "documents"))
    predictions = (
        queries.document_languages(spark, small).toPandas().merge(docs, validate="1:1")
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == len(docs) and 0.2 < len(held_out) / len(docs) < 0.3
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.97 and predictions.score.between(0, 1).all()


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = make_docs_df(spark, [*EDGE_CASE_DOCS, (10, "12 ?! ́")])
    predictions_df = docs_df.select(
        "text", model.predict(spark, F.col("text")).alias("found")
    )
    undetermined_df = predictions_df.where(
        "found.lang = 'und' AND found.score = 0"
    ).select("text")
    assert_rows_equal(
        undetermined_df, [(None,), (None,), ("",), (" \t\n ",), ("12 ?! ́",)]
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_DOCS if (row[1] or "").strip()],
    )


def test_rejects_low_confidence_and_non_target_languages(spark, model):
    docs_df = make_docs_df(spark, [(1, "the thing"), (2, "другая"), (3, "q")])
    assert_rows_equal(
        filter_by_language(docs_df, model, languages=["en"]).select("doc_id"), [(1,)]
    )


def test_rejects_scripts_unseen_in_training(spark):
    labelled = [("the other thing " * 20_000, "en"), ("das andere Ding " * 2000, "de")]
    model = train_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    unseen_script_texts = [
        "το άλλο πράγμα",
        "另一件事情 123",
        "the το άλλο πράγμα είναι εδώ",
    ]
    assert all(
        prediction["score"] > 0.9
        for prediction in model.identify(unseen_script_texts).to_pylist()
    )
    docs_df = make_docs_df(
        spark,
        list(enumerate(["the other thing, το άλλο", "das Ding", *unseen_script_texts])),
    )
    assert_rows_equal(filter_by_language(docs_df, model).select("doc_id"), [(0,), (1,)])
    assert filter_by_language(docs_df, model, min_familiar=0).count() == 5


def test_ties_resolve_to_first_language_alphabetically(spark):
    train_df = spark.createDataFrame(
        [("ab", "y"), ("ab", "x")], "text string, lang string"
    )
    assert train_language_model(train_df).identify(["ab"]).to_pylist() == [
        {"lang": "x", "score": 0.5}
    ]


def test_handles_empty_training_and_input_tables(spark, model):
    empty_df = make_docs_df(spark, []).withColumn("lang", F.lit("en"))
    empty_model = train_language_model(empty_df)
    assert empty_model.identify(["word"]).to_pylist() == [{"lang": "und", "score": 0}]
    assert filter_by_language(make_docs_df(spark, [(1, "word")]), empty_model).isEmpty()
    assert filter_by_language(empty_df, model).isEmpty()
