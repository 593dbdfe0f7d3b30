from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from modelkiln.llm.staging import write_to_staging
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, random_text
from tests.support import assert_rows_equal

ITEM = random_text(1, 20)
PASSAGE = random_text(2, 60)
STORY = random_text(3, 200)


def store_tables(spark, data_dir, docs):
    labelled_df = make_docs_df(spark, docs).withColumn(
        "lang", F.when(F.col("doc_id") != 5, "en")
    )
    docs_df = labelled_df.withColumn("n_chars", F.length("text").cast("bigint"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    items_df = spark.createDataFrame([(0, ITEM)], "item_id bigint, text string")
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = [row for row in EDGE_CASE_DOCS if (row[1] or "").strip()]
    clean += [(20, f"first\n{PASSAGE}"), (23, STORY)]
    overlapping = (21, f"{PASSAGE}\nsecond")
    trimmed = (21, "second")
    duplicate = (22, f"first\n{PASSAGE}")
    near_duplicate = (24, f"{STORY} more")
    contaminated = (25, f"{random_text(4, 99)} {ITEM}")
    expected_by_stage = {
        "language_id": [*clean, overlapping, duplicate, near_duplicate, contaminated],
        "line_dedup": [*clean, trimmed, near_duplicate, contaminated],
        "near_dedup": [*set(clean), trimmed, contaminated],
        "decontamination": [*set(clean), trimmed],
    }
    non_alphabetic = [row for row in EDGE_CASE_DOCS if row not in clean] + [
        (26, "1 2 3")
    ]
    docs_df = input_df = store_tables(
        spark, tmp_path, expected_by_stage["language_id"] + non_alphabetic
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(expected_by_stage)
    for name, stage in filters:
        docs_df = write_to_staging(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, text, len(text)) for doc_id, text in expected_by_stage[name]
        ]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected)
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text, _ in expected
    ]
    assert_rows_equal(
        encode(spark, docs_df, str(tmp_path)).select("doc_id", "decoded_sha256"),
        digests,
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    store_tables(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )
