"""Queries that run each corpus operator with its standard settings, given ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``benchmark`` as ``NAME.parquet``.
Large outputs are reported as sizes and checksums, so that two runs are easy to compare. Vocabulary
files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.llm import bpe, secrets
from modelkiln.llm.decontamination import find_leaks
from modelkiln.llm.documents import text_or_empty
from modelkiln.llm.html_extraction import extract_main_text
from modelkiln.llm.language_id import train_language_model
from modelkiln.llm.line_dedup import drop_repeated_runs
from modelkiln.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from modelkiln.llm.neighbours import find_nearest_neighbours
from modelkiln.llm.sharding import write_shards
from modelkiln.llm.token_files import read_token_files, write_token_files
from modelkiln.session import new_scratch_dir


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_vocabulary_path("byte_bpe_50k.json"), end_id=2
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 24 row-balanced shards and return each document's shard and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text = text_or_empty().cast("binary")
    return write_shards(docs, new_scratch_dir(spark, "shards"), n_shards=24).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication and the number of characters removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduped_df = drop_repeated_runs(
        docs.select("doc_id", "text", F.length("text").alias("before"))
    )
    n_removed = F.zeroifnull(F.col("before") - F.length("text")).cast("bigint")
    return deduped_df.select("doc_id", "text", n_removed.alias("n_chars_removed"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain benchmark items, along with the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.filter(fold != 2)).predict(
        spark, text_or_empty()
    )
    return docs.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def _format_spans(spans: Column) -> Column:
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(parts, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the rule-based matches."""
    kinds = [rule.kind for rule in secrets.RULES]
    return secrets.find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's BPE token ids and of their decoded bytes."""
    vocabulary = bpe.Vocabulary.load(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
