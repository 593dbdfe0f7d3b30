"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.llm import bpe
from modelkiln.llm.decontamination import drop_contaminated
from modelkiln.llm.language_id import filter_by_language, train_language_model
from modelkiln.llm.line_dedup import drop_repeated_runs
from modelkiln.llm.near_dedup import drop_near_duplicates
from modelkiln.llm.queries import read_corpus_table, get_vocabulary_path
from modelkiln.llm.staging import write_to_staging


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled documents and keep confidently classified rows.

    Null, empty and letter-free texts are dropped. Null labels are allowed, but if no document is
    labelled, no language is learned and the result is empty. Duplicate rows get the same outcome.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and recompute ``n_chars``.

    Documents whose text is null or blank, before or after deduplication, are dropped. Rows with the
    same id and text are processed identically and left for the next stage to deduplicate.
    """
    deduplicated_df = drop_repeated_runs(docs).filter(F.col("text").rlike(r"\S"))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, linked by 80% similarity of five-word shingles.

    The row with the smallest id is kept; null ids sort last. Texts without words are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item; null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and a checksum of the decoded ids.

    A null or empty text produces no token ids.
    """
    vocabulary = bpe.Vocabulary.load(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and rereading it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_to_staging(stage(spark, docs, sf_dir))
    return docs
