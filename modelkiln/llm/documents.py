"""Document keys and helpers for joining results back to their source rows.

A *document* is a ``doc_id`` with a ``text``. Ids may be null or duplicated, so documents are keyed
by both. Rows with the same id and text count as one document and all receive the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.llm.staging import broadcast_staged_if_small, write_to_staging

DOC_KEY_COLUMNS = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``doc_id``, ``text`` and a ``row`` struct of all input columns.

    Keys are never null and sort by ``doc_id``, with null ids last.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64(doc_id, text, text.isNull()).alias("variant"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def key_to_doc_id(doc_key: Column) -> Column:
    """Convert the first key column back to a nullable ``doc_id``."""
    return F.nullif(doc_key, F.lit(_NULL_ID_SENTINEL))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text; 64-bit hashes would collide across billions of texts."""
    return F.unhex(F.md5(text))


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``DOC_KEY_COLUMNS``."""
    excluded_keys = broadcast_staged_if_small(
        write_to_staging(excluded_docs.select(*DOC_KEY_COLUMNS).distinct())
    )
    return (
        with_doc_key(docs)
        .join(excluded_keys, DOC_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
