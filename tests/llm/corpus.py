"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import read_input

Docs = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "row doc variant line rank runs node label digest shingles spans ids mark a.b".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a deterministic text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=5)) for _ in range(n_words))


EDGE_CASE_DOCS: Docs = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (None, "a text without an id"),
    (None, None),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (5, "another text under the same id"),
    (-7, "Größe 大小 размер 😀 it's  <|endoftext|>\r\n\r\n  x\x00y   é \x1f"),
    (2**40, random_text(0, 60_000)),
    (9, " " + "a" * 20_001 + " " * 3001 + "7" * 999),
]


def make_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    ids, texts = zip(*docs) if docs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: F.lit(name) for name in COLLIDING_COLUMNS} | {
        "tags": F.create_map(F.lit(1), F.lit(2))
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_docs(data_dir: str) -> Docs:
    """Read (doc_id, text) pairs from the documents table in a data directory."""
    return [(row["doc_id"], row["text"]) for row in read_input(data_dir, "documents")]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs or Cartesian products."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Pandas", "InArrow", "Cartesian")
    )
