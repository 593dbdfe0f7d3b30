"""Distributed connected components using iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkiln.llm.staging import write_to_staging

# With a fixed node ordering, a star graph contracts in two steps, but a sorted path barely shrinks.
_STEPS_PER_ORDER = 3


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def compose_labels(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Compose two label mappings, applying ``first_df`` and then ``second_df``."""
    unmatched_df = second_df.join(first_df.select("node"), "node", "left_anti")
    return relabel(first_df, "label", second_df).unionByName(unmatched_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``(a, b)`` edges to a ``label``, its component's representative.

    Each step labels every node with the minimum of itself and its neighbours under the current
    ordering, then relabels the edges. The ordering is randomized every few steps, so the graph
    shrinks by a constant fraction regardless of topology. Each step is written to shared storage.
    """
    step_labels = []
    edges_df = write_to_staging(edges_df)
    for step in count():
        seed = step // _STEPS_PER_ORDER
        endpoints = [
            F.struct(F.xxhash64(col, F.lit(seed)) if seed else F.lit(0), col)
            for col in "ab"
        ]
        min_endpoint = F.least(
            *(col.cast("struct<turn bigint, node bigint>") for col in endpoints)
        )
        candidates_df = edges_df.select(
            min_endpoint.alias("first"), F.explode(F.array("a", "b")).alias("node")
        )
        step_labels.append(
            write_to_staging(
                candidates_df.groupBy("node").agg(F.min("first")["node"].alias("label"))
            )
        )
        relabelled_df = relabel(
            relabel(edges_df, "a", step_labels[-1]), "b", step_labels[-1]
        )
        edges_df = write_to_staging(relabelled_df.filter("a != b").distinct())
        if edges_df.isEmpty():
            break
    labels_df = step_labels.pop()
    if not step_labels:
        return labels_df
    for previous_labels_df in reversed(step_labels):
        labels_df = relabel(previous_labels_df, "label", labels_df)
    return write_to_staging(labels_df)
