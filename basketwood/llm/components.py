"""Distributed connected components for graphs that are too large for one machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwood.storage.scratch import materialize_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``label``, given edges between ``a`` and ``b``.

    Each component is labelled with one of its nodes. In each iteration, every node merges into the
    neighbour with the lowest hash, so even a long chain takes a logarithmic number of iterations.
    The hash changes every second iteration, which lets a star of any size contract in two.
    """
    edges = materialize_parquet(_normalize_edges(input_edges))
    label_mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        hash_a, hash_b = (
            F.xxhash64(endpoint, F.lit(iteration // 2)) for endpoint in "ab"
        )
        min_hash_node = F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b"))
        edges_by_node = edges.withColumn("node", F.explode(F.array("a", "b"))).groupBy(
            "node"
        )
        label_mappings.append(
            materialize_parquet(
                edges_by_node.agg(
                    F.min_by(min_hash_node, F.least(hash_a, hash_b)).alias("label")
                )
            )
        )
        edges = materialize_parquet(
            _normalize_edges(
                relabel(
                    relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
                )
            )
        )
    if len(label_mappings) <= 1:
        return label_mappings[0] if label_mappings else edges.toDF("node", "label")
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = relabel(mapping, "label", labels)
    return materialize_parquet(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels. Nodes without a label are unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()
