"""Near-duplicate clustering with BagMinHash, LSH banding and exact weighted Jaccard verification.

Enumerating all candidate pairs in a bucket is quadratic in the bucket size. These steps produce the
same clusters without enumerating them:

1. Deduplicate documents with identical shingle bags, keeping the smallest id as the representative.
2. Compare the members of each bucket with its most central member, which links most clusters.
3. In buckets that still span several clusters, prune documents that share too few shingles with all
   other clusters combined. This eliminates hot buckets caused by boilerplate.
4. Compare the rest in tiles of bounded size, skipping pairs within a bucket's largest cluster.

Skewed buckets, clusters and shingles are aggregated map-side. The aggregates are materialized
before being joined back, leaving plain shuffle joins whose skewed partitions AQE can split.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwood.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from basketwood.llm.components import connected_components, relabel
from basketwood.llm.documents import map_chunks, deduplicate_by_id
from basketwood.llm.words import (
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from basketwood.storage.scratch import materialize_parquet

# Added to each document's shingle count when sizing tiles, which also caps the documents per tile.
_DOCUMENT_OVERHEAD = 1_000

# Number of shingle columns per matrix multiplication when computing intersection sizes.
_PRODUCT_COLUMNS = 4_096


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair exactly at the threshold is three in
    a million. ``block_load`` is the approximate number of shingles in each of a tile's two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_load: int = 400_000


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its cluster.

    Two documents are linked if the weighted Jaccard similarity of their lowercase word shingle
    counts meets the threshold. A text shorter than one shingle counts as a single shingle, so null,
    empty and blank texts form one cluster. Rows are deduplicated by id, keeping the maximum text.
    Rows with a null id get a null ``class_id``. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    deduplicated = deduplicate_by_id(documents.select("doc_id", "text"))
    texts = deduplicated.filter(F.col("doc_id").isNotNull())
    schema = "doc_id long, bag binary, load long, buckets array<long>"
    sketches = materialize_parquet(
        map_chunks(texts, partial(_sketch_chunk, similarity), schema)
    )
    first_values = (F.first(name).alias(name) for name in ("load", "buckets"))
    bags = materialize_parquet(
        sketches.groupBy("bag").agg(F.min("doc_id").alias("doc_id"), *first_values)
    )

    members = materialize_parquet(_get_bucket_members(bags))
    candidates = materialize_parquet(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labels = connected_components(
        _verify_candidate_pairs(
            _merge_buckets_by_centre(members), candidates, similarity
        )
    )
    non_centres = members.filter(F.col("doc_id") != F.col("centre")).withColumn(
        "label", F.col("doc_id")
    )
    unresolved = materialize_parquet(
        _keep_mixed_buckets(relabel(non_centres.drop("centre"), "label", labels))
    )
    clusters = relabel(
        candidates.select("doc_id", F.col("doc_id").alias("label")), "label", labels
    )
    if not unresolved.isEmpty():
        eligible = unresolved.join(
            _filter_by_shingle_overlap(unresolved, candidates, similarity),
            "doc_id",
            "left_semi",
        )
        edges = _verify_candidate_pairs(
            _keep_mixed_buckets(eligible.drop("probes")), candidates, similarity
        )
        clusters = relabel(clusters, "label", connected_components(edges))

    clusters = materialize_parquet(clusters)
    min_ids = materialize_parquet(
        clusters.groupBy("label").agg(F.min("doc_id")).toDF("node", "label")
    )
    cluster_ids = relabel(clusters, "label", min_ids).toDF("node", "label")
    bag_clusters = relabel(
        bags.select("bag", F.col("doc_id").alias("class_id")), "class_id", cluster_ids
    )
    result = sketches.select("doc_id", "bag").join(bag_clusters, "bag").drop("bag")
    null_id_rows = deduplicated.filter(F.col("doc_id").isNull()).select("doc_id")
    return result.unionByName(null_id_rows, allowMissingColumns=True)


def deduplicate_by_cluster(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the full row with the smallest id in each cluster, plus all rows with a null id."""
    duplicate_ids = classes.filter(F.col("doc_id") != F.col("class_id")).select(
        "doc_id"
    )
    rows = deduplicate_by_id(documents).alias("rows")
    return rows.join(
        duplicate_ids.alias("copies"),
        F.col("rows.doc_id") == F.col("copies.doc_id"),
        "anti",
    )


def _sketch_chunk(similarity: SimilaritySettings, chunk: pa.RecordBatch) -> dict:
    bags = build_shingle_bags(chunk["text"], similarity.shingle_words)
    signatures = compute_signatures(bags, similarity.bands * similarity.band_rows)
    buckets = mix64(np.arange(similarity.bands, dtype=np.uint64))
    for band_row in np.split(signatures, similarity.band_rows, axis=1):
        buckets = mix64(buckets + band_row)
    return {
        "doc_id": chunk["doc_id"],
        "bag": bags.digests(),
        "load": bags.sizes() + _DOCUMENT_OVERHEAD,
        "buckets": list(buckets.view(np.int64)),
    }


def _get_bucket_members(bags: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, with each bucket's ``centre``.

    The centre is the member whose shared buckets have the largest total size. In a group of edited
    copies, this is the original.
    """
    entries = bags.select(F.explode("buckets").alias("bucket"), "doc_id", "load")
    bucket_sizes = materialize_parquet(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    members = materialize_parquet(
        entries.join(bucket_sizes, "bucket").select(*entries.columns, centrality)
    )
    centre = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("centre")
    return members.drop("company").join(
        materialize_parquet(members.groupBy("bucket").agg(centre)), "bucket"
    )


def _merge_buckets_by_centre(members: DataFrame) -> DataFrame:
    """Merge buckets that share a centre, and mark the centre as the only probe."""
    is_probe = (F.col("doc_id") == F.col("centre")).alias("probes")
    bucket = F.col("centre").alias("bucket")
    label = F.col("doc_id").alias("label")
    return members.select(bucket, "doc_id", "load", label, is_probe).distinct()


def _keep_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with multiple labels, marking members outside the largest cluster as probes."""
    members = materialize_parquet(members)
    label_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    largest_label = F.max_by("label", F.struct("load", "label")).alias("largest")
    bucket_stats = label_loads.groupBy("bucket").agg(
        largest_label, F.count("*").alias("labels")
    )
    joined = members.join(
        materialize_parquet(bucket_stats.filter(F.col("labels") > 1)), "bucket"
    )
    return joined.select(
        *members.columns, (F.col("label") != F.col("largest")).alias("probes")
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return documents that share enough shingles with other clusters for a match to be possible."""

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(chunk["text"], similarity.shingle_words)
        return {
            "shingle": bags.elements.view(np.int64),
            "doc_id": chunk["doc_id"].take(bags.owners),
            "label": chunk["label"].take(bags.owners),
            "weight": bags.weights,
            "size": bags.sizes()[bags.owners],
        }

    labelled = (
        members.select("doc_id", "label")
        .distinct()
        .join(_prevent_broadcast(texts), "doc_id")
    )
    schema = "shingle long, doc_id long, label long, weight int, size int"
    shingles = materialize_parquet(map_chunks(labelled, explode_shingles, schema))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("crosses")
    )
    shared_shingles = shingles.join(
        materialize_parquet(shingle_flags.filter("crosses")), "shingle"
    )
    overlap_ratios = shared_shingles.groupBy("doc_id").agg(
        (F.sum("weight") / F.max("size")).alias("share")
    )
    return overlap_ratios.filter(F.col("share") >= similarity.threshold)


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare each probe with its whole bucket and return edges connecting the labels of matches.

    A bucket's probes and non-probes are hash-partitioned into separate blocks. Each pair of blocks
    to compare (a tile) is processed as one group.
    """
    members = materialize_parquet(members)

    def count_blocks(is_probe: bool):
        load = F.sum(F.when(F.col("probes") == is_probe, F.col("load")).otherwise(0))
        required_blocks = F.ceil(load / similarity.block_load)
        return F.least(required_blocks, F.count_if(F.col("probes") == is_probe)).cast(
            "int"
        )

    block_counts = members.groupBy("bucket").agg(
        count_blocks(True).alias("probing"), count_blocks(False).alias("rest")
    )
    probe_blocks = F.col("probing")
    other_blocks = F.col("rest")
    doc_hash = F.hash("doc_id")
    block_id = F.when(F.col("probes"), F.pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(doc_hash, other_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(F.col("probes"), probe_blocks + other_blocks).otherwise(probe_blocks)
        - 1,
    )
    tiles = F.transform(
        paired_block_ids, lambda paired_id: F.sort_array(F.array(block_id, paired_id))
    )
    tiled_members = members.join(
        materialize_parquet(block_counts), "bucket"
    ).withColumn("tiles", tiles)
    # Join the texts last, on doc_id, so that no single task replicates them for a whole bucket.
    tiled_members = tiled_members.join(_prevent_broadcast(texts), "doc_id")
    tile_rows = tiled_members.select(
        "bucket", F.explode("tiles").alias("tile"), "label", "probes", "text"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        probe_indices = np.flatnonzero(tile["probes"].to_numpy())
        rows, columns = np.nonzero(
            weighted_jaccard(bags, probe_indices) >= similarity.threshold
        )
        labels = tile["label"].to_numpy()
        return pa.table(
            _reduce_to_spanning_edges(labels[probe_indices[rows]], labels[columns]),
            names=["a", "b"],
        )

    return tile_rows.groupBy("bucket", "tile").applyInArrow(
        find_edges, "a long, b long"
    )


def _prevent_broadcast(texts: DataFrame) -> DataFrame:
    """Hint a sort-merge join.

    Near duplicates compress so well that file size underestimates the size of a broadcast.
    """
    return texts.hint("merge")


def weighted_jaccard(bags: Bags, probe_indices: np.ndarray) -> np.ndarray:
    """Return the exact weighted Jaccard matrix of probe bags (rows) against all bags (columns)."""
    # Numbering each occurrence of an element reduces multiset intersection to set intersection.
    element_indices = lengths_to_parent_indices(bags.weights)
    keys = bags.elements[element_indices] + concat_ranges(0, bags.weights).astype(
        np.uint64
    )
    probe_keys = np.sort(keys[np.isin(bags.owners[element_indices], probe_indices)])
    probe_keys = probe_keys[mark_run_starts(probe_keys)]
    columns = np.searchsorted(probe_keys, keys).clip(max=len(probe_keys) - 1)
    matched = np.flatnonzero(probe_keys[columns] == keys)
    matched = matched[np.argsort(columns[matched], kind="stable")]
    bag_indices = bags.owners[element_indices[matched]]
    columns = columns[matched]

    sizes = bags.sizes()
    intersections = np.zeros((len(probe_indices), len(sizes)))
    for start in range(0, len(probe_keys), _PRODUCT_COLUMNS):
        block = slice(*columns.searchsorted([start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_PRODUCT_COLUMNS, len(probe_keys) - start)), np.float32
        )
        incidence[bag_indices[block], columns[block] - start] = 1
        intersections += incidence[probe_indices] @ incidence.T
    return intersections / (sizes[probe_indices, None] + sizes - intersections)


def _reduce_to_spanning_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce a tile's edges to one per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    return [nodes, nodes[roots]]
