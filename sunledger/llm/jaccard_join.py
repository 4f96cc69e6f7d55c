"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one node, however many there are.
2. An LSH forest generates candidates: nodes that share a long enough prefix in some tree (a bucket).
3. Candidates are partitioned into blocks of bounded size, co-locating likely matches. Two blocks that
   share a bucket form a tile, so every candidate pair belongs to exactly one tile.
4. A task verifies a tile's candidates exactly and emits each node's link count and the lowest node
   it is connected to. Pairs are never materialized as rows.
5. Connected components group the resulting edges into clusters.

Counting links is linear in the number of candidate pairs, but clustering alone is cheaper. In an oversized
bucket, all nodes are first compared with a few probes (``lead``), then only nodes outside the largest
cluster are compared with all others. Skipped pairs already share a cluster, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.functions.sql import exprs, over
from sunledger.llm.lsh_forest import (
    LSHForest,
    get_path_prefixes,
    find_bucket_collisions,
    iter_shingle_sets,
)
from sunledger.llm.rows import unwrap_columns, wrap_columns
from sunledger.llm.words import split_text_blocks
from sunledger.operators.components import connected_components
from sunledger.operators.skew import salted_join
from sunledger.workspace import materialize

BLOCK_NODES = 512
BLOCK_SHINGLES = 500_000
# For buckets of up to this many blocks, an all-pairs comparison is cheaper than fetching the texts twice.
CROWD_BLOCKS = 16
_MATRIX_CELLS = 1 << 22

# Documents are keyed by id and text hash, so ids may be null or duplicated. Null ids sort last.
_NO_ID = 2**63 - 1
# Cast to the type the key has in materialized tables; otherwise joining to them would reshuffle the texts.
_DOC = f"CAST((coalesce(bigint(doc_id), {_NO_ID}), xxhash64(string(text))) AS struct<id: long, text_hash: long>)"
_DOC_TYPE = pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
_LINKS = pa.schema({"doc": _DOC_TYPE, "lowest": _DOC_TYPE, "n_links": pa.int64()})
_SET = ["node", "checksum"]


class _TileMember(NamedTuple):
    tile: dict
    block: int
    doc: dict
    n_rows: int
    paths: list[int]
    shingles: np.ndarray


def _find_bucket_members(shingle_sets: DataFrame, depth: int) -> DataFrame:
    """Return (bucket, node) rows for multi-node buckets, with each bucket's lowest node (``anchor``) and size (``crowd``)."""
    collisions = materialize(find_bucket_collisions(shingle_sets, depth))
    buckets = collisions.groupBy("bucket").agg(
        *exprs("min(node) AS anchor", "count(*) AS n_rows")
    )
    buckets = materialize(buckets.where("n_rows > 1"))
    members = salted_join(
        collisions, buckets, ["bucket"], "inner", ["node"], counts=buckets
    )
    return members.withColumnRenamed("n_rows", "crowd")


def _cells(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Group each bucket's nodes by block and ``lead`` flag. Nodes in a block share the same lowest anchor."""
    family_expr = "xxhash64(min(anchor), max(struct(crowd, lead)).lead) AS family"
    nodes = members.groupBy("node").agg(
        *exprs(family_expr, "collect_set(struct(bucket, lead)) AS places")
    )
    nodes = materialize(
        nodes.join(
            shingle_sets.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")),
            "node",
        )
    )
    n_blocks_expr = f"ceil(greatest(count(*) / {BLOCK_NODES}, sum(n_shingles) / {BLOCK_SHINGLES})) AS n_blocks"
    family_sizes = nodes.groupBy("family").agg(
        *exprs(n_blocks_expr, "count(*) AS n_rows")
    )
    assigned = salted_join(
        nodes, family_sizes, ["family"], "inner", ["node"], counts=family_sizes
    )
    assigned = assigned.selectExpr(
        "node", "xxhash64(family, pmod(node, n_blocks)) AS block", "inline(places)"
    )
    return materialize(
        assigned.groupBy("bucket", "block", "lead").agg(
            F.collect_list("node").alias("nodes")
        )
    )


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Return (tile, block, node) rows such that each probe shares a tile with every other node in its bucket."""
    other_cells = cells.selectExpr(
        "bucket", "block AS other", "lead AS other_lead", "nodes AS other_nodes"
    )
    cell_pairs = (
        cells.where("lead")
        .join(other_cells, "bucket")
        .where("block != other OR size(nodes) > 1 OR NOT other_lead")
    )
    unpivot_expr = "stack(2, block, other, nodes, other, block, IF(other_lead, NULL, other_nodes)) AS (block, other, nodes)"
    tile_sides = (
        cell_pairs.selectExpr(unpivot_expr)
        .where("nodes IS NOT NULL")
        .groupBy("block", "other")
    )
    return tile_sides.agg(
        F.expr("array_distinct(flatten(collect_list(nodes))) AS nodes")
    ).selectExpr(
        "struct(least(block, other) AS low, greatest(block, other) AS high) AS tile",
        "block",
        "explode(nodes) AS node",
    )


def _count_intersections(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    codes, _ = pd.factorize(np.concatenate(shingle_sets))
    is_shared = np.bincount(codes) > 1
    set_indices = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    n_shared = int(is_shared.sum())
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    chunk_size = max(min(n_shared, _MATRIX_CELLS // len(shingle_sets)), 1)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(shingle_sets), chunk_size), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_tile_links(
    members: list[_TileMember], threshold: float, depth: int
) -> Iterator[dict]:
    """Verify a tile's candidate pairs and yield one row per linked member. ``members`` must be sorted by ``doc``."""
    tiles, blocks, docs, n_rows, paths, shingle_sets = zip(*members)
    buckets = get_path_prefixes(np.array(paths), depth)
    blocks = np.array(blocks)
    indices = np.arange(len(members))
    sides = indices if tiles[0]["low"] == tiles[0]["high"] else blocks
    is_candidate = (buckets[:, None] == buckets).any(axis=2) & (sides[:, None] != sides)
    intersections = _count_intersections(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = is_candidate & (
        intersections / (sizes[:, None] + sizes - intersections) >= threshold
    )

    roots, prev_roots = indices, None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = roots[roots]
    n_links = adjacency @ np.array(n_rows)
    for i in np.flatnonzero(n_links):
        yield {"doc": docs[i], "lowest": docs[roots[i]], "n_links": n_links[i]}


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], forest: LSHForest, depth: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _TileMember(**row, shingles=shingles)
        for batch in batches
        for chunk in (batch[block] for block in split_text_blocks(batch["text"]))
        for row, shingles in zip(
            chunk.drop_columns("text").to_pylist(),
            iter_shingle_sets(chunk["text"], forest.shingle_words),
        )
    )
    links = []
    for _, tile_members in groupby(members, attrgetter("tile")):
        links += _find_tile_links(list(tile_members), forest.threshold, depth)
        if len(links) >= 10_000:
            yield pa.RecordBatch.from_pylist(links, _LINKS)
            links = []
    yield pa.RecordBatch.from_pylist(links, _LINKS)


def _deduplicate_by_doc(rows: DataFrame) -> DataFrame:
    """Keep one row per ``doc``. Spark drops duplicates within each task before the shuffle."""
    return (
        rows.selectExpr("*", f"row_number() {over(['doc'], 'doc.id')} AS copy")
        .where("copy = 1")
        .drop("copy")
    )


def _find_cluster_roots(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("doc AS a", "lowest AS b")
    ).withColumnRenamed("node", "doc")


def _with_probe_flags(
    members: DataFrame, shingle_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Flag members outside their bucket's largest cluster as probes (``lead``)."""
    clusters = shingle_sets.join(roots, "doc", "left").selectExpr(
        "node", "coalesce(component, doc) AS head"
    )
    labelled = materialize(members.join(clusters, "node"))
    cluster_sizes = labelled.groupBy("bucket", "head").count().groupBy("bucket")
    largest = materialize(
        cluster_sizes.agg(
            *exprs("max(struct(count, head)).head AS largest", "sum(count) AS n_rows")
        )
    )
    joined = salted_join(
        labelled, largest, ["bucket"], "inner", ["node"], counts=largest
    )
    return joined.withColumn("lead", F.expr("head != largest"))


def _cluster_documents(
    texts: DataFrame, forest: LSHForest, count_links: bool
) -> DataFrame:
    """Map each (doc, text) row to its ``doc``, canonical copy (``original``), cluster root (``head``) and ``n_links``."""
    signatures = texts.select("doc", forest.signature(F.col("text")).alias("signature"))
    signatures = materialize(signatures.select("doc", "signature.*"))
    shingle_sets = signatures.groupBy(*_SET, "n_shingles", "probe_depth")
    shingle_sets = materialize(
        shingle_sets.agg(
            *exprs("min(doc) AS doc", "count(*) AS n_rows", "first(paths) AS paths")
        )
    )
    depth = forest.search_depth(
        dict(
            shingle_sets.where("n_shingles > 0")
            .groupBy("probe_depth")
            .count()
            .collect()
        )
    )

    def find_links(members: DataFrame) -> DataFrame:
        tile_rows = (
            _assign_tiles(_cells(members, shingle_sets))
            .join(shingle_sets, "node")
            .join(_deduplicate_by_doc(texts), "doc")
        )
        tile_rows = tile_rows.select("tile", "block", "doc", "n_rows", "paths", "text")
        tiles = tile_rows.repartition("tile").sortWithinPartitions("tile", "doc")
        return materialize(
            tiles.mapInArrow(
                partial(_verify_candidates, forest=forest, depth=depth),
                from_arrow_schema(_LINKS),
            )
        )

    in_hash_sample = (
        f"shiftrightunsigned(node, 11) / pow(2, 53) * crowd < {BLOCK_NODES}"
    )
    is_probe = (
        f"{count_links} OR crowd <= {CROWD_BLOCKS * BLOCK_NODES} OR {in_hash_sample}"
    )
    members = _find_bucket_members(shingle_sets, depth).withColumn(
        "lead", F.expr(is_probe)
    )
    links = find_links(members)
    roots = _find_cluster_roots(links)
    if not members.where("NOT lead").isEmpty():
        roots = _find_cluster_roots(
            links.union(
                find_links(
                    _with_probe_flags(members.where("NOT lead"), shingle_sets, roots)
                )
            )
        )

    degrees = links.groupBy("doc").agg(F.sum("n_links").alias("n_near"))
    clusters = shingle_sets.join(roots, "doc", "left").join(degrees, "doc", "left")
    clusters = clusters.selectExpr(
        *_SET,
        "doc AS original",
        "coalesce(component, doc) AS head",
        "n_rows - 1 + zeroifnull(n_near) AS n_links",
    )
    return salted_join(
        signatures, clusters, _SET, "inner", ["doc"], counts=shingle_sets
    ).selectExpr(
        "doc",
        "IF(n_shingles > 0, original, doc) AS original",
        "IF(n_shingles > 0, head, doc) AS head",
        "IF(n_shingles > 0, n_links, 0) AS n_links",
    )


def jaccard_join(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return one row (doc_id, class_id, n_links, copy_of) per input row (doc_id, text). Ids must be integers.

    Two documents are linked if the Jaccard similarity of their shingle sets reaches the forest's threshold.
    Shingles are word n-grams, split on ASCII whitespace with A-Z lower-cased, and compared by 64-bit hash.
    ``n_links`` counts the other rows linked to a row, including duplicates. ``class_id`` is the lowest id in
    its connected component, and ``copy_of`` is the lowest id with an identical shingle set. There are no
    false positives. Pairs at the threshold are found with the forest's recall, which rises with similarity.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have no links. Duplicate
    rows count as copies of each other. ``class_id`` is null only if every id in the cluster is null. Other
    columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_documents(
        docs.selectExpr(f"{_DOC} AS doc", "string(text) AS text"),
        forest,
        count_links=True,
    )
    return clustered.selectExpr(
        f"nullif(doc.id, {_NO_ID}) AS doc_id",
        f"nullif(head.id, {_NO_ID}) AS class_id",
        "n_links",
        f"nullif(original.id, {_NO_ID}) AS copy_of",
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the row with the lowest id from each :func:`jaccard_join` cluster, unchanged."""
    rows = wrap_columns(docs, doc=_DOC)
    clustered = _cluster_documents(
        rows.selectExpr("doc", "string(row.text) AS text"), forest, count_links=False
    )
    roots = clustered.where("doc = head").select("doc").distinct()
    return unwrap_columns(_deduplicate_by_doc(rows).join(roots, "doc", "semi"))
