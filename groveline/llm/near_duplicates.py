"""Near-duplicate detection: a Jaccard similarity self-join on word shingles, using MinHash LSH.

1. Texts with the same words are deduplicated into one node.
2. Nodes are shuffled by band hash. Nodes that share an LSH bucket are candidates.
3. Candidates are grouped into cells by the minimum node ID in their buckets, and cells are split
   into blocks of bounded size. A tile compares the full shingle sets of two blocks that share a
   bucket. Each pair belongs to one tile, which emits link counts and a spanning forest instead of
   all matching pairs.
4. The connected components of the forests are the duplicate clusters.

The *core* of a large cell needs no internal pairwise comparisons. Jaccard distance is a metric, so
all nodes within half the maximum distance of the cell's consensus set are linked to each other,
and their links can be counted directly. When link counts are not needed, the core is wider: all
nodes linked to the cell's most representative node. Only pairs that are not within one core are
compared block by block.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.functions.arrays import to_vectors
from groveline.llm.components import connected_components
from groveline.llm.documents import (
    KEY_COLUMNS,
    fetch_texts,
    join_texts,
    key_columns,
    to_keyed_bytes,
    to_keyed_rows,
    select_rows_by_key,
    text_or_empty,
)
from groveline.llm.shingles import (
    Similarity,
    compute_band_hashes,
    jaccard_matrix,
    hash_shingles,
    build_shingle_sets,
)
from groveline.llm.staging import materialise
from groveline.llm.text_arrays import iter_chunks

BLOCK_SIZE = 512
_BLOCK_SHINGLES = 1 << 20
_CHUNK_BYTES = 1 << 20


def similarity_join(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row.

    ``n_links`` counts all other rows similar to this one, including exact duplicates. A class is a
    duplicate cluster: a connected component of the similarity graph, identified by its minimum
    ``doc_id``. ``block_size`` only affects how the work is partitioned.

    Texts with fewer words than an n-gram, including null and empty texts, match only texts with
    the same words. Long texts are not truncated, and the threshold is inclusive. Repeated rows
    count as exact duplicates. Null IDs sort last, so ``class_id`` is null only if all IDs in the
    cluster are null. Empty input produces empty output. Other columns are ignored.
    """
    rows, nodes = _build_nodes(docs, similarity)
    clustered = _assign_components(
        docs, nodes, similarity, block_size, count_links=True
    )
    clusters = clustered.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("n_rows").alias("class_size")
    )
    per_digest = clustered.join(materialise(clusters), "component")
    per_digest = materialise(
        per_digest.select("digest", "class_id", "class_size", "n_links")
    )
    return rows.select("digest", "doc_id").join(per_digest, "digest").drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Keep one row per ``similarity_join`` cluster, with the lowest ID and all its columns."""
    _, nodes = _build_nodes(docs, similarity)
    clustered = _assign_components(
        docs, nodes, similarity, block_size, count_links=False
    )
    min_keys = clustered.groupBy("component").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("first")
    )
    return select_rows_by_key(docs, min_keys.select("first.*"))


def with_duplicate_clusters(
    docs: DataFrame,
    output_col: str,
    similarity: Similarity = Similarity(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add each row's ``similarity_join`` cluster as ``output_col``, keeping all rows and columns.

    The cluster ID is the minimum row key in the cluster, so it is unique even when document IDs
    are duplicated or null. An existing column with the same name is replaced.
    """
    rows, nodes = _build_nodes(docs, similarity)
    clustered = _assign_components(
        docs, nodes, similarity, block_size, count_links=False
    )
    cluster_ids = clustered.groupBy("component").agg(
        F.min(F.struct(*KEY_COLUMNS)).cast("string").alias("name")
    )
    per_digest = materialise(
        clustered.join(materialise(cluster_ids), "component").select("digest", "name")
    )
    per_key = (
        rows.select(*KEY_COLUMNS, "digest")
        .distinct()
        .join(per_digest, "digest")
        .drop("digest")
    )
    other_cols = (
        F.col("row")[name].alias(name) for name in docs.columns if name != output_col
    )
    return join_texts(to_keyed_rows(docs), per_key).select(
        *other_cols, F.col("name").alias(output_col)
    )


def _build_nodes(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``digest`` of their words, and one ``node`` per distinct digest."""
    banding = similarity.banding()

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "content", _CHUNK_BYTES):
            shingles, offsets = hash_shingles(chunk["content"], similarity.n_words)
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            bands = to_vectors(
                compute_band_hashes(shingles, offsets, banding, similarity.seed)
            )
            with_digest = chunk.drop_columns("content").append_column(
                "digest", pa.array(digests)
            )
            yield with_digest.append_column("bands", bands)

    texts = docs.select(
        F.col("doc_id").cast("long"), *key_columns(), text_or_empty().alias("content")
    )
    schema = (
        "doc_id BIGINT, id BIGINT, variant BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    )
    rows = materialise(texts.mapInArrow(compute_signatures, schema))
    nodes = rows.groupBy("digest").agg(
        F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
        F.count("*").alias("n_rows"),
        F.first("bands").alias("bands"),
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return rows, materialise(
        nodes.select(node_id, "digest", "first.*", "n_rows", "bands")
    )


def _assign_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    """Add each node's ``component`` and, if ``count_links`` is set, its per-row ``n_links``."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.count("*").alias("n")
    )
    node_buckets = materialise(
        node_buckets.join(materialise(buckets.filter("n > 1").drop("n")), "bucket")
    )
    candidates = (
        node_buckets.groupBy("node")
        .agg(F.min("cell").alias("cell"))
        .join(nodes, "node")
    )
    shingle_sets = materialise(_with_shingle_sets(docs, candidates, similarity.n_words))

    members = _split_cell_cores(
        shingle_sets, similarity.threshold, block_size, count_links
    )
    cells = materialise(_summarise_cells(members, block_size))
    members = materialise(
        members.join(cells, "cell").withColumn("block", _node_block_id())
    )
    tiles = _build_tiles(node_buckets.drop("cell"), members, cells, shingle_sets)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity.threshold)

    tile_links = tiles.groupBy("left", "right").applyInArrow(
        compare_tile, "a BIGINT, b BIGINT, n BIGINT"
    )
    core_links = members.filter("cell < 0").selectExpr(
        "node", "hub", "cell_rows - n_rows"
    )
    links = materialise(tile_links.union(core_links))
    components = connected_components(links.filter("a != b").drop("n"))
    clustered = nodes.drop("bands").join(components, "node", "left")
    if count_links:
        degrees = links.groupBy(F.col("a").alias("node")).agg(
            F.sum("n").alias("n_links")
        )
        total_links = F.expr("coalesce(n_links, 0) + n_rows - 1")
        clustered = clustered.join(degrees, "node", "left").withColumn(
            "n_links", total_links
        )
    return materialise(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )


def _with_shingle_sets(
    docs: DataFrame, candidates: DataFrame, n_words: int
) -> DataFrame:
    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "content", _CHUNK_BYTES):
            shingle_sets = build_shingle_sets(chunk["content"], n_words)
            yield chunk.drop_columns("content").append_column("shingles", shingle_sets)

    texts = fetch_texts(
        to_keyed_bytes(docs), candidates.select(*KEY_COLUMNS, "node", "cell", "n_rows")
    )
    schema = "node BIGINT, cell BIGINT, n_rows BIGINT, shingles ARRAY<BIGINT>"
    shingle_sets = texts.select("node", "cell", "n_rows", "content").mapInArrow(
        add_shingle_sets, schema
    )
    return shingle_sets.withColumn("size", F.size("shingles"))


def _summarise_cells(members: DataFrame, block_size: int) -> DataFrame:
    n_blocks = (
        f"greatest(ceil(count(*) / {block_size}), ceil(sum(size) / {_BLOCK_SHINGLES}))"
    )
    return members.groupBy("cell").agg(
        F.expr(n_blocks).alias("n_blocks"),
        F.sum("n_rows").alias("cell_rows"),
        F.min("node").alias("hub"),
    )


def _node_block_id() -> Column:
    return F.pmod(F.xxhash64("node"), "n_blocks")


def _split_cell_cores(
    shingle_sets: DataFrame, threshold: float, block_size: int, require_clique: bool
) -> DataFrame:
    """Return cell assignments, moving each large cell's core to a new cell with a negative ID."""
    members = shingle_sets.drop("shingles")
    large_cells = materialise(
        _summarise_cells(members, block_size).filter("n_blocks > 1")
    )
    if large_cells.isEmpty():
        return members
    sample = (
        shingle_sets.join(large_cells, "cell")
        .filter(_node_block_id() == 0)
        .select("cell", "shingles")
    )

    def find_centre(block: pa.Table) -> pa.Table:
        centre = _compute_centre(
            block["shingles"].combine_chunks(), must_be_member=not require_clique
        )
        return pa.table({"cell": block["cell"][:1], "centre": centre})

    blocks = materialise(sample).groupBy("cell")
    centres = blocks.applyInArrow(find_centre, "cell BIGINT, centre ARRAY<BIGINT>")
    min_similarity = (1 + threshold) / 2 if require_clique else threshold
    n_shared = F.size(F.array_intersect("shingles", "centre"))
    is_close = (
        n_shared / (F.col("size") + F.size("centre") - n_shared) >= min_similarity
    )
    core_flags = shingle_sets.join(materialise(centres), "cell").select(
        "node", is_close.alias("is_close")
    )
    flagged = members.join(core_flags, "node", "left")
    return materialise(
        flagged.withColumn("cell", F.expr("if(is_close, ~cell, cell)")).drop("is_close")
    )


def _compute_centre(shingle_sets: pa.ListArray, must_be_member: bool) -> pa.ListArray:
    """Return the majority shingles or, if ``must_be_member``, the input set most similar to them.

    The choice of centre only affects performance: a good centre produces a larger core.
    """
    shingles, counts = np.unique(shingle_sets.flatten(), return_counts=True)
    consensus = pa.array([shingles[2 * counts > len(shingle_sets)]], shingle_sets.type)
    return (
        shingle_sets.take([jaccard_matrix(shingle_sets, consensus).argmax()])
        if must_be_member
        else consensus
    )


def _build_tiles(
    node_buckets: DataFrame,
    members: DataFrame,
    cells: DataFrame,
    shingle_sets: DataFrame,
) -> DataFrame:
    """Replicate each node and its shingles for every block of the cells it shares a bucket with."""
    node_buckets = materialise(
        node_buckets.join(members.select("node", "cell", "block"), "node")
    )
    bucket_cells = materialise(
        node_buckets.selectExpr("bucket", "cell AS other").distinct()
    )
    node_cell_pairs = node_buckets.join(bucket_cells, "bucket").filter(
        "cell >= 0 OR cell != other"
    )
    node_cell_pairs = node_cell_pairs.drop("bucket").distinct()
    node_cell_pairs = node_cell_pairs.join(
        cells.selectExpr("cell AS other", "n_blocks"), "other"
    )
    node_block_pairs = node_cell_pairs.join(
        shingle_sets.select("node", "n_rows", "shingles"), "node"
    ).selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other_block")
    block_key = "concat(cell, ':', block)"
    other_block_key = "concat(other, ':', other_block)"
    return node_block_pairs.selectExpr(
        f"least({block_key}, {other_block_key}) AS left",
        f"greatest({block_key}, {other_block_key}) AS right",
        f"{block_key} <= {other_block_key} AS on_left",
        f"{block_key} >= {other_block_key} AS on_right",
        "node",
        "n_rows",
        "shingles",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node ``a``, its minimum reachable node ``b`` and its link count ``n``."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    weights = tile["n_rows"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    if len(left) and len(right):
        adjacency[np.ix_(left, right)] = (
            jaccard_matrix(shingle_sets.take(left), shingle_sets.take(right))
            >= threshold
        )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ weights

    roots = np.arange(len(tile), dtype=np.int32)
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return pa.table({"a": nodes, "b": nodes[roots], "n": n_links}).filter(n_links > 0)
