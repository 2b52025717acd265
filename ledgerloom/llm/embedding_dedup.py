"""Near-duplicate detection for embeddings, comparing vectors only within spherical k-means cells.

Each vector is assigned to several of its nearest cells, so similar pairs that cross a cell boundary
are still compared. A pair is counted only in its first shared cell. Large cells are split into
blocks. Each task multiplies two blocks at a time and emits link counts and a spanning forest
instead of the pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.runtime import Batches, map_batches, ship_library, workspace
from ledgerloom.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    find_local_roots,
    get_tile_block_indices,
)
from ledgerloom.operators.graphs import connected_components, with_component
from ledgerloom.operators.joins import with_group_aggregates
from ledgerloom.sources.scratch import Materializer, materialize

CELLS_PER_VECTOR = 6
BLOCK_ROWS = 1024
# Limit on the total number of values in the centroid matrix, since it is broadcast.
MAX_CENTROID_VALUES = 1 << 22
SAMPLES_PER_CELL = 64
ITERATIONS = 3
# Number of vector-centroid dot products computed at a time.
MAX_DOT_PRODUCTS_PER_BATCH = 1 << 22


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    cells: int | None = None,
    cells_per_vector: int = CELLS_PER_VECTOR,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Vectors with the same label are linked if their cosine similarity, in double precision, is at
    least `min_cosine`. `component_id` is the smallest id in the connected component, and that
    vector is kept. There are no false positives; a link is missed only if the two vectors share no
    cell. `cells` defaults to the square root of the number of distinct vectors. Centroids are
    fitted on about `SAMPLES_PER_CELL` vectors each, and then every vector is assigned.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Identical vectors
    and duplicate rows link to each other. A row with a null id is kept only if every id in its
    component is null. Empty input returns no rows.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite
        & F.exists("embedding", lambda value: value != 0)
        & F.isnotnull("label")
    )
    hashes = (
        F.xxhash64(F.lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    )
    digest = F.struct(*hashes)
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"
    )

    with workspace(spark, "embedding-dedup") as checkpoint:
        vectors = checkpoint(
            rows.filter(is_valid)
            .groupBy(digest.alias("digest"), "label")
            .agg(F.first("embedding"), F.count("*"), F.min("vec_id"))
            .toDF("digest", "label", "embedding", "copies", "first_id")
            .withColumn("node", F.monotonically_increasing_id())
        )
        centroids = _fit_centroids(vectors, cells, min_cosine, checkpoint)
        cell_ids = _nearest_cells(spark, centroids, cells_per_vector).alias("cells")
        assigned = checkpoint(
            vectors.select("node", "label", "embedding", "copies", cell_ids)
        )
        tile_links = checkpoint(_compare_in_cells(assigned, min_cosine, block_rows))

        components = connected_components(
            tile_links.select("node", "root").toDF("src", "dst")
        )
        degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = with_component(vectors.drop("label", "embedding"), "node", components)
        with_min_id = with_group_aggregates(
            nodes, ["component"], F.min("first_id").alias("smallest")
        )
        component_id = F.when(F.isnotnull("digest"), F.col("smallest")).otherwise(
            F.col("vec_id")
        )
        result = (
            rows.select("vec_id", F.when(is_valid, digest).alias("digest"))
            .join(with_min_id.join(degrees, "node", "left"), "digest", "left")
            .select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
        return materialize(result, "embedding-duplicates")


def _fit_centroids(
    vectors: DataFrame, cells: int | None, min_cosine: float, checkpoint: Materializer
) -> np.ndarray:
    """Fit unit-norm centroids with Lloyd's algorithm, using per-task partial sums for each cell."""
    n_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return np.ones((1, 1))
    cells = min(cells or math.isqrt(n_vectors), max(MAX_CENTROID_VALUES // dim, 1))
    sample_key = F.pmod(F.col("digest.high"), 2**40) / 2**40
    sampled_vectors = vectors.filter(sample_key * n_vectors < SAMPLES_PER_CELL * cells)
    sample = checkpoint(sampled_vectors.select(sample_key.alias("lot"), "embedding"))
    seeds = sample.orderBy("lot").limit(cells).toArrow()["embedding"].combine_chunks()
    centroids = _normalize_vectors(seeds, dim)
    for _ in range(ITERATIONS):
        centroids = _deduplicate_centroids(
            _update_centroids(sample, centroids), min_cosine**2
        )
    return centroids


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the mean direction of each cell's vectors. Empty cells keep their centroid."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(batches: Batches) -> Batches:
        sums = np.zeros_like(centroids_bc.value)
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["embedding"], sums.shape[1])
            np.add.at(
                sums,
                _top_k_cells(unit_vectors, centroids_bc.value, 1)[:, 0],
                unit_vectors,
            )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "total": sums.flat[indices]})

    partial_sums = map_batches(
        sample.select("embedding"), sum_by_cell, "place long, total double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    centroids_bc.destroy()
    sums = np.zeros_like(centroids)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids close to an earlier one to avoid splitting large near-duplicate groups."""
    step = max(MAX_DOT_PRODUCTS_PER_BATCH // len(centroids), 1)
    keep_masks = []
    for start in range(0, len(centroids), step):
        is_similar = (
            centroids[start : start + step] @ centroids[: start + step].T > max_cosine
        )
        keep_masks.append(~np.tril(is_similar, start - 1).any(axis=1))
    return centroids[np.concatenate(keep_masks)]


def _nearest_cells(spark: SparkSession, centroids: np.ndarray, k: int) -> Column:
    centroids_bc = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = _top_k_cells(
            _normalize_vectors(vectors, centroids_bc.value.shape[1]),
            centroids_bc.value,
            k,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    return nearest_cells("embedding")


def _compare_in_cells(
    assigned: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the `links` count and local `root` of each linked `node`, per pair of blocks."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
        unit_vectors = _normalize_vectors(
            tile["embedding"].combine_chunks(), tile["width"][0].as_py()
        )
        left, right = get_tile_block_indices(tile)
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        src, dst = left[src], right[dst]

        cells = (
            tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        for earlier_cells in np.where(cells < cell, cells, -1).T:
            is_new_pair = (earlier_cells[src, None] != cells[dst]).all(axis=1)
            src, dst = src[is_new_pair], dst[is_new_pair]
        degrees = np.zeros(len(tile), np.int64)
        copy_counts = tile["copies"].to_numpy()
        np.add.at(degrees, np.append(src, dst), copy_counts[np.append(dst, src)])
        nodes = tile["node"].to_numpy()
        roots = nodes[find_local_roots(len(tile), src, dst)]
        return pa.table({"node": nodes, "links": degrees, "root": roots}).filter(
            degrees > 0
        )

    cell_key = ["label", "width", "cell"]
    members = assigned.select(
        "*", F.size("embedding").alias("width"), F.explode("cells").alias("cell")
    )
    with_blocks = with_group_aggregates(
        members, cell_key, F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    return (
        replicate_to_tiles(
            with_blocks, F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("blocks")
        )
        .groupBy(*cell_key, *TILE_KEY)
        .applyInArrow(compare_tile, "node long, links long, root long")
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad vectors to `dim` and L2-normalize them, scaling first to avoid over/underflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_cells(unit_vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return each vector's `k` nearest cells, sorted by cell index."""
    k = min(k, len(centroids))
    step = max(MAX_DOT_PRODUCTS_PER_BATCH // len(centroids), 1)
    cells = np.empty((len(unit_vectors), k), np.int32)
    for start in range(0, len(unit_vectors), step):
        similarities = unit_vectors[start : start + step] @ centroids.T
        cells[start : start + step] = np.sort(np.argpartition(similarities, -k)[:, -k:])
    return cells
