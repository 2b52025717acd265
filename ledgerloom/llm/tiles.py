"""Tiled pairwise comparison of large groups.

Each tile compares two blocks, so no task holds a whole group and no pair is materialized as a row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("low", "high")


def replicate_to_tiles(df: DataFrame, block: Column, num_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with the first `num_blocks` blocks."""
    return (
        df.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def get_tile_block_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's two blocks, which may be the same block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in TILE_KEY
    ]


def find_local_roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component, given `src`-`dst` edges."""
    roots = np.arange(num_rows)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
