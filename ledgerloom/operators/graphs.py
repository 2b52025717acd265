"""Connected components and root lookup for graphs of any depth.

Both operators need O(log n) passes. Each pass is materialized to the shared scratch directory, so
losing an executor only recomputes its partitions of one pass.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.scratch import materialize, working_tables

# A task holds its edges in memory. Below the minimum, a separate task is not worth the overhead.
MAX_EDGES_PER_TASK = 500_000
MIN_EDGES_PER_TASK = 20_000
HOPS_PER_PASS = 4


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` in an edge list (`src`, `dst`), ignoring self-loops.

    The label is an arbitrary node of the component. Each pass splits the edges into partitions of
    bounded size, even those of a single high-degree node, and contracts each local component to
    one root. Nodes that appear in several partitions link those partitions' roots, and these links
    form the smaller graph for the next pass.
    """
    with working_tables(edges.sparkSession, "graph") as checkpoint:
        non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
        return materialize(
            _label_components(non_loop_edges, checkpoint, edges_per_task, pass_no=0),
            "components",
        )


def with_component(df: DataFrame, node: str, labels: DataFrame) -> DataFrame:
    """Add the `component` of a node column. A node without a label is its own component."""
    labelled = join_aggregated_lookup(
        df, labels.withColumnRenamed("node", node), [node], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node))


def _label_components(
    edges: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
    edges_per_task: int,
    pass_no: int,
) -> DataFrame:
    """Run one pass of `connected_components`, then recurse on the contracted graph."""
    edges = checkpoint(edges.select("src", "dst").distinct())
    edge_count = edges.count()
    # The first pass uses all cores. Later ones use as few tasks as possible, which saves passes.
    cores = edges.sparkSession.sparkContext.defaultParallelism if pass_no == 0 else 1
    tasks = max(
        math.ceil(edge_count / edges_per_task),
        min(edge_count // MIN_EDGES_PER_TASK, cores),
        1,
    )
    roots = _contract(edges, tasks, pass_no)
    if tasks == 1:
        return roots.toDF("node", "component")

    roots = checkpoint(roots)
    min_hash_root = F.min_by(
        "root", F.struct(F.xxhash64("root", F.lit(pass_no)), "root")
    )
    parents = checkpoint(roots.groupBy("node").agg(min_hash_root.alias("parent")))
    root_links = roots.join(parents, "node").filter(F.col("root") != F.col("parent"))
    contracted_edges = root_links.select(
        F.col("root").alias("src"), F.col("parent").alias("dst")
    )
    labels = checkpoint(
        _label_components(contracted_edges, checkpoint, edges_per_task, pass_no + 1)
    )
    return with_component(parents, "parent", labels).select("node", "component")


def _contract(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Run union-find within each partition, returning (`node`, `root`) per node and partition.

    Roots are chosen by a seeded hash, so that no ordering of node ids can prevent the graph from
    shrinking.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            partition["src"].chunks + partition["dst"].chunks
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [partition["src_hash"], partition["dst_hash"]]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        src, dst = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

        root = np.arange(len(nodes))
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    node_type = edges.schema["src"].dataType.simpleString()
    hash_cols = {
        f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    partitioned = (
        edges.repartitionByRange(tasks, "src", "dst")
        if tasks > 1
        else edges.coalesce(1)
    )
    return partitioned.withColumns(hash_cols).mapInArrow(
        find_local_roots, f"node {node_type}, root {node_type}"
    )


def paths_to_root(links: DataFrame) -> DataFrame:
    """Follow each `node` through `parent` links to a `root`, an id that is not itself a node.

    `links` has one row per node, with a `parent` and a `weight`. The result adds `root`, `depth`
    (the number of hops) and `path_weight` (the total weight of the path's nodes, excluding the
    root). All three are null for a node that is in a cycle or leads into one.

    Uses pointer jumping: each pass extends unfinished paths with the paths known so far, which
    multiplies the maximum depth covered.
    """
    open_paths = materialize(
        links.select(
            "node",
            "weight",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
            F.col("weight").alias("path_weight"),
            F.lit(False).alias("done"),
        ),
        "paths",
    )
    finished: list[DataFrame] = []
    max_depth = 1
    while True:
        known = reduce(DataFrame.unionByName, finished, open_paths)
        for _ in range(HOPS_PER_PASS):
            open_paths = _extend(open_paths, known)
        paths = materialize(open_paths, "paths")
        finished.append(paths.filter("done"))
        open_paths = paths.filter(~F.col("done"))
        # All paths shorter than max_depth are finished. A longer one must pass through a node at
        # depth max_depth - 1, so if there is none, all remaining open paths are cyclic.
        max_depth *= HOPS_PER_PASS + 1
        if finished[-1].filter(F.col("depth") == max_depth - 1).isEmpty():
            break
    result_cols = (
        F.when(F.col("done"), F.col(c)).alias(c)
        for c in ("root", "depth", "path_weight")
    )
    return reduce(DataFrame.unionByName, finished, open_paths).select(
        "node", "weight", *result_cols
    )


def _extend(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each unfinished path with the known path that starts at its last node."""
    next_paths = known.toDF(*(f"onward_{name}" for name in known.columns))
    # Finished paths use their own id as the join key, to avoid skew on roots with many descendants.
    join_key = F.when(F.col("done"), F.col("node")).otherwise(F.col("root"))
    weight = F.col("path_weight") + fill_null("onward_path_weight", 0)
    return paths.join(
        next_paths, (join_key == F.col("onward_node")) & ~F.col("done"), "left"
    ).select(
        "node",
        "weight",
        F.coalesce("onward_root", "root").alias("root"),
        (F.col("depth") + fill_null("onward_depth", 0)).alias("depth"),
        weight.cast(paths.schema["path_weight"].dataType).alias("path_weight"),
        fill_null("onward_done", True).alias("done"),
    )
