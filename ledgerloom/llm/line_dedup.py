"""Remove exact and near-duplicate lines across a corpus. Uses Spark SQL functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import ROW_KEY, select_id_and_text, text_key
from ledgerloom.llm.edit_join import edit_distance_join, line_digest
from ledgerloom.llm.runtime import workspace
from ledgerloom.operators.joins import join_aggregated_lookup, with_group_aggregates
from ledgerloom.sources.scratch import Materializer, materialize


def deduplicate_lines(
    documents: DataFrame, *, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Return each row's `doc_id`, its `text` with duplicate lines removed, and duplicate details.

    Text is split on line feeds. Two lines are linked if they are identical, or if both have at
    least `min_length` characters and are within `max_edits` of each other; in shorter lines, two
    edits can change the meaning. Each connected component is a duplicate group, which keeps only
    its first line in the document with the smallest id. Blank lines are always kept.

    `n_lines` and `n_removed` are line counts. `repeats` lists each line that has a duplicate: its
    zero-based `line_no`, its `n_copies` in the corpus, its `n_links` to different lines, its
    group's canonical line as `kept_doc_id` and `kept_line_no`, and whether it is `kept`.

    Null text is treated as empty, which is one blank line. Lines of any length are compared in
    full. Duplicate rows get the same result. Null ids sort last, and ties on id are broken by a
    hash of the text. Empty input returns no rows.
    """
    texts = select_id_and_text(documents).select("*", text_key())
    position = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY, "line_no"
    ).alias("place")
    lines = (
        texts.select(
            *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(F.col("line").rlike(r"\S"))
        .select(position, "line")
    )
    with workspace(documents.sparkSession, "line-dedup") as checkpoint:
        links = edit_distance_join(
            lines.filter(F.length("line") >= min_length), max_edits, checkpoint
        )
        occurrences = checkpoint(lines.select("place", line_digest().alias("digest")))
        duplicate_info = F.struct(
            F.col("place.line_no").alias("line_no"),
            "n_copies",
            "n_links",
            F.col("keeper.doc_id").alias("kept_doc_id"),
            F.col("keeper.line_no").alias("kept_line_no"),
            (F.col("place") == F.col("keeper")).alias("kept"),
        )
        per_document = (
            occurrences.join(
                _build_duplicate_groups(occurrences, links, checkpoint), "digest"
            )
            .groupBy(*(F.col("place")[name].alias(name) for name in ROW_KEY))
            .agg(F.sort_array(F.collect_set(duplicate_info)).alias("repeats"))
        )
        duplicates = materialize(per_document, "repeated-lines")
    return _remove_duplicate_lines(
        join_aggregated_lookup(texts, duplicates, ROW_KEY, "left", match_nulls=True)
    )


def find_component_min_nodes(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Map each `node` of the edges (`src`, `dst`) to `least`, the minimum node in its component.

    The minimum nodes themselves get no row. Large-star and small-star steps alternate until every
    component is a star, which takes roughly log(component size) rounds (Kiveris et al., 2014).
    """
    node = F.col("node")
    neighbor = F.col("least")
    min_node = F.col("best")
    oriented_edges = edges.select(F.greatest("src", "dst"), F.least("src", "dst"))
    edges = checkpoint(oriented_edges.toDF("node", "least"))
    while not _is_star_forest(edges):
        min_neighbors = edges.groupBy("node").agg(F.min("least")).toDF("least", "best")
        large_star = join_aggregated_lookup(
            edges, min_neighbors, ["least"], "left"
        ).select("node", F.coalesce(min_node, neighbor).alias("least"))
        small_star = with_group_aggregates(
            large_star, ["node"], F.min("least").alias("best")
        ).select(
            F.when(neighbor == min_node, node).otherwise(neighbor).alias("node"),
            min_node.alias("least"),
        )
        edges = checkpoint(small_star.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("least", "node")).alias("points", "end")
    )
    is_internal = ((F.max("points") == 1) & (F.count("*") > 1)).alias("is_inner")
    return endpoints.groupBy("end").agg(is_internal).filter("is_inner").count() == 0


def _build_duplicate_groups(
    occurrences: DataFrame, links: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return `n_copies`, `n_links` and `keeper` for each `digest` with an exact or near duplicate.

    `keeper` is the position of the group's canonical line.
    """
    endpoints = links.select(F.explode(F.array("src", "dst")).alias("digest"))
    duplicates = checkpoint(
        occurrences.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.min("place"), F.count("place"), F.count_if(F.col("place").isNull()))
        .toDF("digest", "node", "n_copies", "n_links")
        .filter(F.col("n_copies") + F.col("n_links") > 1)
    )
    edges = links.select("src", "dst").toDF("src_digest", "dst_digest")
    for side in ("src", "dst"):
        first_positions = duplicates.select("digest", "node").toDF(
            f"{side}_digest", side
        )
        edges = edges.join(first_positions, f"{side}_digest")
    labelled = duplicates.join(
        find_component_min_nodes(edges, checkpoint), "node", "left"
    )
    return labelled.select(
        "digest", "n_copies", "n_links", F.coalesce("least", "node").alias("keeper")
    )


def _remove_duplicate_lines(documents: DataFrame) -> DataFrame:
    with_lines = documents.select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("repeats", F.array()).alias("repeats"),
    )
    removed_line_nos = F.filter("repeats", lambda duplicate: ~duplicate["kept"])[
        "line_no"
    ]
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_line_nos
    )
    kept_lines = F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no))
    return with_lines.select(
        "doc_id",
        F.array_join(kept_lines, "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(removed_line_nos).cast("bigint").alias("n_removed"),
        "repeats",
    )
