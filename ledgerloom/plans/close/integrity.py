"""Referential integrity checks for orphan rows that the reports' inner joins would silently drop."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import read_table

# Child table -> foreign key column -> parent table. A parent table's first column is its key.
RELATIONS = {
    "journal_lines": {"account_id": "billing_accounts", "ar_entity_id": "ar_elements"},
    "invoice_lines": {
        "account_id": "billing_accounts",
        "entity_id": "ar_elements",
        "file_seq_num": "invoice_files",
    },
    "ar_elements": {"taxable_element_id": "ar_elements"},
    "forecast_lines": {"rev_item_id": "revenue_items"},
    "accounting_entries": {
        "rev_item_id": "revenue_items",
        "forecast_line_id": "forecast_lines",
    },
}


def source_integrity_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count the rows with a null or orphan foreign key for each table relation.

    Also writes each orphan key, with its relation and row count, to a report for follow-up.
    """
    count_dfs, orphan_dfs = [], []
    for table, foreign_keys in RELATIONS.items():
        child_df = read_table(spark, data_dir, table)
        counts = []
        for column, parent_table in foreign_keys.items():
            relation = F.lit(f"{table}.{column}").alias("relation")
            null_count = F.count_if(F.isnull(column)).alias("null_rows")
            counts.append(
                F.struct(relation, F.count("*").alias("child_rows"), null_count)
            )
            orphans = _find_orphan_keys(
                child_df, column, read_table(spark, data_dir, parent_table)
            )
            orphan_dfs.append(orphans.select(relation, "*"))
        count_dfs.append(
            child_df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
        )

    report_df = write_report(
        reduce(DataFrame.union, orphan_dfs).hint("rebalance"), output_dir
    )
    orphan_counts = report_df.groupBy("relation").agg(
        F.sum("row_count").alias("orphan_rows"), F.count("*").alias("orphan_keys")
    )
    zero_filled = {name: fill_null(name, 0) for name in ("orphan_rows", "orphan_keys")}
    return (
        reduce(DataFrame.union, count_dfs)
        .join(orphan_counts, "relation", "left")
        .withColumns(zero_filled)
    )


def _find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the non-null child keys missing from the parent table, with their row counts.

    Aggregating a union of both tables takes one shuffle and avoids the skew and fan-out that hot
    or duplicate keys would cause in a join.
    """
    child_keys = child_df.select(
        F.col(column).alias("orphan_key"), F.lit(False).alias("is_parent")
    )
    return (
        child_keys.union(parent_df.select(parent_df.columns[0], F.lit(True)))
        .filter(F.col("orphan_key").isNotNull())
        .groupBy("orphan_key")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
        .filter(~F.col("has_parent"))
        .drop("has_parent")
    )
