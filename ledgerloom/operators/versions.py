"""Selecting the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_by_id(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return the row with the highest id per key. Rows with equal ids must be exact duplicates.

    Partial aggregation runs before the shuffle, so a key with many versions is not a bottleneck.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*non_key_cols), id_column).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def get_latest_by_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows with their key's highest version, excluding null keys and versions.

    To get the latest version with a given status, filter by that status first.
    """
    max_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return df.join(max_versions, [*keys, version_col], "semi").select(df.columns)
