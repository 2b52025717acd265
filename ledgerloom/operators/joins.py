"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import all_not_null

MAX_LISTED_VALUES = 1000


def join_aggregated_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that was just aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. A plain join would reuse the aggregate's partitioning and send all rows of a hot key
    to one task. Null-safe equality partitions by different expressions, so the lookup is reshuffled
    and skew join handling applies. Spark still broadcasts the lookup if it turns out to be small.

    Null keys match each other only with `match_nulls`. `how` is inner, left, semi or anti.
    """
    if not match_nulls:
        lookup = lookup.filter(all_not_null(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys form a group.

    Unlike a window over the keys, this does not require a whole group to fit in one task.
    """
    return join_aggregated_lookup(
        df, df.groupBy(*keys).agg(*aggregates), keys, match_nulls=True
    )


def filter_groups_with_match(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Keep all rows of groups where any row meets the condition. Null keys are dropped."""
    return join_aggregated_lookup(
        df, df.filter(condition).select(*keys).distinct(), keys, "semi"
    )


def update_matched(
    target: DataFrame, matches: DataFrame, **new_values: Column
) -> DataFrame:
    """Return all rows of `target`, applying `new_values` to those whose key is in `matches`.

    The columns of `matches` form the join key. Duplicate keys in `matches` are applied only once.
    """
    matched_keys = matches.distinct().withColumn("_matched", F.lit(True))
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return (
        join_aggregated_lookup(target, matched_keys, matches.columns, "left")
        .withColumns(updates)
        .drop("_matched")
    )


def filter_by_id_range(
    df: DataFrame, reference: DataFrame, id_column: str
) -> DataFrame:
    """Keep rows whose id is between the minimum and maximum id in `reference`.

    Spark pushes this range down to the Parquet scan, unlike a join or a predicate on a timestamp
    without time zone. When ids increase over time, this skips the rest of the table's history.
    """
    min_id, max_id = reference.agg(F.min(id_column), F.max(id_column)).first()
    return df.filter(F.col(id_column).between(min_id, max_id))


def prefilter_by_values(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose value, including null, occurs in `reference`.

    Uses an IN list for few distinct values and a min/max range for many. Either predicate is
    pushed down to the Parquet scan, which skips most of a table sorted by the column.
    """
    value = F.col(column)
    distinct_values = [
        v for (v,) in reference.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(distinct_values) > MAX_LISTED_VALUES:
        min_value, max_value = reference.agg(F.min(value), F.max(value)).first()
        return df.filter(value.between(min_value, max_value) | value.isNull())
    in_list = value.isin([v for v in distinct_values if v is not None])
    return df.filter(in_list | value.isNull() if None in distinct_values else in_list)
