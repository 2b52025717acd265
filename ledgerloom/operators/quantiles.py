"""Exact quantiles of groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.operators.sequences import SkewAwareWindow


def exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's `count` n and, per quantile q, the value at 1-based rank ceil(q * n).

    `histogram` has one row per group and value, with that value's `count`. Unlike Spark's built-in
    exact percentiles, this does not hold all distinct values of a group in one task's memory.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_size"))
    cumulative = SkewAwareWindow(histogram, keys, [value_col]).running_totals(
        histogram, _upto=F.col("count")
    )
    quantile_exprs = []
    for name, quantile in quantiles.items():
        reaches_rank = (
            F.col("_upto") * quantile.denominator >= F.col("_size") * quantile.numerator
        )
        quantile_exprs.append(F.min(F.when(reaches_rank, F.col(value_col))).alias(name))
    with_sizes = join_aggregated_lookup(cumulative, group_sizes, keys, match_nulls=True)
    return with_sizes.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_exprs)
