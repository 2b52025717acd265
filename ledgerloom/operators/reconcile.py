"""Reconciliation of one system's amounts against another's postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.money import TOTAL, sum_or_zero


def find_mismatches(
    expected: DataFrame, actual: DataFrame, key: str, *, missing: str, unsupported: str
) -> DataFrame:
    """Return the keys that do not reconcile. Both inputs need the key and an `amount` column.

    `expected` has one row per key, apart from exact duplicates; its other columns pass through.
    `actual` may have any number of rows per key. Null amounts count as 0. The result has the key,
    `expected_amount`, `actual_amount`, `actual_count`, `difference` and a `finding`: the `missing`
    label if there are no actual rows, the `unsupported` label if there is no expected row, and
    otherwise 'amount_differs'.

    Uses a union and aggregation instead of an outer join: it needs one shuffle, and partial
    aggregation reduces hot keys before that shuffle.
    """
    passthrough_cols = [
        name for name in expected.columns if name not in (key, "amount")
    ]
    amount = fill_null("amount", 0)
    unioned = expected.select(
        key, *passthrough_cols, amount.alias("_expected")
    ).unionByName(actual.select(key, amount.alias("_actual")), allowMissingColumns=True)
    totals = unioned.groupBy(key).agg(
        *(F.max(name).alias(name) for name in ["_expected", *passthrough_cols]),
        F.count("_actual").alias("actual_count"),
        sum_or_zero("_actual").alias("actual_amount"),
    )
    difference = F.col("actual_amount") - fill_null("_expected", 0)
    finding = (
        F.when(F.col("actual_count") == 0, missing)
        .when(F.col("_expected").isNull(), unsupported)
        .when(difference != 0, "amount_differs")
    )
    compared = totals.withColumns(
        {
            "expected_amount": fill_null("_expected", 0),
            "difference": difference.cast(TOTAL),
            "finding": finding,
        }
    )
    return compared.filter(F.col("finding").isNotNull()).drop("_expected")
