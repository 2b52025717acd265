"""Audit samples of the subledger."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import SALES
from ledgerloom.functions.money import TOTAL
from ledgerloom.functions.revenue import posts_to
from ledgerloom.operators.sequences import SkewAwareWindow
from ledgerloom.sources.tables import read_table


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: Decimal = Decimal("5000.00"),
    start: Decimal = Decimal("2500.00"),
) -> DataFrame:
    """Return a deterministic sample of sales postings, with probability proportional to amount.

    Absolute amounts are accumulated per book in `entry_id` order. Sampling points fall at `start`
    and every `interval` after it. A posting is selected if its range of the running total contains
    a sampling point; `hits` is the number of points it contains.
    """
    if interval <= 0 or start < 0:
        raise ValueError("the interval must be positive and the start not negative")

    def count_points_up_to(position: Column) -> Column:
        full_intervals = F.call_function("div", position - start, F.lit(interval))
        return F.when(position >= start, full_intervals + 1).otherwise(0)

    abs_amount = F.abs("functional_amt")
    running_total = F.col("cumulative_amount")
    postings = (
        read_table(spark, data_dir, "accounting_entries")
        .filter(posts_to(SALES) & (F.col("functional_amt") != 0))
        .select("entry_id", "book", "rev_item_id", "je_id", "functional_amt")
    )
    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - abs_amount
    )
    return (
        SkewAwareWindow(postings, ["book"], ["entry_id"])
        .running_totals(postings, cumulative_amount=abs_amount)
        .filter(
            (running_total >= start) & ((running_total - start) % interval < abs_amount)
        )
        .withColumns({"cumulative_amount": running_total.cast(TOTAL), "hits": hits})
    )
