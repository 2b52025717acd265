"""Contracted monthly recurring revenue (MRR) and its month-over-month movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import all_not_null
from ledgerloom.functions.dates import month_number
from ledgerloom.functions.money import TOTAL, prorate, total, sum_or_zero
from ledgerloom.operators.sequences import period_to_date_window
from ledgerloom.plans.contracts.obligations import with_revenue_term
from ledgerloom.sources.tables import read_table


def recurring_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contracted MRR bridge: new business, expansion, contraction and churn by month.

    Each obligation is prorated evenly over the months it spans, and an account's MRR is floored at
    0. Each line emits one positive and one negative delta instead of exploding to a row per month.
    """
    obligations = read_table(spark, data_dir, "obligations").filter(
        (F.col("status") == "C") & all_not_null("account_id", "amount")
    )
    start_month = month_number("start_date")
    end_month_exclusive = month_number("end_date") + 1
    rate = F.col("rate")
    deltas = (
        with_revenue_term(obligations)
        .filter(F.col("start_date") <= F.col("end_date"))
        .withColumn(
            "rate", prorate("amount", F.lit(1), end_month_exclusive - start_month)
        )
        .select(
            "account_id",
            F.stack(F.lit(2), start_month, rate, end_month_exclusive, -rate),
        )
        .toDF("account_id", "month_no", "step")
        .groupBy("account_id", "month_no")
        .agg(total("step").alias("step"))
    )

    mrr = (
        F.sum("step")
        .over(period_to_date_window(["account_id"], ["month_no"]))
        .cast(TOTAL)
    )
    account_mrr_df = deltas.select(
        "month_no",
        F.greatest(mrr - F.col("step"), F.lit(0)).alias("before"),
        F.greatest(mrr, F.lit(0)).alias("after"),
    )
    opening, closing = F.col("before"), F.col("after")
    movements = {
        "new_amount": opening == 0,
        "expanded_amount": (opening > 0) & (closing > opening),
        "reduced_amount": (closing > 0) & (closing < opening),
        "lost_amount": closing == 0,
    }
    monthly_totals = (
        account_mrr_df.filter(opening != closing)
        .groupBy("month_no")
        .agg(
            *(
                sum_or_zero(closing - opening, cond).alias(name)
                for name, cond in movements.items()
            ),
            total(closing - opening).alias("net_amount"),
            (F.count_if(opening == 0) - F.count_if(closing == 0)).alias("net_accounts"),
        )
    )
    month_no = F.col("month_no")
    cumulative_window = period_to_date_window([], ["month_no"])
    return monthly_totals.select(
        F.format_string("%04d-%02d", F.floor(month_no / 12), month_no % 12 + 1).alias(
            "month"
        ),
        *movements,
        F.sum("net_amount").over(cumulative_window).cast(TOTAL).alias("closing_amount"),
        F.sum("net_accounts").over(cumulative_window).alias("active_accounts"),
    )
