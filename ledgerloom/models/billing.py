"""Daily charge forecasts, used for accruals before the month-end close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import UNKNOWN
from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.dates import month_bounds
from ledgerloom.functions.journal import credit_signed, is_charge
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.text import trim_to_null
from ledgerloom.plans.journal.lines import deduplicate_lines
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

# Ridge penalty on the slope, in squared days. It halves a slope fitted to about thirteen weeks of
# history, which is mostly noise, and has little effect on one fitted to a year.
SLOPE_PENALTY = 9000


def billing_forecast(
    spark: SparkSession, data_dir: str, *, month: str = "2024-11"
) -> DataFrame:
    """Return forecast and actual charges per business entity for each day of a month.

    Billing has weekly seasonality and a slow trend, so a linear model is fitted per entity and
    weekday on all days before the month. Regularisation shrinks the slope more when the history
    is short. Days without charges count as 0.
    """
    first_day, last_day = month_bounds(month)
    day = F.col("batch_day")
    charges = deduplicate_lines(
        read_table(spark, data_dir, "journal_lines").filter(is_charge()),
        fill_null(F.upper(trim_to_null("business_entity")), UNKNOWN).alias("entity"),
        F.to_date("batch_ts").alias("batch_day"),
        credit_signed().alias("amount"),
    )
    daily = charges.groupBy("entity", day).agg(
        sum_or_zero("amount").alias("actual_amount")
    )
    daily = materialize(daily, "daily-charges")

    series = (
        daily.filter(day < first_day)
        .groupBy("entity")
        .agg(F.sequence(F.min(day), F.lit(last_day)).alias("days"))
        .select("entity", F.explode("days").alias("batch_day"))
        .join(daily, ["entity", "batch_day"], "left")
        .withColumns(
            {"actual_amount": fill_null("actual_amount", 0), "weekday": F.weekday(day)}
        )
    )
    amount = F.col("actual_amount").cast("double")
    day_offset = F.datediff(day, F.lit(first_day))
    slope = F.regr_sxy(amount, day_offset) / (
        F.regr_sxx(amount, day_offset) + SLOPE_PENALTY
    )
    trends = (
        series.filter(day < first_day)
        .groupBy("entity", "weekday")
        .agg(
            slope.alias("slope"),
            (F.avg(amount) - slope * F.avg(day_offset)).alias("level"),
        )
    )
    forecast = fill_null(F.round(F.col("level") + F.col("slope") * day_offset, 2), 0.0)
    return (
        series.filter(day >= first_day)
        .join(trends, ["entity", "weekday"], "left")
        .select(
            "entity", "batch_day", "actual_amount", forecast.alias("forecast_amount")
        )
    )
