"""Versions, market tiers and list prices of directory issues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import all_not_null
from ledgerloom.functions.dates import month_start
from ledgerloom.sources.tables import read_table

ISSUE_KEY = ["product_code", "issue_num"]
PRICE_KEY = [*ISSUE_KEY, "udac"]


def get_latest_issue_versions(issues: DataFrame) -> DataFrame:
    """Return each issue's highest version, keeping all rows if that version is duplicated."""
    revenue_start = month_start(F.coalesce("gl_revenue_date", "issue_date"))
    return (
        issues.filter(all_not_null(*ISSUE_KEY))
        .withColumn("highest", F.array_max("versions.version"))
        .select(*ISSUE_KEY, "highest", F.inline("versions"))
        .filter(F.col("version") == F.col("highest"))
        .select(
            *ISSUE_KEY, "version", revenue_start.alias("first_month"), "billing_cycle"
        )
    )


def active_tiers() -> Column:
    """Return an array of the issue's non-deleted market tiers."""
    return F.filter("tiers", lambda entry: entry.isdeleted == 0).tier


def get_active_prices(issues: DataFrame) -> DataFrame:
    """Return one row per non-deleted price: issue key, `udac`, `tier` and monthly `list_price`."""
    return issues.select(*ISSUE_KEY, F.inline("prices")).filter(F.col("isdeleted") == 0)


def get_list_prices(issues: DataFrame) -> DataFrame:
    """Return the highest active, positive `list_price` per issue and advertisement code."""
    prices = get_active_prices(issues).filter(F.col("list_price") > 0)
    return prices.groupBy(*PRICE_KEY).agg(F.max("list_price").alias("list_price"))


def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's latest version with its billing cycle and revenue start month."""
    latest_versions = get_latest_issue_versions(
        read_table(spark, data_dir, "product_issues")
    )
    return latest_versions.withColumnRenamed("first_month", "revenue_start")
