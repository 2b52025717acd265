"""Renewal propensity model for advertisements."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.contracts import has_autorenewal_marker
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

PREDICTORS = [
    "udac",
    "source",
    "marked",
    "amended",
    "sale_month",
    "term_band",
    "price_band",
]
HASHED_FEATURES = 4096


def renewal_propensity(
    spark: SparkSession, data_dir: str, *, year: int = 2023, training_years: int = 3
) -> DataFrame:
    """Predict the probability that each advertisement sold in `year` is renewed the next year.

    A logistic regression is trained on sales from the preceding years. Data created after `year`
    does not leak into `probability`; it only populates the `renewed` label used for evaluation.
    """
    versions = read_table(spark, data_dir, "contract_versions")
    sales = materialize(
        _aggregate_yearly_sales(versions, year - training_years, year), "sales"
    )
    scoring_df = sales.filter(F.col("year") == year)
    # All predictors are categorical, so identical examples can be collapsed into one weighted row.
    training_df = (
        sales.filter(F.col("year") < year)
        .groupBy(*PREDICTORS, F.col("renewed").cast("double").alias("label"))
        .count()
    )
    if sales.filter(F.col("year") < year).isEmpty():
        return scoring_df.select(
            "serial_id", F.lit(0.5).alias("probability"), "renewed"
        )

    hasher = FeatureHasher(
        inputCols=PREDICTORS,
        categoricalCols=PREDICTORS,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5)
    model = Pipeline(stages=[hasher, regression]).fit(training_df)
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    return model.transform(scoring_df).select("serial_id", probability, "renewed")


def _aggregate_yearly_sales(
    versions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row per serial and sale year, with features from that year's versions."""
    is_sale = F.col("transaction_type").isin("N", "R")
    yearly_features = (
        versions.withColumn("year", F.year("created_ts"))
        .filter(
            F.col("serial_id").isNotNull()
            & F.col("year").between(first_year, last_year + 1)
        )
        .groupBy("serial_id", "year")
        .agg(
            F.month(F.max(F.when(is_sale, F.col("created_ts")))).alias("sale_month"),
            # Codes only feed the feature hasher, and integers avoid a sort-based aggregation.
            F.max_by(F.hash(F.upper(F.trim("udac"))), "contract_id").alias("udac"),
            F.max_by(F.hash("source"), "contract_id").alias("source"),
            (F.count_if(has_autorenewal_marker()) > 0).alias("marked"),
            (F.min("contract_id") != F.max("contract_id")).alias("amended"),
            F.round(F.max("contract_term") / 6).alias("term_band"),
            F.floor(F.ln(F.max("transaction_amount"))).alias("price_band"),
        )
    )
    # Window partitions stay small: each serial has at most one row per year.
    next_sale_year = F.lead("year").over(
        Window.partitionBy("serial_id").orderBy("year")
    )
    return (
        yearly_features.filter(F.col("sale_month").isNotNull())
        .withColumn("renewed", fill_null(next_sale_year == F.col("year") + 1, False))
        .filter(F.col("year") <= last_year)
    )
