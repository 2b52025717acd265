"""Anomaly scoring for journal transactions, used to prioritise audit testing."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

# Feature columns for each scored aspect of a transaction.
ASPECTS = {
    "accounts": ["postings", "has_unequal_lines"],
    "amount": ["amount_band", "is_whole_hundred"],
    "timing": ["is_weekend", "batch_hour", "delay_band"],
}


def journal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each transaction, relative to its activity type.

    Each aspect scores -log2 of the relative frequency of its feature values within the activity
    type, so 10 means about one in a thousand. `accounts_score` covers the debited and credited
    accounts and whether line amounts are equal; `amount_score` covers order of magnitude and
    multiples of 100; `timing_score` covers weekends, batch hour and how far the posting is
    backdated. `score` is their sum, and `main_reason` is the highest-scoring aspect.
    """
    journal = read_table(spark, data_dir, "journal_lines")
    transactions = materialize(_build_transaction_profiles(journal), "transactions")
    profile_cols = ["activity_type", *chain.from_iterable(ASPECTS.values())]
    profile_scores = materialize(
        _with_scores(transactions.groupBy(*profile_cols).count()), "rarities"
    )
    scored = join_aggregated_lookup(
        transactions, profile_scores, profile_cols, match_nulls=True
    )

    scores = {aspect: F.col(f"{aspect}_score") for aspect in ASPECTS}
    labelled_scores = (
        F.struct(score.alias("score"), F.lit(aspect).alias("aspect"))
        for aspect, score in scores.items()
    )
    return scored.select(
        "trans_id",
        "account_id",
        "batch_ts",
        "activity_type",
        "postings",
        "amount",
        *scores.values(),
        sum(scores.values()).alias("score"),
        F.greatest(*labelled_scores).aspect.alias("main_reason"),
    )


def _with_scores(profiles: DataFrame) -> DataFrame:
    """Add a score per aspect. The windows run over pre-aggregated counts, one row per profile."""

    def count_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy("activity_type", *columns))

    return profiles.withColumns(
        {
            f"{aspect}_score": F.log2(count_by() / count_by(*columns))
            for aspect, columns in ASPECTS.items()
        }
    )


def _build_transaction_profiles(journal: DataFrame) -> DataFrame:
    """Build one row of features per transaction. Duplicate lines do not affect the result."""
    posting = F.concat_ws(
        ":", fill_null("cr_dr_ind", "?"), fill_null("logical_acnt", "?")
    )
    abs_amount = F.abs("activity_amt")
    delay = F.max(F.datediff("batch_ts", "posting_date"))
    return (
        journal.groupBy("trans_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("account_id", "batch_ts", "activity_type")
            ),
            F.array_join(F.sort_array(F.collect_set(posting)), " ").alias("postings"),
            (F.min(abs_amount) < F.max(abs_amount)).alias("has_unequal_lines"),
            F.max(abs_amount).alias("amount"),
            (F.signum(delay) * F.ceil(F.log2(F.abs(delay) + 1)))
            .cast("int")
            .alias("delay_band"),
        )
        .withColumns(
            {
                "amount_band": F.floor(F.log2("amount")),
                "is_whole_hundred": F.col("amount") == F.round("amount", -2),
                "is_weekend": F.weekday("batch_ts") >= 5,
                "batch_hour": F.hour("batch_ts"),
            }
        )
    )
