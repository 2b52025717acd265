"""Test models against baselines on held-out data, for data leakage, and on edge-case input."""

import math
import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from ledgerloom.models.account_suggestion import gl_account_suggestion
from ledgerloom.models.anomalies import journal_anomaly_scores
from ledgerloom.models.billing import billing_forecast
from ledgerloom.models.prices import selling_price_model
from ledgerloom.models.renewals import renewal_propensity
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import read_table
from tests.rows import make_contract_version, journal_line
from tests.support import assert_same_rows, connect_duckdb, fetch_sql_rows, write_table


def error_ratio(actual, predicted, baseline):
    """Return the total absolute error of the predictions divided by that of the baseline."""

    def total_absolute_error(estimates):
        pairs = zip(actual, estimates, strict=True)
        return sum(abs(float(value) - float(estimate)) for value, estimate in pairs)

    return total_absolute_error(predicted) / total_absolute_error(baseline)


def copy_with_replaced_table(data_dir, target_dir, table, sql):
    """Copy all tables to `target_dir`, replacing `table` with the result of `sql`."""
    for name in SCHEMAS.keys() - {table}:
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    connect_duckdb(data_dir).execute(f"COPY ({sql}) TO '{target_dir}/{table}.parquet'")
    return target_dir


def test_account_suggestions_generalise_to_unseen_combinations(spark, sample_dir):
    suggested = {
        row[0]: row[2] for row in gl_account_suggestion(spark, sample_dir).collect()
    }
    held_out = [
        line
        for line in fetch_sql_rows("lines_to_suggest", sample_dir)
        if line[1] is not None
    ]
    for lines in (held_out, [line for line in held_out if line[3]]):
        errors = sum(
            suggested[journal_id] != account for journal_id, account, _, _ in lines
        )
        baseline_errors = sum(
            most_frequent != account for _, account, most_frequent, _ in lines
        )
        assert errors <= 0.75 * baseline_errors


def test_every_edge_case_line_gets_a_known_account(spark, awkward_dir):
    rows = gl_account_suggestion(spark, awkward_dir).collect()
    expected = fetch_sql_rows("lines_to_suggest", awkward_dir)
    assert_same_rows([row[:2] for row in rows], [line[:2] for line in expected])
    accounts = {row[3] for row in fetch_sql_rows("gl_monthly_backfill", awkward_dir)}
    assert {row.suggested_account for row in rows} <= accounts - {None}
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_renewal_scores_meet_minimum_auc(spark, large_sample_dir):
    rows = renewal_propensity(spark, large_sample_dir).collect()
    assert_same_rows(
        [row[::2] for row in rows], fetch_sql_rows("serials_to_score", large_sample_dir)
    )
    scores = pd.DataFrame(rows, columns=["serial_id", "probability", "renewed"])
    n_renewed = scores.renewed.sum()
    n_lapsed = (~scores.renewed).sum()
    u_statistic = (
        scores.probability.rank()[scores.renewed].sum()
        - n_renewed * (n_renewed + 1) / 2
    )
    assert u_statistic / (n_renewed * n_lapsed) >= 0.58


def test_renewal_scores_do_not_leak_future_data(spark, sample_dir, tmp_path):
    history_sql = "SELECT * FROM contract_versions WHERE year(created_ts) <= 2023"
    history_dir = copy_with_replaced_table(
        sample_dir, tmp_path, "contract_versions", history_sql
    )
    scores = [
        renewal_propensity(spark, path).drop("renewed")
        for path in (sample_dir, history_dir)
    ]
    assert_same_rows(scores[0].collect(), scores[1].collect())


@pytest.mark.parametrize("years", [[2023], [2021, 2023], [2022, 2023]])
def test_renewal_scores_with_empty_or_single_class_training_data(
    spark, tmp_path, years
):
    sale = {"source": "KGEN", "serial_id": 1, "transaction_type": "N"}
    versions = [
        sale | {"contract_id": year, "created_ts": datetime(year, 5, 1)}
        for year in years
    ]
    write_table(tmp_path, "contract_versions", versions)
    (score,) = renewal_propensity(spark, tmp_path).collect()
    assert 0 <= score.probability <= 1 and score.renewed is False


def test_price_model_halves_median_baseline_error(spark, sample_dir):
    _, _, predicted = zip(*sorted(selling_price_model(spark, sample_dir).collect()))
    _, actual, medians = zip(*sorted(fetch_sql_rows("items_to_price", sample_dir)))
    assert error_ratio(actual, predicted, medians) <= 0.5


def test_predicted_prices_are_valid_and_have_no_target_leakage(
    spark, awkward_dir, tmp_path
):
    rows = selling_price_model(spark, awkward_dir).collect()
    expected = fetch_sql_rows("items_to_price", awkward_dir)
    assert_same_rows([row[:2] for row in rows], [item[:2] for item in expected])
    assert all(0 <= row.predicted_amount < math.inf for row in rows)

    tripled_sql = """
        SELECT * REPLACE (
            (transaction_amount * if(year(created_ts) >= 2024, 3, 1))::DECIMAL(18, 2)
                AS transaction_amount
        ) FROM contract_versions
    """
    modified_dir = copy_with_replaced_table(
        awkward_dir, tmp_path, "contract_versions", tripled_sql
    )
    modified_rows = selling_price_model(spark, modified_dir).collect()
    assert_same_rows([row[::2] for row in modified_rows], [row[::2] for row in rows])


def test_three_sales_shift_predicted_segment_price(spark, tmp_path):
    versions = [make_contract_version(n, item_id=f"I{n}") for n in range(20)]
    versions += [
        make_contract_version(n, item_id=f"I{n}", udac="BIG") for n in range(20, 24)
    ]
    for sale in versions[20:]:
        sale["transaction_amount"] = 320
    versions[-1]["created_ts"] = datetime(2024, 5, 1)
    write_table(tmp_path, "contract_versions", versions)
    write_table(tmp_path, "product_issues", [])
    (prediction,) = selling_price_model(spark, tmp_path).collect()
    assert prediction.predicted_amount == pytest.approx(10 * 32 ** (3 / 5), rel=0.002)


def test_three_year_old_charge_affects_forecast(spark, tmp_path):
    def make_charge(journal_id, entity, weeks_ago, amount):
        batch_ts = datetime(2024, 10, 28) - timedelta(weeks=weeks_ago)
        fields = {
            "logical_acnt": "UNBILLED",
            "activity_type": "CHGR",
            "business_entity": entity,
        }
        return journal_line(
            journal_id, batch_ts=batch_ts, activity_amt=amount, **fields
        )

    recent = [make_charge(1, "A", 0, 500), make_charge(2, "B", 0, 500)]
    write_table(
        tmp_path,
        "journal_lines",
        [*recent, make_charge(3, "A", 156, 1), make_charge(4, "B", 156, 900)],
    )
    monday_rows = (
        billing_forecast(spark, tmp_path).where("batch_day = '2024-11-04'").collect()
    )
    assert len({row.forecast_amount for row in monday_rows}) == 2


def test_billing_forecast_beats_previous_month_mean(spark, large_sample_dir):
    *_, forecast = zip(*sorted(billing_forecast(spark, large_sample_dir).collect()))
    *_, actual, october_means = zip(
        *sorted(fetch_sql_rows("days_to_forecast", large_sample_dir))
    )
    assert error_ratio(actual, forecast, october_means) <= 0.8


def test_billing_forecast_is_complete_and_has_no_target_leakage(
    spark, awkward_dir, tmp_path
):
    rows = billing_forecast(spark, awkward_dir).collect()
    expected = fetch_sql_rows("days_to_forecast", awkward_dir)
    assert_same_rows([row[:3] for row in rows], [day[:3] for day in expected])
    assert all(math.isfinite(row.forecast_amount) for row in rows)

    history_sql = "SELECT * FROM journal_lines WHERE batch_ts < TIMESTAMP '2024-11-01'"
    forecast_df = billing_forecast(
        spark,
        copy_with_replaced_table(awkward_dir, tmp_path, "journal_lines", history_sql),
    )
    assert_same_rows(
        forecast_df.drop("actual_amount").collect(),
        [(*row[:2], row[3]) for row in rows],
    )


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    anomalies = {
        1: {"activity_amt": Decimal("90000.00")},
        2: {"batch_ts": datetime(2024, 10, 6, 15)},
        3: {"logical_acnt": "CASH"},
    }
    lines = []
    for trans_id in range(1, 400):
        defaults = {
            "trans_id": trans_id,
            "activity_amt": Decimal(20 + trans_id % 70),
            "batch_ts": datetime(2024, 10, 7, 1) + timedelta(days=trans_id % 5),
        }
        credit = {"cr_dr_ind": "CR", "logical_acnt": "UNBILLED"}
        lines.append(
            journal_line(2 * trans_id) | defaults | anomalies.get(trans_id, {})
        )
        lines.append(
            journal_line(2 * trans_id + 1)
            | defaults
            | credit
            | anomalies.get(trans_id, {})
        )
    write_table(tmp_path, "journal_lines", lines + lines[-1:])

    scores = journal_anomaly_scores(spark, tmp_path).collect()
    scores.sort(key=lambda row: -row.score)
    reasons = {row.trans_id: row.main_reason for row in scores[:3]}
    assert reasons == {1: "amount", 2: "timing", 3: "accounts"}
    assert scores[2].score > 2 * scores[3].score


def test_every_edge_case_transaction_gets_a_finite_score(spark, awkward_dir):
    scores = journal_anomaly_scores(spark, awkward_dir).collect()
    expected = set(
        read_table(spark, awkward_dir, "journal_lines").select("trans_id").collect()
    )
    assert_same_rows([row[:1] for row in scores], expected)
    assert all(0 <= row.score < math.inf for row in scores)
