"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.cli import build_parser, main, parse_job_parameters
from ledgerloom.registry import jobs
from ledgerloom.sqltext import load_sql
from tests.support import assert_matches_sql


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in jobs().items())


def test_options_are_converted_to_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["orphan_taxes", "in", "--run-date", "2025-02-03"]).run_date == date(
        2025, 2, 3
    )
    assert parse(
        ["monetary_unit_sample", "in", "--interval", "0.10"]
    ).interval == Decimal("0.10")
    assert (
        parse(["allocation_detail", "in", "--run-date", "2025-02-03"]).order_code
        is None
    )
    assert parse(["cumulative_exclusion_merge", "in", "--years", "2021"]).years == [
        2021
    ]
    assert parse_job_parameters(["journal_gl_extract.last_day=2025-01-31"]) == {
        "journal_gl_extract": {"last_day": date(2025, 1, 31)}
    }
    assert parse_job_parameters(
        ["revenue_by_period.month=11", "revenue_by_period.book=STAT"]
    ) == {"revenue_by_period": {"month": 11, "book": "STAT"}}


@pytest.mark.parametrize("job", ["month_end_close", "revenue_recognition_run"])
def test_run_date_is_required(capsys, job):
    with pytest.raises(SystemExit):
        main([job, "in"])
    assert "required: --run-date" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["revenue_by_period", "late_posting_cutoff"])
def test_job_writes_result_to_output_dir(spark, awkward_dir, tmp_path, capsys, job):
    main([job, awkward_dir, "--output-dir", str(tmp_path)])
    assert "amount" in capsys.readouterr().out
    assert_matches_sql(spark.read.parquet(str(tmp_path)), load_sql(job), awkward_dir)
