"""Tests for the month-end close and the source integrity audit."""

import shutil
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerloom.plans.close.integrity import source_integrity_audit
from ledgerloom.plans.close.month_end import month_end_close
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import SchemaMismatch


def test_close_recomputes_only_reports_with_changed_inputs(
    spark, awkward_dir, tmp_path
):
    def run_close():
        manifest_df = month_end_close(spark, data_dir, output_dir=output_dir)
        return dict(manifest_df.select("job", "control_total").collect())

    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    initial_totals = run_close()
    extract_files = Store(spark, output_dir).files("journal_gl_extract")
    lines = pq.read_table(data_dir / "forecast_lines.parquet")
    negated = pc.negate(lines["trx_amount"])
    corrected = lines.drop_columns("trx_amount").append_column("trx_amount", negated)
    pq.write_table(corrected, data_dir / "forecast_lines.parquet")

    waterfall_total = initial_totals["deferred_revenue_waterfall"]
    assert waterfall_total != 0 and run_close() == initial_totals | {
        "deferred_revenue_waterfall": -waterfall_total
    }
    assert Store(spark, output_dir).files("journal_gl_extract") == extract_files


def test_close_writes_nothing_on_invalid_input(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    for invalid_params in (
        {"no_such_report": {}},
        {"revenue_by_period": {"day": date(2024, 1, 1)}},
    ):
        with pytest.raises(ValueError, match=next(iter(invalid_params))):
            month_end_close(
                spark, data_dir, job_parameters=invalid_params, output_dir=output_dir
            )
    with pytest.raises(
        ValueError, match="mix periods without journal_gl_extract.first_day"
    ):
        month_end_close(
            spark, data_dir, run_date=date(2025, 1, 4), output_dir=output_dir
        )

    entries_path = data_dir / "accounting_entries.parquet"
    pq.write_table(
        pq.read_table(entries_path).drop_columns("functional_amt"), entries_path
    )
    with pytest.raises(SchemaMismatch, match="accounting_entries.functional_amt"):
        month_end_close(spark, data_dir, output_dir=output_dir)
    assert not output_dir.exists()


def test_audit_writes_orphan_keys(spark, awkward_dir, tmp_path):
    source_integrity_audit(spark, awkward_dir, output_dir=tmp_path)
    orphans_df = spark.read.parquet(str(tmp_path)).filter(
        "relation = 'journal_lines.account_id'"
    )
    assert sorted(row.orphan_key for row in orphans_df.collect()) == [11, 12]
