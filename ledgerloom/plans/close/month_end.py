"""All monthly reports from one call."""

import inspect
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import RUN_DATE
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.plans.invoices.loads import invoice_detail_for_month
from ledgerloom.plans.ledger.extracts import journal_gl_extract
from ledgerloom.plans.revenue.positions import asset_liability_position
from ledgerloom.plans.revenue.postings import (
    deferred_revenue_ar_extract,
    deferred_revenue_release_extract,
    revenue_by_period,
)
from ledgerloom.plans.revenue.schedules import deferred_revenue_waterfall
from ledgerloom.plans.tax.reconciliation import charge_tax_reconciliation
from ledgerloom.sources.fingerprints import table_fingerprint
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import check_tables


class ReportSpec(NamedTuple):
    """A report's control column, its input tables, and the parameters that set its own period."""

    total_of: str
    tables: tuple[str, ...]
    period: tuple[str, ...] = ()


_POSTING_TABLES = ("accounting_entries", "revenue_items")
_INVOICE_TABLES = ("invoice_lines", "billing_accounts")
_JOURNAL_TABLES = ("journal_lines", "gl_rules")
REPORTS = {
    journal_gl_extract: ReportSpec(
        "activity_amt", _JOURNAL_TABLES, ("first_day", "last_day")
    ),
    invoice_detail_for_month: ReportSpec(
        "line_amt", ("invoice_files", *_INVOICE_TABLES), ("month",)
    ),
    charge_tax_reconciliation: ReportSpec(
        "charge_amount",
        ("journal_lines", "ar_elements", "product_issues", *_INVOICE_TABLES),
    ),
    asset_liability_position: ReportSpec(
        "net_amount", _POSTING_TABLES, ("fiscal_year", "fiscal_month")
    ),
    deferred_revenue_ar_extract: ReportSpec("je_amount", _POSTING_TABLES),
    deferred_revenue_release_extract: ReportSpec("je_amount", _POSTING_TABLES),
    deferred_revenue_waterfall: ReportSpec(
        "amount", ("forecast_lines", "revenue_items")
    ),
    revenue_by_period: ReportSpec("amount", _POSTING_TABLES, ("year", "month")),
}
INPUT_TABLES = sorted({table for report in REPORTS.values() for table in report.tables})


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    job_parameters: Mapping[str, Mapping[str, object]] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the monthly reports, store each, and return a manifest of row counts and control totals.

    `run_date` goes to every report that takes one. `job_parameters` maps a report's name to its
    other keyword arguments. The default periods belong to the default run date, so on any other
    the reports that have a period of their own must be given it there.

    The inputs are checked before anything is written. The reports run side by side, and each is
    committed as a table of its name when it is complete. A later run on the same folder does only
    those that are missing or whose parameters or input files have changed. The table `manifest` is
    there only while it agrees with the stored reports.
    """
    arguments = _resolve_report_arguments(run_date, job_parameters or {})
    check_tables(spark, data_dir, INPUT_TABLES)
    store = Store(spark, output_dir)
    inputs = {
        table: table_fingerprint(spark, data_dir, table) for table in INPUT_TABLES
    }
    notes = {
        job: {
            "parameters": {key: str(value) for key, value in arguments[job].items()},
            "inputs": {table: inputs[table] for table in report.tables},
        }
        for job, report in REPORTS.items()
    }
    due = [job for job in REPORTS if store.progress.get(job.__name__) != notes[job]]

    def write(job: Callable[..., DataFrame]) -> DataFrame:
        return job(
            spark, data_dir, **arguments[job], output_dir=store.new_folder(job.__name__)
        )

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        runs = {
            pool.submit(inheritable_thread_target(spark)(write), job): job
            for job in due
        }
        for run in as_completed(runs):
            if run.exception() is None:
                job = runs[run]
                with store.commit() as draft:
                    draft.withdraw("manifest")
                    draft.publish(job.__name__, run.result())
                    draft.progress[job.__name__] = notes[job]
    # A failure is raised only now, so that it does not cost the reports that succeeded.
    for run in runs:
        run.result()

    with store.commit() as draft:
        manifest = draft.replace("manifest", _build_manifest(store))
    return manifest


def _resolve_report_arguments(
    run_date: date, job_parameters: Mapping[str, Mapping[str, object]]
) -> dict:
    """The full keyword arguments of each report. Unknown names and unset periods are errors."""
    unknown = job_parameters.keys() - {job.__name__ for job in REPORTS}
    if unknown:
        raise ValueError(f"not reports of the close: {', '.join(sorted(unknown))}")
    unset = [
        f"{job.__name__}.{name}"
        for job, report in REPORTS.items()
        for name in report.period
        if name not in job_parameters.get(job.__name__, {})
    ]
    if unset and run_date != RUN_DATE:
        raise ValueError(
            f"a close on {run_date} would mix periods without {', '.join(unset)}"
        )
    arguments = {}
    for job in REPORTS:
        defaults = dict(inspect.getfullargspec(job).kwonlydefaults)
        del defaults["output_dir"]
        given = job_parameters.get(job.__name__, {})
        if not given.keys() <= defaults.keys():
            raise ValueError(f"{job.__name__} takes only {', '.join(defaults)}")
        shared = {"run_date": run_date} if "run_date" in defaults else {}
        arguments[job] = {**defaults, **shared, **given}
    return arguments


def _build_manifest(store: Store) -> DataFrame:
    rows = (
        store.read(job.__name__).agg(
            F.lit(job.__name__).alias("job"),
            F.count("*").alias("row_count"),
            sum_or_zero(report.total_of).alias("control_total"),
        )
        for job, report in REPORTS.items()
    )
    return reduce(DataFrame.union, rows).hint("rebalance")
