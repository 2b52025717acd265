"""Parquet writer for reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.sources.files import list_names
from ledgerloom.sources.scratch import scratch_folder


def write_report(
    report: DataFrame, output_dir: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a report as Parquet and return a DataFrame that reads it back.

    The directory must be new or empty, so a published report is never overwritten. If `output_dir`
    is not set, the report is written to a new scratch directory.
    """
    spark = report.sparkSession
    report_dir = str(output_dir or scratch_folder(spark, "report"))
    if list_names(spark, report_dir):
        raise FileExistsError(f"{report_dir} is not empty; choose a new output folder")
    report.write.mode("append").partitionBy(*partition_by).parquet(report_dir)
    return spark.read.schema(report.schema).parquet(report_dir).select(report.columns)
