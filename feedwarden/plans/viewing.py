"""Run a reporting view against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.reports.views import build_report, get_source_tables
from feedwarden.sources.tables import Days, read_tables


def run_view(
    spark: SparkSession, data_dir: str, view_name: str, days: Days, **params: object
) -> DataFrame:
    return build_report(
        view_name,
        read_tables(spark, data_dir, get_source_tables(view_name), days),
        **params
    )
