"""Data profiling job for an input table."""

from pyspark.sql import DataFrame, SparkSession

from duecast.operators.profiling import column_statistics, quality_report
from duecast.sources.files import read_data
from duecast.sources.storage import base_name


def profile_table(spark: SparkSession, data: str) -> DataFrame:
    """Profile each column of a table: its type, missing values and, if numeric, its distribution."""
    df = read_data(spark, data)
    table_name = base_name(data)
    profile = quality_report(df, table_name).join(
        column_statistics(df, table_name), ["table_name", "column_name"], "left"
    )
    return profile.orderBy("column_name")
