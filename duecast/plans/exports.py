"""Schema inference for the branch offices' CSV exports archived in the ``export_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from duecast.sources.exports import infer_column_types, lines_from_table
from duecast.sources.tables import read_table


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its values to reveal schema mismatches between files."""
    export_lines = read_table(spark, data_dir, "export_lines")
    return infer_column_types(
        lines_from_table(export_lines.filter("endswith(file_name, '.csv')"))
    )
