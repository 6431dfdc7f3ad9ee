"""Daily profiles of every feed column, used to detect drift in columns that no predefined check covers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.text import is_blank
from feedwarden.operators.groups import union_with_label
from feedwarden.schemas import Table

# Each value is stored in the field whose type represents it without loss.
_VALUE_TYPES = {"text": "string", "whole": "bigint", "fraction": "decimal(18,6)"}
_METADATA_COLUMNS = ("batch_id", "batch_time", "created_at")


def column_profiles(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return null, blank, zero and distinct counts, min, max and missing share per table, day and column.

    For text columns, min and max are string lengths. `previous_missing_share` is from the table's previous day.
    """
    value_counts = union_with_label(
        "table_name",
        {table.name: _value_counts(table, df) for table, df in tables.items()},
    )
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), F.col("fraction").cast("double")
    )
    value_or_length = F.coalesce(numeric_value, F.length("text"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    profiles = value_counts.groupBy("table_name", "batch_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value_or_length.isNull()).alias("null_count"),
        count_rows_where(F.isnotnull("text") & is_blank("text")).alias("blank_count"),
        count_rows_where(numeric_value == 0).alias("zero_count"),
        F.count(value_or_length).alias("distinct_count"),
        F.min(value_or_length).alias("min_value"),
        F.max(value_or_length).alias("max_value"),
    )
    date_window = Window.partitionBy("table_name", "column_name").orderBy("batch_date")
    with_missing_share = profiles.withColumn(
        "missing_share",
        (F.col("null_count") + F.col("blank_count")) / F.col("row_count"),
    )
    return with_missing_share.withColumn(
        "previous_missing_share", F.lag("missing_share").over(date_window)
    )


def _value_counts(table: Table, df: DataFrame) -> DataFrame:
    """Count occurrences of each value per column and day, in a single scan that pre-aggregates before the shuffle."""
    column_names = [
        name for name in table.columns if name not in (table.key, *_METADATA_COLUMNS)
    ]

    def to_value_struct(index: int, name: str) -> Column:
        target_field = {"string": "text", "int": "whole", "bigint": "whole"}.get(
            table.columns[name], "fraction"
        )
        fields = {
            field: (F.col(name) if field == target_field else F.lit(None)).cast(dtype)
            for field, dtype in _VALUE_TYPES.items()
        }
        return struct_of({"column_no": F.lit(index), **fields})

    unpivoted = F.inline(
        F.array(
            *(to_value_struct(index, name) for index, name in enumerate(column_names))
        )
    )
    grouped = df.select(F.to_date("batch_time").alias("batch_date"), unpivoted).groupBy(
        "batch_date", "column_no", *_VALUE_TYPES
    )
    return grouped.count().withColumn(
        "column_name", F.get(F.lit(column_names), "column_no")
    )
