"""Transformations shared by the decoded polls of all feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_poll_status(decoded_df: DataFrame) -> DataFrame:
    """Add `status` and `record_count`. Any decodable poll is a success, even if it is empty or has invalid records."""
    status = F.when(F.isnull("failure_stage"), "success").otherwise("failed")
    return decoded_df.withColumns(
        {
            "status": status,
            "record_count": F.coalesce(F.array_size("records"), F.lit(0)),
        }
    )


def explode_records(
    decoded_df: DataFrame, *poll_columns: str, records: Column | str = "records"
) -> DataFrame:
    """Return one row per record with `poll_columns`, `record_no` (1-based, in feed order) and the record's fields."""
    # Catalyst adds a non-empty filter to an inner explode, which would evaluate the whole array twice.
    exploded_df = decoded_df.select(
        *poll_columns, F.posexplode_outer(records).alias("position", "record")
    )
    return exploded_df.filter(F.col("position").isNotNull()).select(
        *poll_columns, (F.col("position") + 1).alias("record_no"), "record.*"
    )
