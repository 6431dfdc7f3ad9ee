"""Read and write standard CSV (RFC 4180 quoting, UTF-8, a header in every file) for use with other tools.

Values round-trip losslessly, except that empty strings and nulls are both written as an empty field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark trims whitespace, escapes quotes with a backslash and truncates timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Values may contain line breaks, so files are not splittable. Keep each file small enough for a single task.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV, overwriting the directory at `path`."""
    writer = df.write.options(
        timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at `path` and return a DataFrame that reads the written files."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
