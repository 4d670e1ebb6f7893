"""Lossless reading and writing of tables as RFC 4180 CSV."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV files, failing on a header or record that does not match the schema.

    With ``line_end=None`` the line ending is auto-detected, and line breaks in fields are normalized to LF.
    """
    # Spark reads any field that equals nullValue as null, quoted or not. Using a sentinel that
    # never occurs in the data ensures that only unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        path, multiLine=True, lineSep=line_end, mode="FAILFAST", enforceSchema=False
    )
