"""Data quality checks that fail a job before it produces an incorrect result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_unique_key(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> DataFrame:
    """Drop repeated rows, and fail the query that meets two differing rows for one key.

    The check rides on the aggregation that removes the repeats, so it costs no pass of its own.
    """
    payload = F.struct(*(name for name in df.columns if name not in key_cols))
    min_max = df.groupBy(*key_cols).agg(
        F.min(payload).alias("_row"), F.max(payload).alias("_other")
    )
    error_message = F.concat_ws(
        " ", F.lit(f"{table_name} has differing rows for"), *key_cols
    )
    validated = min_max.filter(
        F.assert_true(F.col("_row") == F.col("_other"), error_message).isNull()
    )
    return validated.select(*key_cols, "_row.*").select(*df.columns)
