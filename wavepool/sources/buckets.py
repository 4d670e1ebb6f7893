"""Parquet tables bucketed by respondent key. Large waves spread across all buckets, which avoids skew.

Spark supports bucketing only through its catalog. A directory is registered as an external table only
while it is being written or opened, so nothing depends on the catalog afterwards.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavepool.keys import RESPONDENT_KEY
from wavepool.sources import filesystem

# Stores the bucket count and the schema, since an empty table has no data files.
_MARKER = "_BUCKETS"


def write_bucketed_table(df: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Write one sorted file per bucket to a new directory, and return the written table."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, *RESPONDENT_KEY)
        .write.bucketBy(n_buckets, *RESPONDENT_KEY)
        .sortBy(*RESPONDENT_KEY)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=filesystem.qualify_path(spark, path)
        )
        filesystem.create_marker(
            spark, f"{path}/{_MARKER}", json.dumps([n_buckets, df.schema.jsonValue()])
        )
        return spark.table(table_name)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether a directory was written by ``write_bucketed_table``."""
    return filesystem.exists(spark, f"{path}/{_MARKER}")


def read_bucketed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed_table``, exposing its bucketing to Spark."""
    n_buckets, schema_json = json.loads(
        filesystem.read_marker(spark, f"{path}/{_MARKER}")
    )
    schema = StructType.fromJson(schema_json)
    keys = ", ".join(RESPONDENT_KEY)
    bucket_spec = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n_buckets:d} BUCKETS"
    with _temp_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :folder"
        spark.sql(statement, {"folder": filesystem.qualify_path(spark, path)})
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"wavepool_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
