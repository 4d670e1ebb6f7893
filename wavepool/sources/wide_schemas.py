"""Read the schemas and labels of wide waves from their Parquet footers."""

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from wavepool.runtime import (
    run_concurrently,
    chunked,
    map_batches,
    ensure_parallelism,
    materialize_parts,
)
from wavepool.sources.direct_files import is_pyarrow_accessible, open_file
from wavepool.sources.filesystem import escape_glob

LABEL_KEY = "label"
VALUE_LABELS_KEY = "value_labels"
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# Spark types for unsigned integers, keyed by bit width.
_UNSIGNED_TO_SPARK_TYPE = {8: "short", 16: "integer", 32: "long", 64: "decimal(20,0)"}
_FOOTER_RESULT_SCHEMA = "folder string, schema string"
_MAX_CONCURRENT_WAVES = 32


def read_schemas(first_files: DataFrame, root: str) -> DataFrame:
    """Return each ``folder`` with the Spark ``schema``, as JSON, of the file at its ``path``.

    All footers are read in a single job. If PyArrow cannot access the storage, Spark infers each wave's
    schema separately instead.
    """
    spark = first_files.sparkSession
    if is_pyarrow_accessible(spark, root):
        return map_batches(
            ensure_parallelism(first_files), _read_footers, _FOOTER_RESULT_SCHEMA
        )

    def infer_schema(folder: str, path: str) -> tuple[str, str]:
        return folder, spark.read.parquet(escape_glob(path)).schema.json()

    chunks = chunked(
        first_files.select("folder", "path").collect(), _MAX_CONCURRENT_WAVES
    )
    results = (
        run_concurrently(spark, *(partial(infer_schema, *file) for file in chunk))
        for chunk in chunks
    )
    return materialize_parts(
        spark,
        (spark.createDataFrame(list(rows), _FOOTER_RESULT_SCHEMA) for rows in results),
        _FOOTER_RESULT_SCHEMA,
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = pa.array(
            map(_read_schema_json, batch["path"].to_pylist()), pa.string()
        )
        yield pa.record_batch({"folder": batch["folder"], "schema": schemas})


def _read_schema_json(path: str) -> str:
    with open_file(path) as file:
        footer = pq.read_metadata(file)
    spark_schema = json.loads((footer.metadata or {}).get(SPARK_SCHEMA_KEY, "{}"))
    spark_fields = {field["name"]: field for field in spark_schema.get("fields", ())}
    file_fields = (
        {"name": field.name, "type": _to_spark_type(field.type)}
        for field in footer.schema.to_arrow_schema()
    )
    return json.dumps(
        {
            "fields": [
                field | spark_fields.get(field["name"], {}) for field in file_fields
            ]
        }
    )


def _to_spark_type(arrow_type: pa.DataType) -> str:
    """Map an Arrow type to a Spark type.

    Unsupported types fall back to string, which is harmless unless the column is selected.
    """
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TO_SPARK_TYPE[arrow_type.bit_width]
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).jsonValue()
    except PySparkTypeError:
        return "string"
