"""Schemas and readers for the input tables.

Each table is stored in the input directory as ``NAME.parquet``, a file or a directory. Batch jobs also
accept a spreadsheet export, ``NAME.csv``, or a table of that name written there by an upstream job.
"""

from pyspark.sql import DataFrame, SparkSession

from wavepool.sources import filesystem
from wavepool.sources.csv_tables import read_csv_table
from wavepool.sources.store import Store
from wavepool.sources.wave_tables import WaveTables

SCHEMAS = {
    "responses": "archive_id string, caseid bigint, var_name string, value_code string",
    "var_dictionary": "archive_id string, var_name string, var_label string, var_pos int",
    "value_labels": "archive_id string, var_name string, value_code string, value_label string",
    "survey_waves": (
        "archive_id string, programme string, wave string, timeframe string, description string"
    ),
    "var_groups": "archive_id string, var_group string, var_label string",
    "wave_files": "file_path string, modified_at timestamp_ntz, content binary",
    "dictionary_updates": (
        "archive_id string, release_no int, var_name string, var_label string, var_pos int, "
        "received_at timestamp_ntz"
    ),
    "crosswalk_edits": (
        "edit_id bigint, archive_id string, var_name string, value_code string, "
        "target_var string, target_value string, withdrawn boolean, edited_at timestamp_ntz"
    ),
    "codebook_lines": "line_id bigint, archive_id string, entry string, n bigint",
    "interviews": (
        "interview_id bigint, survey_round int, country string, interviewer_id bigint, "
        "survey_mode string, interviewed_at timestamp_ntz, received_at timestamp_ntz, "
        "weight double, sex int, age int, education int, lr int, trust_parliament int, "
        "trust_government int, trust_parties int, trust_courts int, trust_police int, "
        "trust_press int, remark string"
    ),
    "countries": (
        "country string, countryn string, macro_region string, adults bigint, "
        "female_share double, young_share double, old_share double"
    ),
    "label_rules": "rule_no bigint, kind string, pattern string, replacement string",
}
# Tables ingested from wave files, and the name under which a synced archive stores them together.
INGESTED_TABLES = ("responses", "var_dictionary", "value_labels")
SYNCED_ARCHIVE = "wave_archive"
CROSSWALK_SCHEMA = (
    "archive_id string, var_name string, target_var string, value_code string, value string, n bigint, "
    "target_value string, status string"
)


def table_path(input_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the input directory."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without deduplicating rows."""
    schema = SCHEMAS[name]
    parquet_path = table_path(input_dir, name)
    if not filesystem.exists(spark, parquet_path):
        if filesystem.exists(spark, csv_path := f"{input_dir}/{name}.csv"):
            return read_csv_table(spark, csv_path, schema, line_end=None)
        store = Store(spark, input_dir)
        if name in INGESTED_TABLES and store.current(SYNCED_ARCHIVE):
            return WaveTables(store, SYNCED_ARCHIVE, {name: schema}).read(name)
        parquet_path = store.current(name) or parquet_path
    ordered_columns = [field.split()[0] for field in schema.split(", ")]
    return spark.read.schema(schema).parquet(parquet_path).selectExpr(*ordered_columns)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed, externally edited crosswalk from a CSV file, a CSV directory or a Parquet table."""
    filesystem.require_exists(spark, path)
    if next(filesystem.list_visible_names(spark, path), "").endswith(".csv"):
        return read_csv_table(spark, path, CROSSWALK_SCHEMA, line_end=None)
    return spark.read.parquet(path)


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    filesystem.require_exists(spark, table_path(input_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(table_path(input_dir, f"{{{name}}}"))
