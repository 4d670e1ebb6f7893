"""Jobs that ingest the download directory into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.keys import VARIABLE_KEY
from wavepool.operators.waves import attach_wave_metadata, choose_partition_columns
from wavepool.plans.dictionary.upkeep import PUBLISHED_WAVE_COLUMNS
from wavepool.plans.inputs import read_wave_metadata
from wavepool.runtime import checkpoint, run_concurrently
from wavepool.sources.csv_waves import csv_problems, csv_responses, split_csv_files
from wavepool.sources.labelled_waves import (
    describe_files,
    extract_dictionary,
    embedded_value_labels,
    decode_labelled_responses,
    split_files,
    unreadable_files,
)
from wavepool.sources.store import Store
from wavepool.sources.wave_files import (
    select_latest_files,
    list_latest_files,
    read_wave_files,
)


def discover_wave_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each wave's latest data file, ignoring older versions, notes and partial downloads."""
    return list_latest_files(read_wave_files(spark, input_dir))


def ingest_labelled_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the responses, dictionary rows and value labels of each wave's latest Stata file.

    Returns the stored ``responses``. Unreadable files are recorded in ``unreadable_files`` with the
    reason, with no fallback to an older version. To enable data skipping in downstream jobs, responses
    are sorted by wave and variable, and partitioned by wave when there are very many large waves.
    """
    splits = split_files(select_latest_files(read_wave_files(spark, input_dir), "dta"))
    n_waves, n_bytes = splits.agg(
        F.count_if(F.col("n_respondents") > 0), F.sum("n_bytes")
    ).first()
    return Store(spark, output_dir).write_all(
        {"responses": choose_partition_columns(n_waves, n_bytes or 0)},
        responses=decode_labelled_responses(splits).sortWithinPartitions(
            *VARIABLE_KEY, "caseid"
        ),
        var_dictionary=extract_dictionary(splits),
        value_labels=embedded_value_labels(splits),
        unreadable_files=unreadable_files(splits),
    )["responses"]


def build_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the variable dictionary from the latest Stata files and join it with wave metadata."""
    file_metadata, waves = run_concurrently(
        spark,
        lambda: checkpoint(
            describe_files(
                select_latest_files(read_wave_files(spark, input_dir), "dta")
            )
        ),
        lambda: read_wave_metadata(spark, input_dir, *PUBLISHED_WAVE_COLUMNS),
    )
    return Store(spark, output_dir).write_all(
        file_dictionary=attach_wave_metadata(extract_dictionary(file_metadata), waves),
        unreadable_files=unreadable_files(file_metadata),
    )["file_dictionary"]


def extract_value_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract value labels from the latest Stata files so they remain available after pooling."""
    files = select_latest_files(read_wave_files(spark, input_dir), "dta")
    return embedded_value_labels(describe_files(files))


def stack_csv_waves(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the latest CSV exports, each parsed with its own header, into long-format responses.

    Malformed records and files are written to ``csv_quarantine`` with their path.
    """
    splits = split_csv_files(
        select_latest_files(read_wave_files(spark, input_dir), "csv")
    )
    return Store(spark, output_dir).write_all(
        csv_responses=csv_responses(splits), csv_quarantine=csv_problems(splits)
    )["csv_responses"]
