"""A common interface over the wave data sources used for harmonization."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wavepool.keys import VARIABLE_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.waves import prefilter_by_keys
from wavepool.sources import labelled_waves, wide_waves
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table
from wavepool.sources.wave_files import select_latest_files, read_wave_files


@dataclass(frozen=True)
class Archive:
    """Survey waves and their metadata. Responses are loaded lazily, after variables are selected."""

    dictionary: DataFrame
    value_labels: DataFrame
    # Loads responses for the selected variables. May include extra rows that the source cannot cheaply filter out.
    responses_to: Callable[[Lookup], DataFrame]
    # Input diagnostics, such as unreadable files, to be stored alongside any result.
    reports: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, spark: SparkSession, input_dir: str) -> "Archive":
        """Load the ingested ``responses``, ``var_dictionary`` and ``value_labels`` tables."""

        def load_responses(selection: Lookup) -> DataFrame:
            return prefilter_by_keys(
                read_table(spark, input_dir, "responses"), selection, VARIABLE_KEY
            )

        dictionary = read_table(spark, input_dir, "var_dictionary")
        return cls(
            dictionary, read_table(spark, input_dir, "value_labels"), load_responses
        )

    @classmethod
    def from_labelled_files(cls, spark: SparkSession, input_dir: str) -> "Archive":
        """Load the latest Stata file for each wave in ``wave_files``."""
        splits = labelled_waves.split_files(
            select_latest_files(read_wave_files(spark, input_dir), "dta")
        )
        return cls(
            labelled_waves.extract_dictionary(splits),
            labelled_waves.embedded_value_labels(splits),
            lambda selection: labelled_waves.decode_labelled_responses(
                splits, selection
            ),
            {"unreadable_files": labelled_waves.unreadable_files(splits)},
        )

    @classmethod
    def from_wide_waves(cls, spark: SparkSession, root: str) -> "Archive":
        """Load wide Parquet tables with labelled columns from the ``ROOT/ID`` directories."""
        waves = wide_waves.read_waves(spark, root)
        return cls(
            wide_waves.extract_variable_codebook(waves),
            wide_waves.extract_column_value_labels(waves),
            lambda selection: wide_waves.load_wide_responses(waves, selection),
        )


def resolve_wide_waves_path(spark: SparkSession, input_dir: str) -> str:
    """Return the input's ``wide_waves`` directory, or its current version if a job stored it there."""
    store = Store(spark, input_dir)
    return store.current("wide_waves") or store.folder("wide_waves")
