"""Jobs that pool the left-right question across waves into one row per respondent."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from wavepool.keys import VARIABLE_KEY, WAVE_KEY
from wavepool.operators.crosswalk import attach_targets
from wavepool.operators.harmonize import WAVE_METADATA_COLUMNS, harmonize_wide
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import drop_system_missing
from wavepool.operators.selection import drop_technical_vars, find_role_problems
from wavepool.operators.waves import filter_waves
from wavepool.plans.inputs import read_wave_metadata
from wavepool.plans.scale.question import TARGET, ScaleQuestion
from wavepool.runtime import checkpoint, run_concurrently
from wavepool.sources.archives import Archive, resolve_wide_waves_path
from wavepool.sources.store import LazyTable, Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study


def select_scale_variables(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select each wave's left-right, country, weight and ID variables from the dictionary."""
    question = ScaleQuestion.load(spark, input_dir, study)
    return question.select(read_table(spark, input_dir, "var_dictionary"))


def role_ambiguity_report(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each left-right wave's candidate variables, to reveal missing or ambiguous matches."""
    question = ScaleQuestion.load(spark, input_dir, study)
    return question.candidates(read_table(spark, input_dir, "var_dictionary"))


def scale_crosswalk(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report how each country and left-right code is recoded, with its label and count."""
    question = ScaleQuestion.load(spark, input_dir, study)
    archive = Archive.from_tables(spark, input_dir)
    selection = Lookup.of(question.select(archive.dictionary))
    responses = attach_targets(archive.responses_to(selection), selection)
    return question.crosswalk(responses, selection, archive.value_labels)


def harmonize_scale_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    buckets: int = 0,
) -> DataFrame:
    """Pool the left-right question across all ingested waves, with dates and calibrated weights.

    Writes ``harmonized_scale`` and its audit tables: ``scale_crosswalk``, ``scale_role_problems``
    and ``scale_conflicts``. Tables written with the same number of ``buckets`` can be joined on
    the respondent key without a shuffle.
    """
    archive = Archive.from_tables(spark, input_dir)
    return store_harmonized_scale(
        archive, input_dir, Store(spark, output_dir, buckets), study
    )


def harmonize_scale_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Pool the left-right question directly from downloaded Stata files.

    Writes the same tables as ``harmonize_scale_wide``, plus ``unreadable_files``.
    """
    archive = Archive.from_labelled_files(spark, input_dir)
    return store_harmonized_scale(archive, input_dir, Store(spark, output_dir), study)


def harmonize_scale_from_wide_waves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    waves: str = "",
) -> DataFrame:
    """Pool the left-right question from labelled Parquet tables in ``wide_waves/ID``, or under ``waves`` if set."""
    archive = Archive.from_wide_waves(
        spark, waves or resolve_wide_waves_path(spark, input_dir)
    )
    return store_harmonized_scale(archive, input_dir, Store(spark, output_dir), study)


def store_harmonized_scale(
    archive: Archive, input_dir: str, store: Store, study: Study
) -> DataFrame:
    """Write the tables from ``build_harmonized_scale_tables`` and return ``harmonized_scale``."""
    return store.write_all(
        **build_harmonized_scale_tables(store.spark, archive, input_dir, study)
    )["harmonized_scale"]


def build_harmonized_scale_tables(
    spark: SparkSession, archive: Archive, input_dir: str, study: Study
) -> dict[str, LazyTable]:
    """Build an archive's pooled table and audit tables, using the rules and wave metadata in ``input_dir``.

    The archive's responses are scanned once, and the selected rows are checkpointed for reuse.
    """
    question = ScaleQuestion.load(spark, input_dir, study)
    waves, selection = run_concurrently(
        spark,
        lambda: read_wave_metadata(spark, input_dir, *WAVE_METADATA_COLUMNS),
        lambda: Lookup.of(question.select(archive.dictionary)),
    )
    responses = checkpoint(attach_targets(archive.responses_to(selection), selection))

    def build_pooled_table() -> DataFrame:
        return harmonize_wide(
            checkpoint(question.respondents(responses)), [TARGET], waves
        )

    return dict(
        harmonized_scale=build_pooled_table,
        scale_crosswalk=lambda: question.crosswalk(
            responses, selection, archive.value_labels
        ),
        scale_role_problems=lambda: find_role_problems(
            question.candidates(archive.dictionary)
        ),
        scale_conflicts=lambda: question.conflicts(responses, selection),
        **archive.reports,
    )


def load_scale_respondents(
    spark: SparkSession, input_dir: str, study: Study, without: Sequence[str] = ()
) -> DataFrame:
    """Load the pooled respondents for reporting, without wave dates or weight calibration.

    Roles listed in ``without`` are not read and are treated as missing in every wave.
    """
    question = ScaleQuestion.load(spark, input_dir, study)
    archive = Archive.from_tables(spark, input_dir)
    selection = Lookup.of(question.select(archive.dictionary, without))
    return question.respondents(
        attach_targets(archive.responses_to(selection), selection)
    )


def harmonized_scale(
    spark: SparkSession, input_dir: str, study: Study, without: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as ``harmonize_scale_wide``, without writing them or the audit tables."""
    respondents, waves = run_concurrently(
        spark,
        lambda: checkpoint(load_scale_respondents(spark, input_dir, study, without)),
        lambda: read_wave_metadata(spark, input_dir, *WAVE_METADATA_COLUMNS),
    )
    return harmonize_wide(respondents, [TARGET], waves)


def harmonize_first_waves(
    spark: SparkSession, input_dir: str, study: Study, n_rows: int
) -> DataFrame:
    """Like ``harmonized_scale``, but only for the first waves needed to reach ``n_rows``, each in full."""
    question = ScaleQuestion.load(spark, input_dir, study)
    archive = Archive.from_tables(spark, input_dir)
    selection = Lookup.of(question.select(archive.dictionary))
    coded_vars = selection.narrowed(
        lambda df: drop_technical_vars(df, ["weight", "id"])
    )
    codes = attach_targets(
        drop_system_missing(archive.responses_to(coded_vars)), coded_vars
    )
    # The largest per-variable code count is a lower bound on a wave's respondent count.
    wave_sizes = (
        codes.groupBy(*VARIABLE_KEY, "target_var")
        .count()
        .groupBy(*WAVE_KEY)
        .max("count")
        .orderBy(*WAVE_KEY)
        .take(n_rows)
    )
    row_offsets = accumulate((size for _, size in wave_sizes), initial=0)
    required_waves = [
        wave for (wave, _), offset in zip(wave_sizes, row_offsets) if offset < n_rows
    ]
    limited_selection = selection.narrowed(
        lambda df: filter_waves(df, only=required_waves)
    )
    respondents = checkpoint(
        question.respondents(
            attach_targets(archive.responses_to(limited_selection), limited_selection)
        )
    )
    return harmonize_wide(
        respondents,
        [TARGET],
        read_wave_metadata(spark, input_dir, *WAVE_METADATA_COLUMNS),
    )
