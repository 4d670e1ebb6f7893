"""Trend reports and quality checks for the pooled left-right question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.keys import CELL_KEY, RESPONDENT_KEY
from wavepool.operators import trends
from wavepool.operators.countries import (
    attach_country_names,
    compute_country_spans,
    filter_cohort,
)
from wavepool.operators.waves import (
    attach_wave_metadata,
    bucket_waves,
    format_wave_list,
    rank_waves,
)
from wavepool.operators.weighting import (
    is_miscalibrated,
    require_calibrated,
    summarize_weights,
)
from wavepool.plans.inputs import filter_study_countries, read_wave_metadata
from wavepool.plans.scale.pooling import (
    harmonize_first_waves,
    harmonized_scale,
    load_scale_respondents,
)
from wavepool.plans.scale.question import TARGET
from wavepool.runtime import checkpoint, checkpoint_with_aggregates
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study

DATED_CELL = ("archive_id", "year", "wave", "mid_survey", "country")


def scale_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Mean left-right placement with its 95% interval, by wave and long-surveyed country.

    It is estimated from the stored harmonized table, and written only if the weights there average 1.
    """
    store = Store(spark, output_dir)
    harmonized = store.write(
        "harmonized_scale", harmonized_scale(spark, input_dir, study)
    )
    means = trends.cell_means(
        harmonized, TARGET, DATED_CELL, also=[is_miscalibrated().alias("is_off")]
    )
    cells, (n_miscalibrated,) = checkpoint_with_aggregates(means, F.count_if("is_off"))
    if n_miscalibrated:
        require_calibrated(harmonized, CELL_KEY)
    cohort = filter_cohort(
        cells.drop("is_off"), study.cohort_before_year, study.cohort_excluded_countries
    )
    return store.write(
        "scale_trend",
        _with_country_names(
            filter_study_countries(cohort, input_dir, study), input_dir, DATED_CELL
        ),
    )


def nonresponse_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """The weighted share who gave no left-right placement, by wave and long-surveyed country."""
    store = Store(spark, output_dir)
    harmonized = store.write(
        "harmonized_scale", harmonized_scale(spark, input_dir, study)
    )
    cells = _filter_cohort(trends.missing_shares(harmonized, TARGET, DATED_CELL), study)
    asked_cells = trends.drop_unasked_cells(
        filter_study_countries(cells, input_dir, study)
    )
    return store.write(
        "nonresponse_trend", _with_country_names(asked_cells, input_dir, DATED_CELL)
    )


def wave_to_wave_change(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag jumps in a country's left-right trend, which may be real shifts or recoding errors."""
    respondents = harmonized_scale(spark, input_dir, study, without=["id"])
    cells = trends.cell_means(respondents, TARGET, DATED_CELL)
    return trends.compute_wave_changes(_filter_cohort(cells, study))


def scale_ratio_estimates(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute left-right means over non-missing answers only, to assess non-response bias in the trend."""
    return trends.ratio_means(
        harmonized_scale(spark, input_dir, study, without=["id"]), TARGET, CELL_KEY
    )


def scale_distribution(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the weighted share of each left-right position per cell, to show polarization."""
    respondents = load_scale_respondents(spark, input_dir, study, without=["id"])
    return trends.answer_distribution(respondents, TARGET, CELL_KEY)


def weights_check(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize the calibrated weights per cell, to check that they average 1 and show their dispersion."""
    return summarize_weights(
        harmonized_scale(spark, input_dir, study, without=["id"]), CELL_KEY
    )


def country_cohort(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report when each country joined the left-right series and whether it is in the long-run trend cohort."""
    respondents = load_scale_respondents(
        spark, input_dir, study, without=["id", "weight"]
    )
    with_metadata = attach_wave_metadata(
        respondents, read_wave_metadata(spark, input_dir, "year")
    )
    spans = compute_country_spans(
        with_metadata, study.cohort_before_year, study.cohort_excluded_countries
    )
    return _with_country_names(spans, input_dir, ("country",))


def wave_listing(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY, n_lines: int = 7
) -> DataFrame:
    """Build the source note for the left-right trend: its wave numbers, sorted and wrapped into lines."""
    cells = (
        load_scale_respondents(spark, input_dir, study, without=["id", "weight"])
        .select(*CELL_KEY)
        .distinct()
    )
    with_metadata = attach_wave_metadata(
        cells, read_wave_metadata(spark, input_dir, "year", "wave")
    )
    return format_wave_list(
        bucket_waves(rank_waves(_filter_cohort(with_metadata, study)), n_lines)
    )


def harmonized_preview(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY, n_rows: int = 50
) -> DataFrame:
    """Return the first ``n_rows`` harmonized respondents, ordered by wave and case number."""
    return trends.preview(
        harmonize_first_waves(spark, input_dir, study, n_rows), n_rows, RESPONDENT_KEY
    )


def _filter_cohort(cells: DataFrame, study: Study) -> DataFrame:
    return filter_cohort(
        checkpoint(cells), study.cohort_before_year, study.cohort_excluded_countries
    )


def _with_country_names(
    df: DataFrame, input_dir: str, keys: tuple[str, ...]
) -> DataFrame:
    with_names = attach_country_names(
        df, read_table(df.sparkSession, input_dir, "countries")
    )
    return with_names.select(
        *keys, "countryn", *(name for name in df.columns if name not in keys)
    )
