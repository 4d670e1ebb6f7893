"""Build time series for all repeated questions in one job, without requiring a crosswalk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavepool.functions.search import contains_any
from wavepool.functions.weights import impute_weight
from wavepool.keys import CELL_KEY, CODE_KEY, VARIABLE_KEY, WAVE_KEY
from wavepool.operators.catalog import recurring_variables
from wavepool.operators.crosswalk import attach_targets, filter_to_variables
from wavepool.operators.joins import Lookup, join_by_hash
from wavepool.operators.reshape import attach_respondents, drop_system_missing, to_wide
from wavepool.operators.selection import (
    find_candidates,
    get_first_match_per_wave,
    filter_to_selected_waves,
    get_distinct_waves,
)
from wavepool.operators.waves import attach_wave_metadata
from wavepool.plans.inputs import read_wave_metadata
from wavepool.plans.scale.question import ScaleQuestion
from wavepool.sources.archives import Archive
from wavepool.sources.store import Store
from wavepool.study import DEFAULT_STUDY, Study

_ROLES = ("country", "weight")


def repeated_question_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute weighted answer shares by wave and country for every coded question a programme repeated.

    Answers are matched across waves on their trimmed, lowercased labels, so renumbered codes do not
    affect the result. Non-response and respondents with a negative weight are excluded.
    """
    archive = Archive.from_tables(spark, input_dir)
    scale = ScaleQuestion.load(spark, input_dir, study)
    waves = read_wave_metadata(spark, input_dir, "programme", "year", "mid_survey")
    coded_vars = _filter_to_answered_waves(
        archive, Lookup.of(archive.value_labels.select(*VARIABLE_KEY).distinct())
    )
    sources = Lookup.of(
        recurring_variables(archive.dictionary, waves, among=coded_vars)
    )
    role_vars = get_first_match_per_wave(
        find_candidates(
            archive.dictionary, {role: scale.roles[role] for role in _ROLES}
        )
    )
    code_totals = _weighted_codes(
        archive, sources, Lookup.of(filter_to_selected_waves(role_vars, sources.table))
    )

    label = F.col("value_label")
    question_key = (*CELL_KEY, "question")
    labels = filter_to_variables(archive.value_labels, sources)
    # Rows are already aggregated per code rather than per respondent, so one shuffle serves both the groupBy and the window.
    answer_shares = (
        sources.join_onto(
            join_by_hash(code_totals, labels, CODE_KEY, "left"), VARIABLE_KEY
        )
        .filter(label.isNull() | ~contains_any(label, study.nonresponse_markers))
        .select(
            *question_key,
            F.coalesce(F.trim(F.lower(label)), "value_code").alias("answer"),
            "n",
            "mass"
        )
        .repartition(*question_key)
        .groupBy(*question_key, "answer")
        .agg(F.sum("n").alias("n"), F.sum("mass").alias("mass"))
        .withColumn(
            "share",
            F.col("mass") / F.sum("mass").over(Window.partitionBy(*question_key)),
        )
    )
    series = attach_wave_metadata(answer_shares, waves).select(
        "programme",
        "question",
        "archive_id",
        "year",
        "mid_survey",
        "country",
        "answer",
        "n",
        "share",
    )
    return Store(spark, output_dir).write("repeated_question_series", series)


def _filter_to_answered_waves(archive: Archive, variables: Lookup) -> Lookup:
    """Drop variables of catalogued waves that have no responses, to avoid shuffling or joining them."""
    answered_waves = Lookup.of(get_distinct_waves(archive.responses_to(variables)))
    return Lookup.of(answered_waves.join_onto(variables.table, WAVE_KEY, "left_semi"))


def _weighted_codes(archive: Archive, sources: Lookup, roles: Lookup) -> DataFrame:
    """Aggregate the count and total weight per code and country. Labels are joined only after aggregation."""
    respondents = to_wide(
        attach_targets(drop_system_missing(archive.responses_to(roles)), roles),
        roles=_ROLES,
    )
    responses = filter_to_variables(
        drop_system_missing(archive.responses_to(sources)), sources
    )
    weight = impute_weight(F.col("weight"))
    weighted_df = attach_respondents(responses, respondents).filter(weight > 0)
    return weighted_df.groupBy(*CODE_KEY, "country").agg(
        F.count("*").alias("n"), F.sum(weight).alias("mass")
    )
