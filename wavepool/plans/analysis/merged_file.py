"""Build a single analysis table with all harmonized variables for each respondent."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.errors import DataError
from wavepool.functions.weights import impute_weight
from wavepool.keys import CELL_KEY, RESPONDENT_KEY, WAVE_KEY
from wavepool.operators.crosswalk import recode_covered
from wavepool.operators.harmonize import recode_answers_by_rules
from wavepool.operators.items import with_item_index
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import to_records, to_wide
from wavepool.operators.selection import (
    find_candidates,
    union_selections,
    add_role_variables,
)
from wavepool.operators.waves import attach_wave_metadata
from wavepool.operators.weighting import rescale_weights
from wavepool.plans.battery.question import ITEM_PREFIX, TrustBattery, scale_max
from wavepool.plans.crosswalks.reviewed import (
    BACKGROUND_TARGETS,
    read_reviewed_crosswalk,
)
from wavepool.plans.inputs import read_wave_metadata
from wavepool.plans.scale.question import TARGET, ScaleQuestion
from wavepool.runtime import checkpoint, run_concurrently
from wavepool.sources.archives import Archive
from wavepool.sources.label_rules import read_label_rules
from wavepool.sources.store import Store
from wavepool.study import DEFAULT_STUDY, Study

_ROLES = ("country", "weight")
_DATES = ("year", "wave", "mid_survey")


def build_analysis_file(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge placement, trust, background, weights and dates into a table with one row per respondent.

    Includes every respondent in the pooled left-right table or the pooled trust table, with weights
    rescaled to a mean of 1 over those respondents in each cell. The stored ``analysis_file`` also has
    ``trust``, a map from each answered item to its value. The write is committed only if the table
    contains every respondent exactly once.
    """
    archive = Archive.from_tables(spark, input_dir)
    respondents, background, waves = run_concurrently(
        spark,
        lambda: _build_placement_and_trust(spark, archive, input_dir, study),
        lambda: _build_background(spark, archive, input_dir),
        lambda: read_wave_metadata(spark, input_dir, *_DATES),
    )
    merged_df = attach_wave_metadata(
        rescale_weights(respondents, CELL_KEY), waves
    ).join(background, list(RESPONDENT_KEY), "left")
    measure_cols = (TARGET, "n_trust", "trust_index", *BACKGROUND_TARGETS, "trust")
    analysis_df = merged_df.select(
        *RESPONDENT_KEY, "country", *_DATES, "weight", "weight_cal", *measure_cols
    )
    check = partial(require_same_respondents, expected=respondents)
    return (
        Store(spark, output_dir)
        .write("analysis_file", analysis_df, check=check)
        .drop("trust")
    )


def require_same_respondents(table: DataFrame, expected: DataFrame) -> None:
    """Raise ``DataError`` unless both tables have the same row count and respondent key checksum."""
    agg_exprs = F.count("*"), F.sum(F.xxhash64(*RESPONDENT_KEY).cast("decimal(38, 0)"))
    actual_totals, expected_totals = (
        df.agg(*agg_exprs).first() for df in (table, expected)
    )
    if actual_totals != expected_totals:
        raise DataError(
            f"the merge lost or doubled respondents: {actual_totals[0]} rows stand for {expected_totals[0]}"
        )


def _build_placement_and_trust(
    spark: SparkSession, archive: Archive, input_dir: str, study: Study
) -> DataFrame:
    """Build both series with one scan and one shuffle of the answers, instead of joining two tables."""
    rules = read_label_rules(spark, input_dir)
    scale = ScaleQuestion(rules, study)
    battery = TrustBattery(rules, study)
    question_vars = union_selections(
        find_candidates(archive.dictionary, scale.questions),
        battery.marked(archive.dictionary),
    )
    selection = Lookup.of(
        add_role_variables(
            question_vars,
            archive.dictionary,
            {role: scale.roles[role] for role in _ROLES},
        )
    )
    missing_labels = archive.value_labels.filter(battery.declares_missing)
    answers = recode_answers_by_rules(
        archive.responses_to(selection),
        selection,
        scale.recodes + battery.recodes,
        missing_labels,
    )
    is_placement = F.col("target_var") == TARGET
    records = checkpoint(
        to_records(answers, [TARGET], _ROLES, {"n_placements": is_placement})
    )
    wave_flags = selection.narrowed(
        lambda df: df.groupBy(*WAVE_KEY).agg(F.bool_or(is_placement).alias("has_scale"))
    )
    trust_index_df = wave_flags.join_onto(
        with_item_index(records, scale_max(study), "trust_index"), WAVE_KEY
    )
    has_country = F.col("country").isNotNull()
    in_scale_table = F.col("has_scale") & (has_country | (F.col("n_placements") > 0))
    in_trust_table = F.col("n_items").isNotNull() & (
        has_country | (F.size("answers") > 0)
    )

    def strip_item_prefix(item: Column, _: Column) -> Column:
        return F.substr(item, F.lit(len(ITEM_PREFIX) + 1))

    return trust_index_df.filter(in_scale_table | in_trust_table).withColumns(
        {
            "weight": impute_weight(F.col("weight")),
            "n_trust": F.size(F.array_compact("answers.value")).cast("bigint"),
            "trust": F.transform_keys(F.map_from_entries("answers"), strip_item_prefix),
        }
    )


def _build_background(
    spark: SparkSession, archive: Archive, input_dir: str
) -> DataFrame:
    crosswalk = Lookup.of(read_reviewed_crosswalk(spark, input_dir))
    recoded_df = recode_covered(archive.responses_to(crosswalk), crosswalk)
    return to_wide(
        recoded_df.withColumnRenamed("target_value", "value"), BACKGROUND_TARGETS
    )
