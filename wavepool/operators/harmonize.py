"""Pool the selected variables of all waves into a single table, in wide or long format.

Both formats are built from answers recoded by rules or by a filled, optionally edited, crosswalk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.functions.codes import to_number
from wavepool.functions.recodes import Recode
from wavepool.functions.weights import impute_weight
from wavepool.keys import CELL_KEY, RESPONDENT_KEY, VARIABLE_KEY
from wavepool.operators.crosswalk import (
    apply_crosswalk,
    attach_targets,
    recode,
    filter_to_variables,
)
from wavepool.operators.joins import Lookup, join_by_hash
from wavepool.operators.reshape import (
    drop_system_missing,
    to_item_long,
    to_records,
    to_wide,
)
from wavepool.operators.waves import attach_wave_metadata
from wavepool.operators.weighting import rescale_weights

WIDE_ROLES = ("country", "weight", "id")
LONG_ROLES = ("country",)
WAVE_METADATA_COLUMNS = ("year", "wave", "mid_survey", "timeframe")


def recode_answers_by_rules(
    responses: DataFrame,
    selection: Lookup,
    rules: Sequence[Recode],
    value_labels: DataFrame | None = None,
) -> DataFrame:
    """Recode the non-missing answers to the selected variables as numbers, in a single scan.

    ``value_labels`` should contain only the labels that the rules match, a few per variable. They
    are joined to the selection first, so that the responses are joined only once.
    """
    if value_labels is None:
        return recode_selected_by_rules(attach_targets(responses, selection), rules)
    label_map = F.map_from_entries(
        F.collect_list(F.struct("value_code", "value_label"))
    ).alias("_labels")
    labels = (
        filter_to_variables(value_labels, selection)
        .groupBy(*VARIABLE_KEY)
        .agg(label_map)
    )
    variables = join_by_hash(
        selection.table.select(*VARIABLE_KEY, "target_var"),
        labels,
        VARIABLE_KEY,
        "left",
    )
    selected = Lookup.of(variables).join_onto(
        drop_system_missing(responses), VARIABLE_KEY
    )
    labelled = selected.withColumn(
        "value_label", F.try_element_at("_labels", "value_code")
    )
    return _with_numeric_value(recode(labelled.drop("_labels"), rules))


def recode_answers_by_crosswalk(
    responses: DataFrame, selection: Lookup, crosswalk: Lookup
) -> DataFrame:
    """Recode the non-missing answers to the selected variables as numbers, using a crosswalk."""
    return recode_selected_by_crosswalk(attach_targets(responses, selection), crosswalk)


def recode_selected_by_rules(selected: DataFrame, rules: Sequence[Recode]) -> DataFrame:
    """Like ``recode_answers_by_rules`` without labels, for responses that already have ``target_var``."""
    unlabelled = drop_system_missing(selected).withColumn(
        "value_label", F.lit(None).cast("string")
    )
    return _with_numeric_value(recode(unlabelled, rules))


def recode_selected_by_crosswalk(selected: DataFrame, crosswalk: Lookup) -> DataFrame:
    """Like ``recode_answers_by_crosswalk``, for responses that already have ``target_var``."""
    return _with_numeric_value(
        apply_crosswalk(drop_system_missing(selected), crosswalk)
    )


def _with_numeric_value(recoded: DataFrame) -> DataFrame:
    return recoded.withColumn("value", to_number(F.col("target_value")))


def build_weighted_respondents(
    answers: DataFrame, targets: Sequence[str], as_records: bool = False
) -> DataFrame:
    """Pivot to one row per respondent with country, typed ID, imputed weight and a column per target.

    Rows with neither a country nor a code for any target are dropped. With ``as_records``,
    answers to additional targets are kept in an array column.
    """
    pivot_fn = to_records if as_records else to_wide
    pivoted = pivot_fn(
        answers, targets, WIDE_ROLES, {"_n_codes": F.col("target_var").isin(*targets)}
    )
    respondents = pivoted.filter(F.col("country").isNotNull() | (F.col("_n_codes") > 0))
    return respondents.withColumn("weight", impute_weight(F.col("weight"))).drop(
        "_n_codes"
    )


def harmonize_wide(
    respondents: DataFrame, targets: Sequence[str], waves: Lookup
) -> DataFrame:
    """Add wave metadata and weights rescaled to a mean of 1 in each cell.

    ``respondents`` comes from ``build_weighted_respondents``. It is read twice, so checkpoint it first.
    """
    enriched = attach_wave_metadata(rescale_weights(respondents, CELL_KEY), waves)
    return enriched.select(
        *RESPONDENT_KEY,
        "id",
        "weight",
        "country",
        *targets,
        *WAVE_METADATA_COLUMNS,
        "weight_cal"
    )


def harmonize_long(answers: DataFrame, items: Lookup, waves: Lookup) -> DataFrame:
    """Return one row per respondent and item in their wave, with country, year and wave number."""
    records = attach_wave_metadata(to_records(answers, roles=LONG_ROLES), waves)
    return to_item_long(records, items).select(
        *RESPONDENT_KEY, "country", "var", "value", "year", "wave"
    )
