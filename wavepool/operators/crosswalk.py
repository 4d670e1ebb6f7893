"""Crosswalks: tables that map each source code to a target variable and a target value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.functions.codes import display_value
from wavepool.functions.recodes import (
    UNMAPPED,
    Recode,
    mapping_status,
    any_rule_applies,
    target_value,
)
from wavepool.keys import CODE_KEY, MAPPING_KEY, VARIABLE_KEY
from wavepool.operators.codebook import (
    attach_value_labels,
    count_codes,
    compute_value_frequencies,
)
from wavepool.operators.joins import Lookup
from wavepool.operators.validation import require_unique_key
from wavepool.runtime import checkpoint


def attach_targets(df: DataFrame, selection: Lookup, how: str = "inner") -> DataFrame:
    """Add ``target_var`` by joining on the variable key. Drops unselected variables by default."""
    return selection.select(*VARIABLE_KEY, "target_var").join_onto(
        df, VARIABLE_KEY, how
    )


def recode(df: DataFrame, rules: Sequence[Recode]) -> DataFrame:
    """Add ``target_value`` and ``status`` from the first rule that matches each code."""
    recoded = df.withColumn("target_value", target_value(rules))
    return recoded.withColumn(
        "status", mapping_status(F.col("target_value"), any_rule_applies(rules))
    )


def filter_to_variables(df: DataFrame, variables: Lookup) -> DataFrame:
    """Keep the rows whose variable appears in the given selection or crosswalk."""
    return variables.select(*VARIABLE_KEY).join_onto(df, VARIABLE_KEY, "left_semi")


def fill_crosswalk(
    responses: DataFrame,
    selection: Lookup,
    value_labels: DataFrame,
    rules: Sequence[Recode],
) -> DataFrame:
    """Count and recode every observed or labelled code of the selected variables."""
    return fill_crosswalk_for_selected(
        attach_targets(responses, selection), selection, value_labels, rules
    )


def fill_crosswalk_for_selected(
    selected: DataFrame,
    selection: Lookup,
    value_labels: DataFrame,
    rules: Sequence[Recode],
) -> DataFrame:
    """Like ``fill_crosswalk``, for responses that already have ``target_var`` from ``attach_targets``."""
    filled = recode(
        compute_value_frequencies(
            selected, attach_targets(value_labels, selection), MAPPING_KEY
        ),
        rules,
    )
    # Referencing the count prevents this filter from being pushed below the shared aggregation.
    has_code = F.when(F.col("value_code").isNotNull(), F.col("n")) >= 0
    return filled.filter(has_code).select(
        *VARIABLE_KEY,
        "target_var",
        "value_code",
        display_value(F.col("value_code"), F.col("value_label")).alias("value"),
        "n",
        "target_value",
        "status",
    )


def validate_crosswalk(edited_crosswalk: DataFrame) -> DataFrame:
    """Return the mappings of an edited crosswalk. A null ``target_value`` marks a code as missing.

    Validation is lazy: evaluating the result fails if a code has two values for the same target.
    """
    mappings = require_unique_key(
        edited_crosswalk.select(*MAPPING_KEY, "target_value"),
        MAPPING_KEY,
        "the corrected crosswalk",
    )
    return mappings.withColumn(
        "status", mapping_status(F.col("target_value"), F.lit(True))
    )


def apply_crosswalk(answers: DataFrame, crosswalk: Lookup) -> DataFrame:
    """Recode answers with a crosswalk. Unmatched codes are kept with the status ``unmapped``.

    If ``answers`` has a ``target_var`` column it is preserved; otherwise the crosswalk supplies it.
    """
    mappings = crosswalk.select(*CODE_KEY, "target_var", "target_value", "status")
    join_keys = MAPPING_KEY if "target_var" in answers.columns else CODE_KEY
    recoded = mappings.join_onto(answers, join_keys, "left")
    return recoded.withColumn("status", F.coalesce("status", F.lit(UNMAPPED)))


def recode_covered(responses: DataFrame, crosswalk: Lookup) -> DataFrame:
    """Recode the non-null answers to all variables that a crosswalk covers. Supports streaming."""
    answers = filter_to_variables(responses.dropna(subset="value_code"), crosswalk)
    recoded = apply_crosswalk(answers, crosswalk)
    return recoded.select(*responses.columns, "target_var", "target_value", "status")


def unmapped_codes(recoded: DataFrame) -> DataFrame:
    """Count the occurrences of each unmapped code in the recoded answers."""
    return count_codes(recoded.filter(F.col("status") == UNMAPPED))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per source code by ``edited_at``, breaking ties by highest ``edit_id``.

    Withdrawals are kept as tombstones, so a late-arriving older edit cannot restore the mapping.
    """
    edit = F.struct("edited_at", "edit_id", "target_var", "target_value", "withdrawn")
    return (
        edits.groupBy(*CODE_KEY)
        .agg(F.max(edit).alias("edit"))
        .select(*CODE_KEY, "edit.*")
    )


def get_active_mappings(latest_edits: DataFrame) -> DataFrame:
    """Build the current crosswalk from the output of ``get_latest_edits``, dropping withdrawals."""
    status = mapping_status(F.col("target_value"), F.lit(True)).alias("status")
    active_edits = latest_edits.filter(~F.col("withdrawn"))
    return active_edits.select(
        *CODE_KEY, "target_var", "target_value", status, "edit_id"
    )


def find_crosswalk_gaps(
    responses: DataFrame, crosswalk: Lookup, value_labels: DataFrame
) -> DataFrame:
    """Find codes of the crosswalk's variables that are observed but unmapped, or mapped but unused."""
    mapped_codes = crosswalk.table.select(*CODE_KEY, "status")
    levels = compute_value_frequencies(
        filter_to_variables(responses, crosswalk), mapped_codes
    )
    is_unmapped = F.col("status").isNull() & F.col("value_code").isNotNull()
    problem = F.when(F.col("n") == 0, "unused").when(is_unmapped, UNMAPPED)
    gaps = levels.select(*CODE_KEY, problem.alias("problem"), "n").dropna(
        subset="problem"
    )
    return attach_value_labels(gaps, filter_to_variables(value_labels, crosswalk))


def suggest_mappings(
    crosswalk: Lookup, value_labels: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Suggest a mapping for each unmapped labelled code: the most frequent one with the same labels.

    Codes are matched on their question and answer labels, lowercased and trimmed.
    Each mapped code counts as one vote; ties go to the smallest target, with nulls last.
    """
    label_key = ("question", "answer")
    question = F.trim(F.lower("var_label")).alias("question")
    variables = dictionary.dropna(subset="var_label").select(*VARIABLE_KEY, question)
    # Filter early: only the small share of questions with an existing mapping can have votes.
    mapped_questions = Lookup.of(
        filter_to_variables(variables, crosswalk).select("question").distinct()
    )
    candidate_variables = Lookup.of(
        mapped_questions.join_onto(variables, ["question"], "left_semi").distinct()
    )
    labelled_codes = candidate_variables.join_onto(value_labels, VARIABLE_KEY).select(
        *CODE_KEY, "question", F.trim(F.lower("value_label")).alias("answer")
    )
    codes = checkpoint(apply_crosswalk(labelled_codes, crosswalk))
    votes = (
        codes.dropna(subset="target_var")
        .groupBy(*label_key, "target_var", "target_value")
        .count()
    )
    candidate = F.struct("target_var", "target_value", F.col("count").alias("votes"))
    sort_key = F.struct(
        -F.col("count"), "target_var", F.isnull("target_value"), "target_value"
    )
    top_mappings = votes.groupBy(*label_key).agg(
        F.min_by(candidate, sort_key).alias("choice"), F.sum("count").alias("all_votes")
    )
    unmapped = codes.filter(F.col("target_var").isNull()).select(*CODE_KEY, *label_key)
    return (
        Lookup.of(top_mappings)
        .join_onto(unmapped, label_key)
        .select(*CODE_KEY, "choice.*", "all_votes")
    )
