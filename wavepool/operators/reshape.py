"""Reshape from one row per answer to one row per respondent, and from there to one row per item.

*Answers* are responses with a ``target_var`` and a recoded ``value``. A *record* is a respondent's
row with an array ``answers``, which has one struct of ``var`` and ``value`` for each item that the
respondent has a code for. Several variables can map to one target, as in a split ballot: they are
merged if their non-null values agree, and yield null if they conflict.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.functions.codes import (
    unanimous_value,
    has_conflicting_values,
    to_id,
    to_number,
)
from wavepool.functions.evaluation import prevent_filter_pushdown
from wavepool.functions.recodes import MISSING
from wavepool.functions.search import is_not_in
from wavepool.keys import RESPONDENT_KEY, WAVE_KEY
from wavepool.operators.joins import Lookup

# Respondents are shuffled in blocks of 2 ** BLOCK_BITS consecutive case IDs.
BLOCK_BITS = 11
# Use smaller blocks where each answer does a linear search of the block for its respondent.
_SEARCHED_BLOCK_BITS = 8

# Converters from a role's code to its value. Codes of all other roles remain strings.
ROLE_CONVERTERS = {"weight": to_number, "id": to_id}


def drop_system_missing(responses: DataFrame) -> DataFrame:
    """Drop rows with a null ``value_code``."""
    return responses.filter(F.col("value_code").isNotNull())


def to_wide(
    answers: DataFrame,
    targets: Sequence[str] = (),
    roles: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pivot answers to one row per respondent, with a column for each role and target.

    ``counts`` maps column names to conditions; each column counts the answers that meet its condition.
    """
    return _aggregate_by_respondent(
        answers, _build_wide_columns(targets, roles, counts)
    )


def to_records(
    answers: DataFrame,
    targets: Sequence[str] = (),
    roles: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
    reasons: bool = False,
) -> DataFrame:
    """Pivot like ``to_wide``, collecting all other targets in ``answers`` (bounded by questionnaire length).

    With ``reasons``, each answer also has a ``reason`` for its value being present or missing:
    valid, conflict, declared (non-response) or unmapped.
    """
    fields = [F.col("target_var").alias("var"), F.col("value")]
    if reasons:
        fields.append(
            _missing_reason(F.col("value"), F.lit(False), F.col("status") == MISSING)
        )
    answer = F.when(
        is_not_in(F.col("target_var"), [*roles, *targets]), F.struct(*fields)
    )
    answers_agg = _AggregateColumn(
        "answers", answer, lambda name: _merge_items(F.collect_list(name), reasons)
    )
    return _aggregate_by_respondent(
        answers, [*_build_wide_columns(targets, roles, counts), answers_agg]
    )


def attach_respondents(answers: DataFrame, respondents: DataFrame) -> DataFrame:
    """Left join a table with one row per respondent onto the answers; unmatched answers get nulls.

    The join key is the wave and case ID block. Joining by respondent would scatter each wave across all
    tasks, making partial aggregation in later sums by wave less effective as the number of tasks grows.
    """
    block = F.shiftright("caseid", _SEARCHED_BLOCK_BITS)
    attribute_cols = respondents.drop(*RESPONDENT_KEY).columns
    members = F.collect_list(F.struct("caseid", *attribute_cols))
    blocks = respondents.groupBy(*WAVE_KEY, block.alias("_block")).agg(
        members.alias("_members"), members["caseid"].alias("_caseids")
    )
    # Blocks are bounded and evenly distributed, so a hash join is safe and avoids sorting and spilling all answers.
    joined = answers.withColumn("_block", block).join(
        blocks.hint("shuffle_hash"), [*WAVE_KEY, "_block"], "left"
    )
    indexed = joined.withColumn(
        "_place",
        prevent_filter_pushdown(
            F.array_position("_caseids", F.col("caseid")).cast("int") - 1
        ),
    )
    return indexed.select(
        *answers.columns,
        *(F.get("_members", "_place")[name].alias(name) for name in attribute_cols)
    )


class _AggregateColumn(NamedTuple):
    """A respondent-level column, defined by a per-answer expression and its aggregate function."""

    name: str
    part: Column
    combine: Callable[[str], Column]


def _aggregate_by_respondent(
    answers: DataFrame, columns: Sequence[_AggregateColumn]
) -> DataFrame:
    """Aggregate answers per respondent in a single shuffle, partitioned by wave and case ID block.

    This spreads a very large wave over as many tasks as it needs while co-locating adjacent case IDs,
    so later sums by wave benefit from partial aggregation and output files are clustered by wave.
    Every answer ends up in the result, so partial aggregation before this shuffle would only add a sort.
    """
    block = F.shiftright("caseid", BLOCK_BITS).alias("_block")
    return (
        answers.select(
            *RESPONDENT_KEY, block, *(expr.alias(name) for name, expr, _ in columns)
        )
        .repartition("archive_id", "_block")
        .groupBy("archive_id", "_block", "caseid")
        .agg(*(agg_fn(name).alias(name) for name, _, agg_fn in columns))
        .drop("_block")
    )


def _build_wide_columns(
    targets: Sequence[str], roles: Sequence[str], counts: Mapping[str, Column] | None
) -> list[_AggregateColumn]:
    target = F.col("target_var")
    code = F.col("value_code")

    def role_value(role: str) -> Column:
        return ROLE_CONVERTERS[role](code) if role in ROLE_CONVERTERS else code

    def value_if_unanimous(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name))

    return [
        *(
            _AggregateColumn(name, F.when(target == name, role_value(name)), F.max)
            for name in roles
        ),
        *(
            _AggregateColumn(
                name, F.when(target == name, F.col("value")), value_if_unanimous
            )
            for name in targets
        ),
        *(
            _AggregateColumn(name, condition, F.count_if)
            for name, condition in (counts or {}).items()
        ),
    ]


def _merge_items(answers: Column, reasons: bool) -> Column:
    """Merge duplicates into one element per item. Most arrays have none and are returned unchanged."""

    def merge_item(item: Column) -> Column:
        sources = F.filter(answers, lambda answer: answer["var"] == item)
        values = sources["value"]
        fields = [item.alias("var"), unanimous_value(values).alias("value")]
        if reasons:
            is_declared = F.array_contains(sources["reason"], "declared")
            fields.append(
                _missing_reason(
                    unanimous_value(values), has_conflicting_values(values), is_declared
                )
            )
        return F.struct(*fields)

    items = F.array_distinct(answers["var"])
    return F.when(
        F.size(items) < F.size(answers), F.transform(items, merge_item)
    ).otherwise(answers)


def _missing_reason(value: Column, has_conflict: Column, is_declared: Column) -> Column:
    reason = (
        F.when(value.isNotNull(), "valid")
        .when(has_conflict, "conflict")
        .when(is_declared, "declared")
    )
    return reason.otherwise("unmapped").alias("reason")


def collect_wave_items(df: DataFrame) -> DataFrame:
    """Collect the distinct ``target_var`` values of each wave into an array ``items``."""
    wave_targets = df.select(*WAVE_KEY, "target_var").distinct()
    return wave_targets.groupBy(*WAVE_KEY).agg(
        F.collect_list("target_var").alias("items")
    )


def to_item_long(records: DataFrame, wave_items: Lookup | None = None) -> DataFrame:
    """Explode records to one row per respondent and item ``var``, with its ``value``.

    Given a lookup of ``collect_wave_items``, respondents also get a row for each skipped item of their wave.
    """
    other_cols = [name for name in records.columns if name != "answers"]
    if wave_items is None:
        return records.select(*other_cols, F.inline("answers"))
    flattened = records.select(
        *other_cols, F.col("answers.var").alias("_own"), "answers.value"
    )
    exploded = wave_items.join_onto(flattened, WAVE_KEY).withColumn(
        "var", F.explode("items")
    )
    index = F.array_position("_own", F.col("var")).cast("int") - 1
    return exploded.select(*other_cols, "var", F.get("value", index).alias("value"))


def find_repeated_answers(answers: DataFrame) -> DataFrame:
    """Return the targets that a respondent answered through multiple variables, flagging conflicts."""
    source = F.struct(
        "var_name", F.concat_ws("=", "var_name", "value_code").alias("text")
    )
    grouped = answers.dropna(subset="target_var").groupBy(
        *RESPONDENT_KEY, F.col("target_var").alias("var")
    )
    return grouped.agg(
        F.count("*").alias("n_sources"),
        F.array_join(F.sort_array(F.collect_list(source))["text"], ", ").alias(
            "sources"
        ),
        (~F.min("value").eqNullSafe(F.max("value"))).alias("conflict"),
    ).filter(F.col("n_sources") > 1)


def find_conflicting_answers(answers: DataFrame) -> DataFrame:
    """Return the repeated answers whose values conflict and therefore merge to null."""
    return find_repeated_answers(answers).filter("conflict").drop("conflict")
