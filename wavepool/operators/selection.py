"""Select source variables from the data dictionary.

A *selection* is a set of dictionary rows with a ``target_var``: the question a variable measures,
or the *role* it plays in its wave (country, weight or id). A wave may have several variables for
one question, but has at most one for each role.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.functions.evaluation import prevent_filter_pushdown
from wavepool.functions.search import any_of, is_not_in
from wavepool.keys import VARIABLE_KEY, WAVE_KEY
from wavepool.operators.joins import Lookup, join_by_hash

DICTIONARY_COLUMNS = (*VARIABLE_KEY, "var_label", "var_pos")


def prefilter_variables(
    dictionary: DataFrame, predicates: Iterable[Column]
) -> DataFrame:
    """Materialize the variables that match any predicate, so that later selection steps share one scan."""
    return Lookup.of(
        dictionary.filter(any_of(predicates)).select(*DICTIONARY_COLUMNS)
    ).table


def assign_target(dictionary: DataFrame, *targets: Column) -> DataFrame:
    """Return one row per variable and target expression that evaluates to a non-empty name."""
    exploded = dictionary.select(
        *DICTIONARY_COLUMNS, F.explode(F.array(*targets)).alias("target_var")
    )
    return exploded.filter(F.col("target_var") != "")


def find_candidates(
    dictionary: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Return the variables that match each predicate, with the predicate's name as their target."""
    return assign_target(
        dictionary, *(F.when(predicate, name) for name, predicate in predicates.items())
    )


def get_first_match_per_wave(candidates: DataFrame) -> DataFrame:
    """Return the first candidate in file order for each wave and target."""
    first = F.min(F.struct("var_pos", "var_name", "var_label")).alias("first")
    first_matches = candidates.groupBy("archive_id", "target_var").agg(first)
    return first_matches.select("*", "first.*").select(
        *DICTIONARY_COLUMNS, "target_var"
    )


def get_distinct_waves(selection: DataFrame) -> DataFrame:
    """Return the distinct ``archive_id`` values of a table."""
    return selection.select("archive_id").distinct()


def filter_to_selected_waves(table: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep the rows whose wave appears in the selection."""
    return join_by_hash(table, get_distinct_waves(selection), WAVE_KEY, "left_semi")


def union_selections(*selections: DataFrame) -> DataFrame:
    """Union selections by column name."""
    return reduce(DataFrame.unionByName, selections)


def drop_technical_vars(table: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Drop the rows of the given roles. Rows with a null target are kept."""
    return table.filter(is_not_in(F.col("target_var"), roles))


def select_variables(
    dictionary: DataFrame, questions: Mapping[str, Column], roles: Mapping[str, Column]
) -> DataFrame:
    """Select all variables for the given questions, plus one per role in the waves that have a match."""
    prefiltered = prefilter_variables(
        dictionary, [*questions.values(), *roles.values()]
    )
    return add_role_variables(
        find_candidates(prefiltered, questions), prefiltered, roles
    )


def find_items(
    dictionary: DataFrame,
    predicate: Column,
    name_expr: Column,
    reserved_names: Sequence[str],
) -> DataFrame:
    """Return matching variables with a target derived once per distinct label, dropping empty or reserved names."""
    variables = dictionary.filter(predicate).select(*DICTIONARY_COLUMNS)
    names = (
        variables.select("var_label")
        .distinct()
        .withColumn("target_var", prevent_filter_pushdown(name_expr))
    )
    valid_names = drop_technical_vars(names, ["", *reserved_names]).dropna()
    return Lookup.of(join_by_hash(variables, valid_names, ["var_label"])).table


def select_item_battery(
    dictionary: DataFrame,
    predicate: Column,
    name_expr: Column,
    roles: Mapping[str, Column],
) -> DataFrame:
    """Like ``select_variables``, for a battery of related questions whose names are derived from their labels."""
    prefiltered = prefilter_variables(dictionary, [predicate, *roles.values()])
    return add_role_variables(
        find_items(prefiltered, predicate, name_expr, list(roles)), prefiltered, roles
    )


def add_role_variables(
    variables: DataFrame, dictionary: DataFrame, roles: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate variables that already have targets, and add one variable per role for their waves."""
    role_variables = get_first_match_per_wave(find_candidates(dictionary, roles))
    return union_selections(
        variables.distinct(), filter_to_selected_waves(role_variables, variables)
    )


def collect_wave_variables(selection: DataFrame) -> DataFrame:
    """Collect the ``var_names`` to read for each wave and target, in file order."""
    sorted_variables = F.sort_array(F.collect_set(F.struct("var_pos", "var_name")))
    grouped = selection.groupBy("archive_id", "target_var")
    return grouped.agg(sorted_variables["var_name"].alias("var_names"))


def split_ballot_variables(selection: DataFrame) -> DataFrame:
    """Return the rows of a selection or crosswalk whose target has multiple variables in their wave."""
    item_key = ["archive_id", "target_var"]
    items = selection.groupBy(*item_key).agg(
        (F.min("var_name") != F.max("var_name")).alias("split")
    )
    return join_by_hash(selection, items.filter("split"), item_key, "left_semi")


def list_candidates_per_wave(
    dictionary: DataFrame, selection: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """List the candidate variables, if any, for each selected wave and predicate."""
    expected = get_distinct_waves(selection).withColumn(
        "target_var", F.explode(F.lit(list(predicates)))
    )
    matches = collect_wave_variables(find_candidates(dictionary, predicates))
    n_candidates = F.coalesce(F.array_size("var_names"), F.lit(0)).cast("bigint")
    return expected.join(matches, ["archive_id", "target_var"], "left").select(
        "archive_id",
        F.col("target_var").alias("role"),
        n_candidates.alias("n_candidates"),
        F.array_join("var_names", ", ").alias("candidates"),
        F.when(n_candidates == 0, "absent")
        .when(n_candidates == 1, "single")
        .otherwise("several")
        .alias("status"),
    )


def find_role_problems(candidates: DataFrame) -> DataFrame:
    """Return the rows of ``list_candidates_per_wave`` in which a role is absent or ambiguous."""
    return candidates.filter(F.col("n_candidates") != 1)


def count_targets(selection: DataFrame) -> DataFrame:
    """Count the variables, waves and distinct labels that map to each target."""
    return selection.groupBy("target_var").agg(
        F.count("*").alias("n_variables"),
        F.count_distinct("archive_id").alias("n_waves"),
        F.count_distinct("var_label").alias("n_labels"),
        F.min("archive_id").alias("first_wave"),
        F.max("archive_id").alias("last_wave"),
    )
