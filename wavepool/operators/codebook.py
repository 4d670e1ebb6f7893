"""Profile responses: the codes, frequencies and labels of each variable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavepool.functions.codes import (
    code_sort_keys,
    display_value,
    format_value_entry,
    parse_value_entry,
)
from wavepool.functions.evaluation import prevent_filter_pushdown
from wavepool.functions.search import contains_any
from wavepool.keys import CODE_KEY, VARIABLE_KEY
from wavepool.operators.joins import Lookup, join_by_hash

# A variable with at least this many levels is an ID, a weight or free text, not a coded question.
MAX_LEVELS = 1000


def count_codes(responses: DataFrame, by: Sequence[str] = CODE_KEY) -> DataFrame:
    """Count the respondents per observed code as ``n``, including the null code."""
    return responses.groupBy(*by).agg(F.count("*").alias("n"))


def compute_value_frequencies(
    responses: DataFrame, declared_codes: DataFrame, by: Sequence[str] = CODE_KEY
) -> DataFrame:
    """Compute the frequency of each observed or declared code of the variables in ``responses``.

    ``declared_codes`` has one row per code (e.g. value labels or a crosswalk), and its other
    columns are preserved. A declared code that is never observed has ``n`` = 0.
    """
    counts = count_codes(responses, by)
    # Referencing ``n`` keeps both plans for ``counts`` identical up to the shuffle, so Spark
    # reuses the exchange and scans the responses only once.
    observed_variables = counts.filter(F.col("n") > 0).select(*VARIABLE_KEY).distinct()
    declared_codes = join_by_hash(
        declared_codes, observed_variables, VARIABLE_KEY, "left_semi"
    )
    levels = counts.join(declared_codes, list(by), "full")
    return levels.withColumn("n", F.coalesce("n", F.lit(0)))


def attach_value_labels(codes: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Add ``value_label`` to a DataFrame that has one row per code."""
    return codes.join(value_labels, list(CODE_KEY), "left")


def attach_variable_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``var_label``, which is null for variables missing from the dictionary."""
    labels = Lookup.of(
        dictionary.select(*VARIABLE_KEY, "var_label").dropna().distinct()
    )
    return labels.join_onto(df, VARIABLE_KEY, "left")


def limit_levels(levels: DataFrame, n: int) -> DataFrame:
    """Keep at most ``n`` levels per variable, enough to tell exactly whether it has fewer than ``n``.

    Spark applies the limit in each task before the shuffle, so the levels of a high-cardinality
    variable such as an ID are never all sent to one task.
    """
    rank = F.row_number().over(Window.partitionBy(*VARIABLE_KEY).orderBy("value_code"))
    return levels.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def apply_cardinality_guard(
    levels: DataFrame, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Collapse each variable with ``max_levels`` or more levels to one row with null non-key columns."""
    window = Window.partitionBy(*VARIABLE_KEY)
    helper_cols = {
        "_coded": F.count("*").over(window) < max_levels,
        "_last": F.max("value_code").over(window),
    }
    flagged = limit_levels(levels, max_levels).withColumns(helper_cols)
    masked_cols = (
        F.when(F.col("_coded"), F.col(name)).alias(name)
        for name in levels.columns
        if name not in VARIABLE_KEY
    )
    return flagged.filter(
        F.col("_coded") | F.col("value_code").eqNullSafe(F.col("_last"))
    ).select(*VARIABLE_KEY, *masked_cols)


def add_value_position(levels: DataFrame) -> DataFrame:
    """Add ``npos``, each level's position in its variable: numeric codes, then text, then null.

    Each variable is sorted in a single task, so call ``apply_cardinality_guard`` first.
    """
    window = Window.partitionBy(*VARIABLE_KEY).orderBy(
        *code_sort_keys(F.col("value_code"))
    )
    return levels.withColumn(
        "npos", F.when(F.isnotnull("n"), F.row_number().over(window))
    )


def build_blank_crosswalk(
    responses: DataFrame,
    dictionary: DataFrame,
    value_labels: DataFrame,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """List every source code with its label, count and position, for an analyst to map."""
    observed = limit_levels(count_codes(responses), max_levels)
    # Observed levels are now capped per variable, so all later steps can share one partitioning by variable.
    entries = observed.unionByName(value_labels, allowMissingColumns=True).repartition(
        *VARIABLE_KEY
    )
    merged = entries.groupBy(*CODE_KEY).agg(
        F.sum("n").alias("n"), F.max("value_label").alias("value_label")
    )
    filtered = merged.withColumn(
        "_held", F.count("n").over(Window.partitionBy(*VARIABLE_KEY)) > 0
    ).filter("_held")
    levels = add_value_position(
        apply_cardinality_guard(filtered.drop("_held").fillna({"n": 0}), max_levels)
    )
    code = F.col("value_code")
    label = F.col("value_label")
    n = F.col("n")
    variable_labels = (
        dictionary.select(*VARIABLE_KEY, "var_label")
        .repartition(*VARIABLE_KEY)
        .distinct()
    )
    return levels.join(variable_labels, list(VARIABLE_KEY), "left").select(
        *VARIABLE_KEY,
        "var_label",
        "npos",
        format_value_entry(code, label, n).alias("value_n"),
        F.when(n.isNotNull(), display_value(code, label)).alias("value"),
        code,
        n,
    )


def estimate_cardinality(responses: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct codes per variable with HyperLogLog, without shuffling the codes.

    The relative error is about ``2 ** (-precision_bits / 2)``.
    """
    code = F.col("value_code")
    # Hash the code first because the sketch ignores empty strings, which are valid codes here.
    sketch = F.hll_sketch_agg(
        F.when(code.isNotNull(), F.xxhash64(code)), precision_bits
    )
    return responses.groupBy(*VARIABLE_KEY).agg(
        F.count("*").alias("n"),
        F.count_if(code.isNull()).alias("n_null"),
        F.hll_sketch_estimate(sketch).alias("approx_levels"),
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse each distinct line of a text codebook into variable, code and label."""
    parsed = lines.distinct().withColumn(
        "parts", prevent_filter_pushdown(parse_value_entry(F.col("entry")))
    )
    return parsed.select("line_id", "archive_id", "parts.*", "n")


def compute_reported_nonresponse(
    entries: DataFrame, markers: Sequence[str]
) -> DataFrame:
    """Compute non-response per variable from the counts reported in parsed codebook entries."""

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    valid_entries = entries.filter(
        (F.col("form") != "unparsed") & F.col("n").isNotNull()
    )
    totals = valid_entries.groupBy(*VARIABLE_KEY).agg(
        F.sum("n").alias("n_total"),
        sum_counts_if(F.col("form") == "system_missing").alias("n_system"),
        sum_counts_if(contains_any(F.col("value_label"), markers)).alias("n_declared"),
    )
    n_missing = F.col("n_system") + F.col("n_declared")
    return totals.withColumn("missing_share", F.try_divide(n_missing, F.col("n_total")))
