"""Filter predicates for searching a data dictionary. Combine them with ``&`` and ``|``.

A null label never matches a search and is never removed by an exclusion.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavepool.functions.patterns import (
    combine_patterns,
    parse_literal_alternatives,
    extract_required_literals,
    whole_word,
)
from wavepool.functions.rule_index import SMALL_RULE_SET_SIZE, RuleIndex

# Up to this many substring searches are faster than one regular expression.
_SMALL_MARKER_SET_SIZE = 8


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; an empty input gives false."""
    return reduce(or_, conditions, F.lit(False))


def is_not_in(value: Column, excluded_values: Sequence[str]) -> Column:
    """Return whether the value is not in the list. Unlike ``~isin``, this is true for null."""
    return value.isNull() | ~value.isin(list(excluded_values))


def contains_any(text: Column, markers: Iterable[str]) -> Column:
    """Return whether the text contains any marker as a case-sensitive substring, even inside a word."""
    return any_of(text.contains(marker) for marker in markers)


def in_range(
    value: Column, start: Column | int | None, end: Column | int | None
) -> Column:
    """Return whether a value is in ``[start, end)``; ``None`` leaves that side unbounded."""
    meets_lower_bound = F.lit(True) if start is None else value >= start
    return meets_lower_bound if end is None else meets_lower_bound & (value < end)


def in_waves(
    only: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    since: str | None = None,
) -> Column:
    """Match rows in the selected waves. ``since`` compares archive ids lexicographically."""
    wave = F.col("archive_id")
    condition = is_not_in(wave, exclude)
    if only is not None:
        condition &= wave.isin(list(only))
    if since is not None:
        condition &= wave >= since
    return condition


def match_labels_exact(labels: Sequence[str]) -> Column:
    """Match variables whose label equals one of the given labels."""
    return F.col("var_label").isin(list(labels))


def match_labels_regex(patterns: Iterable[str], ignore_case: bool = False) -> Column:
    """Match variables whose label contains a match for any of the regular expressions."""
    label, patterns = F.col("var_label"), list(patterns)
    literals = parse_literal_alternatives(patterns)
    if (
        literals is not None
        and len(literals) <= _SMALL_MARKER_SET_SIZE
        and not ignore_case
    ):
        return contains_any(label, literals)
    indexable = {
        pattern
        for pattern in patterns
        if extract_required_literals(pattern, ignore_case)
    }
    if len(indexable) <= SMALL_RULE_SET_SIZE:
        return label.rlike(combine_patterns(patterns, ignore_case))
    unindexed_regex = combine_patterns(
        (pattern for pattern in patterns if pattern not in indexable), ignore_case
    )
    return label.rlike(unindexed_regex) | RuleIndex(
        sorted(indexable), ignore_case
    ).any_hit(label)


def exclude_labels(patterns: Iterable[str], whole_words: bool = False) -> Column:
    """Match variables whose label contains none of the patterns.

    Patterns are regular expressions that also match inside words, so ``(REC)`` excludes
    DIRECTORS. With ``whole_words`` they are treated as literals and match only whole words.
    """
    is_match = match_labels_regex(
        map(whole_word, patterns) if whole_words else patterns
    )
    return ~F.coalesce(is_match, F.lit(False))


def match_variable_names(
    pattern: str, extra_variables: Iterable[tuple[str, str]] = ()
) -> Column:
    """Match variables by a case-insensitive name pattern, or by an explicit (wave, name) pair."""
    wave = F.col("archive_id")
    name = F.col("var_name")
    is_listed = any_of(
        (wave == pair[0]) & (name == pair[1]) for pair in extra_variables
    )
    return name.rlike(combine_patterns([pattern], ignore_case=True)) | is_listed
