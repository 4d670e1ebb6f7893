"""Recode rules that map source codes to target values.

A rule reads the columns ``archive_id``, ``target_var``, ``value_code`` and ``value_label``, so the
same list can populate a crosswalk or recode responses directly. The first matching rule wins.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavepool.functions.codes import to_number
from wavepool.functions.search import any_of, contains_any, in_waves

MAPPED = "mapped"
MISSING = "missing"
UNMAPPED = "unmapped"

# Standard codes for a yes/no question: yes, no and don't know.
BINARY_CODES = {"1": "1", "2": "0", "3": None}


class Recode(NamedTuple):
    """A rule that maps a code to ``value`` where ``applies`` is true; null marks it as missing."""

    applies: Column
    value: Column

    def only_for(self, target_var: str) -> "Recode":
        """Return a copy of this rule restricted to one target variable."""
        return Recode((F.col("target_var") == target_var) & self.applies, self.value)


def recode_identity(target_vars: Sequence[str]) -> Recode:
    """Keep these targets' codes unchanged. List it first to preserve the country code ``DK``."""
    return Recode(F.col("target_var").isin(list(target_vars)), F.col("value_code"))


def recode_valid_range(min_value: float | None, max_value: float) -> Recode:
    """Keep numeric codes within the inclusive range and mark all other codes as missing."""
    code = F.col("value_code")
    is_valid = to_number(code).between(
        float("-inf") if min_value is None else min_value, max_value
    )
    return Recode(F.lit(True), F.when(is_valid, code))


def flag_missing_labels(markers: Sequence[str]) -> Recode:
    """Mark a code as missing if the code or its label contains any of the markers."""
    has_marker = any_of(
        contains_any(F.col(col_name), markers)
        for col_name in ("value_code", "value_label")
    )
    return Recode(has_marker, F.lit(None).cast("string"))


def recode_scale(
    waves: Sequence[str], mapping: Mapping[str, str | None], keep_unlisted: bool = True
) -> Recode:
    """Apply a mapping in the given waves. Unlisted codes become missing unless ``keep_unlisted``."""
    default = F.col("value_code") if keep_unlisted else None
    return Recode(in_waves(only=waves), _map_code(mapping, default))


def shift_scale(waves: Sequence[str], min_value: int, max_value: int) -> Recode:
    """Shift the scale in the given waves so that it starts at 0."""
    return recode_scale(
        waves, {str(n): str(n - min_value) for n in range(min_value, max_value + 1)}
    )


def reverse_scale(waves: Sequence[str], min_value: int, max_value: int) -> Recode:
    """Reverse the scale in the given waves so that its maximum becomes 0."""
    return recode_scale(
        waves, {str(n): str(max_value - n) for n in range(min_value, max_value + 1)}
    )


def recode_binary(mapping: Mapping[str, str | None] = BINARY_CODES) -> Recode:
    """Recode the listed codes in every wave, leaving all others to later rules."""
    return Recode(F.col("value_code").isin(list(mapping)), _map_code(mapping, None))


def target_value(rules: Iterable[Recode]) -> Column:
    """Return the value of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), "")
    for condition, value in rules:
        case_expr = case_expr.when(condition, value)
    return case_expr


def any_rule_applies(rules: Iterable[Recode]) -> Column:
    """Return whether any of the rules matches a code."""
    return any_of(rule.applies for rule in rules)


def mapping_status(value: Column, is_resolved: Column) -> Column:
    """Return ``mapped`` for a non-null value, ``missing`` for a deliberate null, else ``unmapped``."""
    return (
        F.when(value.isNotNull(), MAPPED).when(is_resolved, MISSING).otherwise(UNMAPPED)
    )


def _map_code(mapping: Mapping[str, str | None], default: Column | None) -> Column:
    code = F.col("value_code")
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    ).cast("map<string, string>")
    return F.when(code.isin(list(mapping)), lookup_map[code]).otherwise(default)
