"""Codebook for the monthly survey's fixed schema: items, value codes and valid ranges."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavepool.functions.codes import null_if_out_of_range

PLACEMENT_RANGE = (1, 10)

INSTITUTIONS = ("parliament", "government", "parties", "courts", "police", "press")
TRUST_COLUMNS = tuple(f"trust_{institution}" for institution in INSTITUTIONS)
# 1 = trusts, 2 = does not trust, 3 = don't know, 9 = inapplicable. None marks declared non-response.
TRUST_CODES = {1: 1, 2: 0, 3: None, 9: None}

MALE, FEMALE = 1, 2
SEXES = {MALE: "male", FEMALE: "female"}
EDUCATION_LEVELS = {1: "low", 2: "middle", 3: "high"}
AGE_RANGE = (15, 120)
# Inclusive lower bounds of the middle and old age bands in the population data.
MIDDLE_AGE, OLD_AGE = 35, 55


def placement() -> Column:
    """Return the left-right placement as a double, or null for non-response and out-of-range codes."""
    return null_if_out_of_range(F.col("lr"), *PLACEMENT_RANGE).cast("double")


def has_sex_and_age() -> Column:
    """Return whether an interview has a valid sex and age."""
    return F.col("sex").isin(*SEXES) & F.col("age").between(*AGE_RANGE)


def decode_column(column: str, mapping: Mapping[int, object]) -> Column:
    """Look up a column's codes in ``mapping``, returning null for unmapped codes."""
    map_args = (F.lit(element) for entry in mapping.items() for element in entry)
    return F.try_element_at(F.create_map(*map_args), F.col(column))
