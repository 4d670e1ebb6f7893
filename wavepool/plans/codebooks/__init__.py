"""Codebook jobs: the values of each variable and their frequencies."""

from wavepool.plans.codebooks.imported import (
    codebook_nonresponse,
    parse_codebook_entries,
)
from wavepool.plans.codebooks.profiles import (
    approx_variable_levels,
    crosswalk_template,
    duplicate_respondents,
    frequency_codebook,
)

__all__ = [
    "approx_variable_levels",
    "codebook_nonresponse",
    "crosswalk_template",
    "duplicate_respondents",
    "frequency_codebook",
    "parse_codebook_entries",
]
