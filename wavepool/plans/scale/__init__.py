"""Jobs for the left-right series: a single question pooled into one weighted row per respondent."""

from wavepool.plans.scale.incremental import extend_harmonized_scale
from wavepool.plans.scale.pooling import (
    harmonize_scale_from_files,
    harmonize_scale_from_wide_waves,
    harmonize_scale_wide,
    role_ambiguity_report,
    scale_crosswalk,
    select_scale_variables,
)
from wavepool.plans.scale.reports import (
    country_cohort,
    harmonized_preview,
    nonresponse_trend,
    scale_distribution,
    scale_ratio_estimates,
    scale_trend,
    wave_listing,
    wave_to_wave_change,
    weights_check,
)

__all__ = [
    "country_cohort",
    "extend_harmonized_scale",
    "harmonize_scale_from_files",
    "harmonize_scale_from_wide_waves",
    "harmonize_scale_wide",
    "harmonized_preview",
    "nonresponse_trend",
    "role_ambiguity_report",
    "scale_crosswalk",
    "scale_distribution",
    "scale_ratio_estimates",
    "scale_trend",
    "select_scale_variables",
    "wave_listing",
    "wave_to_wave_change",
    "weights_check",
]
