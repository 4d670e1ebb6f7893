"""Jobs for the ongoing monthly survey, whose interviews share a fixed schema."""

from wavepool.plans.monthly.estimates import (
    bootstrap_scale_intervals,
    population_weighted_trend,
    scale_regression_by_country,
    subgroup_estimates,
)
from wavepool.plans.monthly.nonresponse import (
    impute_scale_answers,
    nonresponse_propensity,
)
from wavepool.plans.monthly.preparation import (
    approx_weight_quantiles,
    calibrate_weights,
    interviews_to_long,
    pool_survey_sources,
    rake_weights,
)

__all__ = [
    "approx_weight_quantiles",
    "bootstrap_scale_intervals",
    "calibrate_weights",
    "impute_scale_answers",
    "interviews_to_long",
    "nonresponse_propensity",
    "pool_survey_sources",
    "population_weighted_trend",
    "rake_weights",
    "scale_regression_by_country",
    "subgroup_estimates",
]
