"""The trust series: a battery of related items, pooled into one row per respondent and item."""

from wavepool.plans.battery.levels import country_year_trust_levels, latent_trust_trend
from wavepool.plans.battery.pooling import (
    battery_crosswalk,
    excluded_trust_labels,
    harmonize_battery_from_files,
    harmonize_battery_from_wide_waves,
    harmonize_battery_long,
    response_scale_inventory,
    select_battery_variables,
    target_frequency,
    target_names_from_labels,
)
from wavepool.plans.battery.studies import (
    configured_trust_study,
    pool_from_corrected_crosswalk,
)

__all__ = [
    "battery_crosswalk",
    "configured_trust_study",
    "country_year_trust_levels",
    "excluded_trust_labels",
    "harmonize_battery_from_files",
    "harmonize_battery_long",
    "latent_trust_trend",
    "pool_from_corrected_crosswalk",
    "response_scale_inventory",
    "select_battery_variables",
    "target_frequency",
    "target_names_from_labels",
]
