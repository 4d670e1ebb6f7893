"""Jobs for crosswalks that analysts maintain manually."""

from wavepool.plans.crosswalks.reviewed import (
    apply_reviewed_crosswalk,
    merge_crosswalk_edits,
    suggest_crosswalk_values,
    unmapped_code_report,
)

__all__ = [
    "apply_reviewed_crosswalk",
    "merge_crosswalk_edits",
    "suggest_crosswalk_values",
    "unmapped_code_report",
]
