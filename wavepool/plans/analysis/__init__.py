"""Analysis tables that span multiple questions."""

from wavepool.plans.analysis.linked_tables import link_trust_to_placement
from wavepool.plans.analysis.merged_file import build_analysis_file
from wavepool.plans.analysis.question_series import repeated_question_series

__all__ = ["build_analysis_file", "link_trust_to_placement", "repeated_question_series"]
