"""Jobs for the variable dictionary of all waves: maintenance, search and topic groups."""

from wavepool.plans.dictionary.groups import (
    match_group_labels,
    predict_variable_group,
    variable_group_catalog,
)
from wavepool.plans.dictionary.questions import (
    concept_search,
    label_word_counts,
    question_families,
    repeated_questions,
    similar_label_pairs,
    wave_read_plan,
)
from wavepool.plans.dictionary.upkeep import (
    archive_reconciliation,
    fieldwork_dates,
    publish_dictionary_csv,
    release_changes,
    replace_revised_waves,
    update_dictionary,
    variables_per_wave,
)

__all__ = [
    "archive_reconciliation",
    "concept_search",
    "fieldwork_dates",
    "label_word_counts",
    "match_group_labels",
    "predict_variable_group",
    "publish_dictionary_csv",
    "question_families",
    "release_changes",
    "repeated_questions",
    "replace_revised_waves",
    "similar_label_pairs",
    "update_dictionary",
    "variable_group_catalog",
    "variables_per_wave",
    "wave_read_plan",
]
