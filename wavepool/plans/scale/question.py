"""Variable selection and recoding rules for the left-right question."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavepool.functions.recodes import recode_identity, recode_valid_range
from wavepool.functions.search import (
    in_waves,
    match_labels_exact,
    match_labels_regex,
    match_variable_names,
)
from wavepool.operators.crosswalk import (
    fill_crosswalk_for_selected,
    filter_to_variables,
)
from wavepool.operators.harmonize import (
    recode_selected_by_rules,
    build_weighted_respondents,
)
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import find_conflicting_answers
from wavepool.operators.selection import (
    list_candidates_per_wave,
    drop_technical_vars,
    select_variables,
    prefilter_variables,
    split_ballot_variables,
)
from wavepool.sources.label_rules import LabelRules, read_label_rules
from wavepool.study import Study

TARGET = "lrscale"


class ScaleQuestion:
    """Selects and recodes a question with a fixed label and range, plus each wave's country, weight and ID."""

    def __init__(self, rules: LabelRules, study: Study):
        is_comparable_wave = in_waves(exclude=study.scale_excluded_waves)
        matches_id_name = match_variable_names(
            study.id_name_pattern, study.id_name_exceptions
        )
        self.questions = {
            TARGET: match_labels_exact(study.scale_labels) & is_comparable_wave
        }
        self.roles = {
            "country": match_labels_regex([study.country_pattern]),
            "weight": match_labels_exact(rules.patterns("weight")),
            "id": matches_id_name
            & match_labels_regex(rules.patterns("id"), ignore_case=True),
        }
        self.recodes = [
            recode_identity(["country"]),
            recode_valid_range(*study.scale_range).only_for(TARGET),
        ]

    @classmethod
    def load(cls, spark: SparkSession, input_dir: str, study: Study) -> "ScaleQuestion":
        """Create the question from the ``label_rules`` in ``input_dir``."""
        return cls(read_label_rules(spark, input_dir), study)

    def select(self, dictionary: DataFrame, without: Sequence[str] = ()) -> DataFrame:
        """Select the source variables of each wave that asked the question, excluding roles in ``without``."""
        roles = {
            role: predicate
            for role, predicate in self.roles.items()
            if role not in without
        }
        return select_variables(dictionary, self.questions, roles)

    def candidates(self, dictionary: DataFrame) -> DataFrame:
        """List the candidate variables for the question and each role, in waves that asked the question."""
        predicates = self.questions | self.roles
        prefiltered_df = prefilter_variables(dictionary, predicates.values())
        return list_candidates_per_wave(
            prefiltered_df, prefiltered_df.filter(self.questions[TARGET]), predicates
        )

    def crosswalk(
        self, responses: DataFrame, selection: Lookup, labels: DataFrame
    ) -> DataFrame:
        """Build the populated crosswalk for the question and country; IDs and weights have none.

        Here and in the methods below, ``responses`` is the output of ``attach_targets`` for a selection.
        """
        drop_weight_and_id = partial(drop_technical_vars, roles=["weight", "id"])
        return fill_crosswalk_for_selected(
            drop_weight_and_id(responses),
            selection.narrowed(drop_weight_and_id),
            labels,
            self.recodes,
        )

    def respondents(self, responses: DataFrame) -> DataFrame:
        """Return one recoded row per respondent, with uncalibrated weights."""
        return build_weighted_respondents(
            recode_selected_by_rules(responses, self.recodes), [TARGET]
        )

    def conflicts(self, responses: DataFrame, selection: Lookup) -> DataFrame:
        """Find respondents with conflicting placements across split-ballot variables."""
        split_ballot_responses = filter_to_variables(
            responses, selection.narrowed(split_ballot_variables)
        )
        return find_conflicting_answers(
            recode_selected_by_rules(split_ballot_responses, self.recodes)
        )
