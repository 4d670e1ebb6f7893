"""How the questions on trust in institutions are found, named and recoded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.codes import to_number
from wavepool.functions.labels import canonicalize_target, normalize_label
from wavepool.functions.recodes import (
    flag_missing_labels,
    recode_binary,
    recode_identity,
    recode_scale,
    reverse_scale,
    shift_scale,
)
from wavepool.functions.search import (
    contains_any,
    exclude_labels,
    in_waves,
    match_labels_regex,
)
from wavepool.operators.harmonize import recode_answers_by_rules
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import find_items, select_item_battery
from wavepool.sources.label_rules import LabelRules, read_label_rules
from wavepool.study import Study

# Prevents name collisions with other targets in the same selection, since an item may be named "weight".
ITEM_PREFIX = "item:"


class TrustBattery:
    """A battery of items, one per institution, with names derived from their variable labels.

    After recoding, 0 always means the lowest trust. Longer scales keep their number of points.
    """

    def __init__(self, rules: LabelRules, study: Study):
        self.found = match_labels_regex([study.battery_pattern])
        self.in_scope = self.found & in_waves(since=study.battery_first_wave)
        self.wanted = self.in_scope & exclude_labels(rules.patterns("exclude"))
        self.base_name = normalize_label(F.col("var_label"), rules.patterns("stem"))
        self.name = canonicalize_target(self.base_name, rules.rewrites())
        self.roles = {"country": match_labels_regex([study.country_pattern])}
        self.declares_missing = contains_any(
            F.col("value_label"), study.nonresponse_markers
        )
        self.recodes = [
            recode_identity(["country"]),
            flag_missing_labels(study.nonresponse_markers),
            *(
                recode_scale([wave], mapping)
                for wave, mapping in study.mappings().items()
            ),
            shift_scale(study.ten_point_waves, 1, 10),
            reverse_scale(study.four_point_waves, 1, 4),
            recode_binary(),
        ]

    @classmethod
    def load(cls, spark: SparkSession, input_dir: str, study: Study) -> "TrustBattery":
        """Create the battery from the ``label_rules`` table in ``input_dir``."""
        return cls(read_label_rules(spark, input_dir), study)

    def select(self, dictionary: DataFrame) -> DataFrame:
        """Select the trust items and the country variable of every wave that has trust items."""
        return select_item_battery(dictionary, self.wanted, self.name, self.roles)

    def select_items(self, dictionary: DataFrame) -> DataFrame:
        """Select only the trust items, without the country variable."""
        return find_items(
            dictionary, self.wanted, self.name, list(self.roles)
        ).distinct()

    def marked(self, dictionary: DataFrame) -> DataFrame:
        """Select only the trust items, prepending ``ITEM_PREFIX`` to their target names."""
        return self.select_items(dictionary).withColumn(
            "target_var", F.concat(F.lit(ITEM_PREFIX), "target_var")
        )

    def answers(
        self, responses: DataFrame, selection: Lookup, labels: DataFrame
    ) -> DataFrame:
        """Return the recoded answers for the selected variables."""
        missing_labels = labels.filter(self.declares_missing)
        return recode_answers_by_rules(
            responses, selection, self.recodes, missing_labels
        )


def scale_max(study: Study) -> Column:
    """Return the maximum recoded value of the scale used in each row's wave."""
    is_ten_point = in_waves(study.ten_point_waves)
    is_four_point = in_waves(study.four_point_waves)
    custom_max_exprs = (
        F.when(
            in_waves([wave]),
            F.array_max(
                F.transform(F.lit(["", *filter(None, mapping.values())]), to_number)
            ),
        )
        for wave, mapping in study.mappings().items()
    )
    return F.coalesce(
        *custom_max_exprs, F.when(is_ten_point, 9).when(is_four_point, 3).otherwise(1)
    )
