"""Analyst-defined search and naming rules, which jobs compile into column expressions."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from wavepool.sources.tables import read_table


class LabelRule(NamedTuple):
    """A single rule. ``kind`` is one of weight, id, exclude, stem, rewrite, concept or stop."""

    rule_no: int
    kind: str
    pattern: str
    replacement: str | None


@dataclass(frozen=True)
class LabelRules:
    """The full rule set, ordered by ``rule_no``."""

    rules: tuple[LabelRule, ...]

    def of_kind(self, kind: str) -> list[LabelRule]:
        """Return the rules of the given kind."""
        return [rule for rule in self.rules if rule.kind == kind]

    def patterns(self, kind: str) -> list[str]:
        """Return the patterns of all rules of the given kind."""
        return [rule.pattern for rule in self.of_kind(kind)]

    def rewrites(self) -> list[tuple[str, str | None]]:
        """Return the (pattern, replacement) pairs that normalize spelling variants of a name."""
        return [(rule.pattern, rule.replacement) for rule in self.of_kind("rewrite")]

    def concepts(self) -> list[tuple[int, str, str]]:
        """Return (rule_no, pattern, concept) for each concept rule with a non-null replacement."""
        concept_rules = (
            rule for rule in self.of_kind("concept") if rule.replacement is not None
        )
        return [
            (rule.rule_no, rule.pattern, rule.replacement) for rule in concept_rules
        ]


def read_label_rules(spark: SparkSession, input_dir: str) -> LabelRules:
    """Collect ``label_rules`` to the driver. It is hand-written config and does not grow with the response data."""
    rows = read_table(spark, input_dir, "label_rules").collect()
    return LabelRules(
        tuple(LabelRule(*row) for row in sorted(rows, key=lambda row: row.rule_no))
    )
