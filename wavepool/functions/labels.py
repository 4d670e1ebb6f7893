"""Tokenize and normalize question labels, and derive variable names from them."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavepool.functions.patterns import (
    build_literal_pattern,
    escape_replacement,
    extract_required_literals,
    make_end_anchor_strict,
)
from wavepool.functions.rule_index import (
    SMALL_RULE_SET_SIZE,
    RuleIndex,
    nested_array_literal,
)

# Stripped from a label when deriving a variable name: punctuation, the question number,
# the article "the" and the ten-point scale marker.
NAME_PUNCTUATION = ":/-&"
QUESTION_NUMBER = "^[a-z]{1,2}[0-9]{1,2}_[0-9]_"
NAME_FILLERS = ("the_", "_(10pscale)")

_NON_WORD_PATTERN = r"[^\p{L}0-9]+"


def letter_words(label: Column) -> Column:
    """Split a label into lowercase alphabetic tokens."""
    return F.regexp_extract_all(F.lower(label), F.lit(r"\p{L}+"), 0)


def wording(label: Column) -> Column:
    """Normalize a label to lowercase alphanumeric tokens separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(label), _NON_WORD_PATTERN, " "))


def plain_form(label: Column) -> Column:
    """Lowercase a label and remove all non-alphanumeric characters."""
    return F.regexp_replace(F.lower(label), _NON_WORD_PATTERN, "")


def normalize_label(label: Column, stems: Iterable[str]) -> Column:
    """Extract the subject of a label as an identifier.

    ``QA6_1 TRUST IN INSTITUTIONS: THE PRESS`` becomes ``press``. ``stems`` are the lowercase
    question stems to remove; if several match at the same position, the longest is removed.
    """
    subject = F.regexp_replace(
        F.translate(F.lower(label), NAME_PUNCTUATION, ""),
        build_literal_pattern(stems),
        "",
    )
    identifier = F.regexp_replace(F.btrim(subject, F.lit(" \t\n\v\f\r")), " {1,2}", "_")
    return F.regexp_replace(
        F.regexp_replace(identifier, QUESTION_NUMBER, ""),
        build_literal_pattern(NAME_FILLERS),
        "",
    )


def canonicalize_target(
    name: Column, rewrites: Iterable[tuple[str, str | None]]
) -> Column:
    """Apply (regex, literal replacement) rules in order, each to the output of the previous one.

    The rules are passed as one array literal, so the query plan does not grow with their number. Each regex
    is compiled when applied, so evaluate this once per distinct label. Large rule sets are split into blocks,
    and an index selects the blocks that could change the name. It is queried again after each applied block.
    """
    rules = [
        (make_end_anchor_strict(pattern), escape_replacement(replacement))
        for pattern, replacement in rewrites
    ]
    if len(rules) <= SMALL_RULE_SET_SIZE:
        return F.aggregate(
            nested_array_literal(rules, "array<array<string>>"), name, _apply_rewrite
        )
    index = RuleIndex([pattern for pattern, _ in rules])
    block_size = math.isqrt(len(rules))
    rules_with_literals = [
        (rule, extract_required_literals(rule[0]) or [""]) for rule in rules
    ]
    blocks = [
        rules_with_literals[start : start + block_size]
        for start in range(0, len(rules), block_size)
    ]
    numbered_blocks = [
        {"number": block_id, "rules": block_rules}
        for block_id, block_rules in enumerate(blocks)
    ]

    def with_candidate_blocks(text: Column) -> Column:
        block_ids = F.transform(
            index.candidates(text), lambda rule_idx: F.floor(rule_idx / block_size)
        )
        return F.struct(text.alias("name"), F.array_distinct(block_ids).alias("blocks"))

    def apply_rule_if_candidate(text: Column, rule: Column) -> Column:
        return F.when(
            F.exists(rule[1], text.contains), _apply_rewrite(text, rule[0])
        ).otherwise(text)

    def apply_block(state: Column, block: Column) -> Column:
        next_state = F.aggregate(
            block["rules"],
            state["name"],
            apply_rule_if_candidate,
            with_candidate_blocks,
        )
        return F.when(
            F.array_contains(state["blocks"], block["number"]), next_state
        ).otherwise(state)

    # Always apply the first block, which triggers the initial index lookup.
    initial_state = F.struct(
        name.alias("name"), nested_array_literal([0], "array<bigint>").alias("blocks")
    )
    blocks_array = nested_array_literal(
        numbered_blocks,
        "array<struct<number: bigint, rules: array<array<array<string>>>>>",
    )
    return F.aggregate(
        blocks_array,
        initial_state.cast("struct<name: string, blocks: array<bigint>>"),
        apply_block,
    )["name"]


def _apply_rewrite(text: Column, rule: Column) -> Column:
    return F.regexp_replace(text, rule[0], rule[1])
