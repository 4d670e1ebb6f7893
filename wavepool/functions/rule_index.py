"""An n-gram index that prefilters regular expressions, so a label is tested only against candidate rules."""

import json
import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavepool.functions.patterns import combine_patterns, extract_required_literals

# Up to this many rules, a linear scan is faster than an index lookup.
SMALL_RULE_SET_SIZE = 64

_KEY_BYTES = 6
_SLOTS_PER_KEY = 8


class RuleIndex:
    """A hash table, stored as one literal, that maps byte n-grams of each rule's required literals to its index.

    Every n-gram of a label is looked up, so the cost scales with the label's length and match count, not with
    the number of rules. A rule with no required literal, such as ``^[0-9]+``, is tested against every label.
    """

    def __init__(self, patterns: Sequence[str], ignore_case: bool = False):
        self._ignore_case = ignore_case
        literals_by_rule = [
            [
                literal.encode()
                for literal in extract_required_literals(pattern, ignore_case)
            ]
            for pattern in patterns
        ]
        ngram_counts = Counter(
            key
            for literals in literals_by_rule
            for literal in literals
            for key in set(_byte_ngrams(literal))
        )
        keys_by_rule = [
            {min(_byte_ngrams(literal), key=ngram_counts.get) for literal in literals}
            for literals in literals_by_rule
        ]
        buckets = [[] for _ in range(_SLOTS_PER_KEY * sum(map(len, keys_by_rule)) + 1)]
        for rule_idx, keys in enumerate(keys_by_rule):
            for key in keys:
                buckets[zlib.crc32(key) % len(buckets)].append(rule_idx)
        self._n_slots = len(buckets)
        self._key_lengths = sorted({len(key) for keys in keys_by_rule for key in keys})
        self._slots = nested_array_literal(buckets, "array<array<int>>")
        self._unindexed = nested_array_literal(
            [rule_idx for rule_idx, keys in enumerate(keys_by_rule) if not keys],
            "array<int>",
        )
        self._patterns = nested_array_literal(
            [combine_patterns([pattern], ignore_case) for pattern in patterns],
            "array<string>",
        )

    def candidates(self, label: Column) -> Column:
        """Return the unordered, zero-based indices of all rules that match a label, plus a few false positives."""

        def lookup_candidates(label_bytes: Column) -> Column:
            return F.concat(
                self._unindexed,
                *(
                    self._listed(label_bytes, key_length)
                    for key_length in self._key_lengths
                )
            )

        # Case-fold like the required literals. Java matches a dotted capital I to i, but lowercasing does not.
        case_folded = (
            F.upper(F.lower(F.replace(label, F.lit("İ"), F.lit("i"))))
            if self._ignore_case
            else label
        )
        # Wrap the label in an array so that it is case-folded once rather than at every byte offset.
        return F.array_distinct(
            F.transform(
                F.array(F.coalesce(case_folded, F.lit("")).cast("binary")),
                lookup_candidates,
            )[0]
        )

    def hits(self, label: Column) -> Column:
        """Return the indices of the rules that match a label, or an empty array for a null label."""
        return F.filter(
            self.candidates(label), lambda rule_idx: self._is_found(label, rule_idx)
        )

    def any_hit(self, label: Column) -> Column:
        """Return whether any rule matches a label, or null for a null label."""
        return F.when(
            label.isNotNull(),
            F.exists(
                self.candidates(label), lambda rule_idx: self._is_found(label, rule_idx)
            ),
        )

    def _is_found(self, label: Column, rule_idx: Column) -> Column:
        return F.regexp_like(label, F.get(self._patterns, rule_idx))

    def _listed(self, label_bytes: Column, key_length: int) -> Column:
        def get_bucket(start: Column) -> Column:
            return F.get(
                self._slots,
                (
                    F.crc32(F.substring(label_bytes, start, key_length)) % self._n_slots
                ).cast("int"),
            )

        last_start = F.greatest(F.length(label_bytes) - key_length + 1, F.lit(1))
        return F.flatten(F.transform(F.sequence(F.lit(1), last_start), get_bucket))


def nested_array_literal(values: Sequence, data_type: str) -> Column:
    """Encode nested lists as a single literal, so the query plan has the same shape for any number of them."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)


def _byte_ngrams(data: bytes) -> list[bytes]:
    return [
        data[start : start + _KEY_BYTES]
        for start in range(max(len(data) - _KEY_BYTES, 0) + 1)
    ]
