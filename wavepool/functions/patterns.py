"""Convert user-defined patterns to the Java regular expressions that Spark evaluates."""

import re
import unicodedata
from collections.abc import Iterable, Iterator

_ESCAPE_CLASS_OR_END = re.compile(r"\\.|\[(?:\\.|[^\]])*\]|\$", re.DOTALL)
_METACHARACTER = re.compile(r"[\\.^$*+?()\[\]{}]")
_NEVER_MATCH = "(?!)"
# Matches one supported regex token with its quantifier. Unsupported syntax is captured as ``unknown``.
_REGEX_TOKEN = re.compile(
    r"""(?: (?P<text> \\[^A-Za-z0-9] | [^\\.^$*+?()\[\]{}|] )
          | (?P<open> \( (?: \?: | (?P<look> \?<?[=!] ) | (?!\?) ) ) | (?P<close> \) ) | (?P<bar> \| )
          | [.^$] | \\[AbBdDsSwWzZ] | \\[pP]\{\w+\} | \[ \^?+ (?: \\[^Qc] | [^\[\]\\] )+ \]
        ) (?P<times> (?: [?*+] | \{[0-9,]+\} ) [?+]? )?
      | (?P<unknown> . )""",
    re.VERBOSE | re.DOTALL,
)
# Latin, Greek and Cyrillic characters whose case mappings are stable across the Unicode versions Java or Python may use.
_STABLE_CASE_CHARS = re.compile("[\0-\u012f\u0131-\u017f\u0370-\u052f]")


def make_end_anchor_strict(pattern: str) -> str:
    """Make ``$`` match only at the end of input. By default, Java also matches it before a trailing newline."""
    return _ESCAPE_CLASS_OR_END.sub(
        lambda match: r"\z" if match[0] == "$" else match[0], pattern
    )


def combine_patterns(patterns: Iterable[str], ignore_case: bool = False) -> str:
    """Combine patterns into one regex alternation. Empty input gives a regex that never matches."""
    alternatives = (
        "|".join(f"(?:{make_end_anchor_strict(pattern)})" for pattern in patterns)
        or _NEVER_MATCH
    )
    return f"(?iu){alternatives}" if ignore_case else alternatives


def parse_literal_alternatives(patterns: Iterable[str]) -> list[str] | None:
    """Split patterns like ``TRUST|RELY`` into literals. Return ``None`` if any uses other regex syntax."""
    literals = [literal for pattern in patterns for literal in pattern.split("|")]
    return (
        None
        if any(_METACHARACTER.search(literal) for literal in literals)
        else literals
    )


def build_literal_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals, preferring the longest."""
    return combine_patterns(
        re.escape(literal) for literal in sorted(literals, key=len, reverse=True)
    )


def whole_word(text: str) -> str:
    """Build a regex that matches a literal only when it is not part of a longer word."""
    return rf"(?<![\p{{L}}0-9]){re.escape(text)}(?![\p{{L}}0-9])"


def escape_replacement(text: str | None) -> str:
    """Escape ``$`` and ``\\`` so they are treated literally in a replacement string."""
    return re.sub(r"[\\$]", r"\\\g<0>", text or "")


def extract_required_literals(pattern: str, ignore_case: bool = False) -> list[str]:
    """Return literals such that every match contains at least one, or an empty list if that cannot be guaranteed.

    With ``ignore_case``, the literals are uppercased and must be searched for in uppercased text.
    """
    tokens = list(_REGEX_TOKEN.finditer(pattern))
    return (
        []
        if any(token["unknown"] for token in tokens)
        else _extract_group_literals(iter(tokens), ignore_case)
    )


def _extract_group_literals(tokens: Iterator[re.Match], ignore_case: bool) -> list[str]:
    """Consume one group, collecting each alternative's longest literal run or a nested group's required literals."""
    alternatives = [[[""]]]
    for token in tokens:
        candidates, char = alternatives[-1], (token["text"] or "")[-1:]
        if token["close"]:
            if (token["times"] or "+")[0] != "+":
                return []
            break
        if token["bar"]:
            alternatives.append([[""]])
        elif (
            char and not token["times"] and (not ignore_case or _has_stable_case(char))
        ):
            candidates[-1][0] += char.lower().upper() if ignore_case else char
        else:
            nested_literals = (
                _extract_group_literals(tokens, ignore_case) if token["open"] else []
            )
            candidates += (
                [nested_literals, [""]]
                if nested_literals and not token["look"]
                else [[""]]
            )
    literals = [
        literal
        for candidates in alternatives
        for literal in max(candidates, key=lambda candidate: min(map(len, candidate)))
    ]
    return literals if all(literals) else []


def _has_stable_case(char: str) -> bool:
    return bool(_STABLE_CASE_CHARS.match(char)) or unicodedata.category(char) == "Lo"
