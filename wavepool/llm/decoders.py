"""Decode one layer of encoding in a text while tracking the source offsets of each character."""

import base64
import html
import re
import unicodedata
from bisect import bisect
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np

from wavepool.llm.inflation import is_compressed

# Matches one percent-encoded UTF-8 character, falling back to a single byte.
_PERCENT_ESCAPE = re.compile(
    r"%(?:[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|[0-9a-fA-F]{2})"
)
# Matches backslash escapes, HTML entities, full-width forms and invisible characters.
_UNICODE_ESCAPE = re.compile(
    r"\\(?:u[0-9a-fA-F]{4}|x[0-9a-fA-F]{2}|U000[0-9a-fA-F]{5}|u\{[0-9a-fA-F]{1,5}\}|[\\/\"'nrt])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-z]{2,8});"
    "|[\uff01-\uff5e\u00a0\u3000\u00ad\u200b-\u200d\u2060\ufeff]"
)
# Matches standard or URL-safe base64, including the line-wrapped form used in MIME and PEM.
_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_PATH_SEGMENT = re.compile(r"[A-Za-z0-9+_-]{16,}={0,2}")
# A prefix such as "blob_" or "x-key-" may end at any separator within this many characters of the match start.
_NAME_JOINT = re.compile(r"[A-Za-z0-9][_-]+")
_LONGEST_NAME = 32
# Unlike a long word, encoded data has an uppercase letter or digit after its first character.
_BASE64_PREFILTER = re.compile(
    r"[A-Za-z0-9+/_-]{8}[A-Z0-9]|[A-Za-z0-9+/_-][A-Z0-9][A-Za-z0-9+/_-]{7}"
)
_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){12,}")
# Enough context words on each side to cover an assignment: its name and operator, or its operator and value.
_WORD, _WORDS_AROUND = re.compile(r"[^ \n]+"), 2
_NON_TEXT_CHAR = re.compile("[\x00-\x08\x0e-\x1a\x1c-\x1f\ufffd]")


class DecodedText(NamedTuple):
    """Decoded text with each character's source span in the encoded text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


class CompressedPayload(NamedTuple):
    """Decoded bytes that still need decompressing. All of their content maps to the full source span."""

    payload: bytes
    start: int
    end: int


class Encoding(NamedTuple):
    """A named decoder with a prefilter pattern, ``sign``. Texts that do not match it can be skipped."""

    name: str
    sign: re.Pattern
    decode: Callable[[str], Iterator[DecodedText | CompressedPayload]]


def _find_escaped_spans(pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Return the spans of words with escapes plus their context, since a secret may be only partly escaped."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    spans = []
    for escape in pattern.finditer(text):
        word_index = bisect(word_spans, (escape.start(), len(text))) - 1
        start = word_spans[max(word_index - _WORDS_AROUND, 0)][0]
        end = word_spans[min(word_index + _WORDS_AROUND, len(word_spans) - 1)][1]
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )
    return spans


def _decode_escapes(
    pattern: re.Pattern, plain_form: Callable[[str], str], text: str
) -> Iterator[DecodedText]:
    for span in _find_escaped_spans(pattern, text):
        starts = np.arange(*span, dtype=np.int32)
        ends, repeats = starts + 1, np.ones(len(starts), np.uint8)

        def replace_escape(match: re.Match) -> str:
            decoded, (start, end) = plain_form(match[0]), match.span()
            if decoded != match[0]:
                repeats[start:end] = 0
                repeats[start], ends[start] = len(decoded), ends[end - 1]
            return decoded

        yield DecodedText(
            pattern.sub(replace_escape, text[slice(*span)]),
            np.repeat(starts, repeats),
            np.repeat(ends, repeats),
        )


def _unescape_character(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16))


def _unpack(
    payload: bytes, span: tuple[int, int], to_source_spans: Callable
) -> Iterator[DecodedText | CompressedPayload]:
    """Yield the payload's text or compressed data, if any. ``to_source_spans`` maps byte ranges to source spans."""
    if is_compressed(payload):
        yield CompressedPayload(payload, *span)
    elif _is_text(text := payload.decode(errors="replace")):
        text = payload.decode("latin-1") if "\ufffd" in text else text
        is_char_start = np.frombuffer(payload, np.uint8) & 0xC0 != 0x80
        starts = (
            np.arange(len(text))
            if len(text) == len(payload)
            else np.flatnonzero(is_char_start)
        )
        yield DecodedText(
            text, *to_source_spans(starts, np.append(starts[1:], len(payload)))
        )
    elif 3 * payload.count(0) >= len(payload) and _is_text(
        stripped_text := payload.replace(b"\0", b"").decode("latin-1")
    ):
        # Secrets are ASCII, which UTF-16 and UTF-32 pad with null bytes.
        starts = np.flatnonzero(np.frombuffer(payload, np.uint8))
        yield DecodedText(stripped_text, *to_source_spans(starts, starts + 1))


def _is_text(decoded: str) -> bool:
    return len(_NON_TEXT_CHAR.findall(decoded)) * 4 <= len(decoded)


def _find_base64_spans(match: re.Match) -> list[tuple[int, int]]:
    """Return candidate base64 spans: the whole match, each line or path segment, and the text after a prefix."""
    text, (start, end) = match.string, match.span()
    patterns = (
        (_BASE64_LINE, _BASE64_PATH_SEGMENT)
        if "\n" in match[0] or "/" in match[0]
        else ()
    )
    segment_spans = (
        segment.span()
        for pattern in patterns
        for segment in pattern.finditer(text, start, end)
    )
    separators = _NAME_JOINT.finditer(text, start, min(start + _LONGEST_NAME, end))
    suffix_spans = (
        (separator.end(), end)
        for separator in separators
        if _BASE64_LINE.match(text, separator.end(), end)
    )
    return sorted({(start, end), *segment_spans, *suffix_spans})


def _decode_base64(text: str) -> Iterator[DecodedText | CompressedPayload]:
    for match in _BASE64.finditer(text):
        for start, end in _find_base64_spans(match):
            encoded = text[start:end]
            unpadded = "".join(encoded.split()).rstrip("=")
            payload = base64.urlsafe_b64decode(
                unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "=="
            )

            def to_source_spans(
                byte_starts: np.ndarray, byte_ends: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
                positions = start + np.flatnonzero(
                    np.frombuffer(encoded.encode(), np.uint8) > ord(" ")
                )
                return (
                    positions[byte_starts * 4 // 3],
                    positions[(byte_ends * 4 - 1) // 3] + 1,
                )

            yield from _unpack(payload, (start, end), to_source_spans)


def _decode_hex(text: str) -> Iterator[DecodedText | CompressedPayload]:
    for match in _HEX.finditer(text):

        def to_source_spans(
            byte_starts: np.ndarray, byte_ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return match.start() + 2 * byte_starts, match.start() + 2 * byte_ends

        yield from _unpack(bytes.fromhex(match[0]), match.span(), to_source_spans)


ENCODINGS = (
    Encoding(
        "url", _PERCENT_ESCAPE, partial(_decode_escapes, _PERCENT_ESCAPE, unquote)
    ),
    Encoding(
        "unicode",
        _UNICODE_ESCAPE,
        partial(_decode_escapes, _UNICODE_ESCAPE, _unescape_character),
    ),
    Encoding("base64", _BASE64_PREFILTER, _decode_base64),
    Encoding("hex", _HEX, _decode_hex),
)
