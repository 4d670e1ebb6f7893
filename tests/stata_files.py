"""Small Stata release 118 files, written byte by byte so that tests can shape any part."""

import struct
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

# Storage type codes by struct format, and the encodings of the missing values "." and ".a".
TYPE_CODES = {"Q": 32768, "d": 65526, "f": 65527, "i": 65528, "h": 65529, "b": 65530}
MISSING_BYTE = 101
EXTENDED_MISSING_BYTE = 102
MISSING_DOUBLE = 2.0**1023


class Variable(NamedTuple):
    """A Stata column. ``kind`` is a struct format such as ``b``, ``d`` or ``6s``; ``Q`` is a long string (strL)."""

    name: str
    kind: str
    values: Sequence
    label: str = ""
    label_set: str = ""


def build_stata_file(
    variables: Sequence[Variable],
    label_sets: Mapping[str, Mapping[int, str]] | None = None,
    order: str = "<",
) -> bytes:
    """Serialize the variables and named value-label sets as a Stata file."""

    def pack(fmt: str, *values) -> bytes:
        return struct.pack(
            order + fmt, *(v.encode() if isinstance(v, str) else v for v in values)
        )

    def pack_strings(width: int, values) -> bytes:
        return b"".join(pack(f"{width}s", value) for value in values)

    def pack_label_set(name: str, labels: Mapping[int, str]) -> bytes:
        entries = [label.encode() + b"\0" for label in labels.values()]
        *offsets, length = accumulate(map(len, entries), initial=0)
        table = pack(f"{2 + 2 * len(labels)}i", len(labels), length, *offsets, *labels)
        return _wrap_in_tag(
            "lbl", pack("i132s", len(table) + length, name) + table + b"".join(entries)
        )

    strl_pointers, strl_records = {"": 0}, []

    def encode_cell(value, column: int, row: int):
        if variables[column - 1].kind != "Q":
            return value
        if value not in strl_pointers:
            strl_pointers[value] = (
                row << 16 | column if order == "<" else column << 48 | row
            )
            payload = value.encode() + b"\0"
            strl_records.append(
                b"GSO" + pack("IQBI", column, row, 130, len(payload)) + payload
            )
        return strl_pointers[value]

    rows = [
        [encode_cell(value, column, row) for column, value in enumerate(values, 1)]
        for row, values in enumerate(
            zip(*(variable.values for variable in variables)), 1
        )
    ]
    header = b"<stata_dta>" + _wrap_in_tag(
        "header",
        _wrap_in_tag("release", b"118")
        + _wrap_in_tag("byteorder", b"LSF" if order == "<" else b"MSF")
        + _wrap_in_tag("K", pack("H", len(variables)))
        + _wrap_in_tag("N", pack("Q", len(rows)))
        + _wrap_in_tag("label", pack("H", 0))
        + _wrap_in_tag("timestamp", b"\0"),
    )
    type_codes = [TYPE_CODES.get(v.kind) or int(v.kind[:-1]) for v in variables]
    sections = [
        _wrap_in_tag("variable_types", pack(f"{len(type_codes)}H", *type_codes)),
        _wrap_in_tag("varnames", pack_strings(129, (v.name for v in variables))),
        _wrap_in_tag("sortlist", bytes(2 * len(variables) + 2)),
        _wrap_in_tag("formats", pack_strings(57, ("%9.0g" for _ in variables))),
        _wrap_in_tag(
            "value_label_names", pack_strings(129, (v.label_set for v in variables))
        ),
        _wrap_in_tag(
            "variable_labels", pack_strings(321, (v.label for v in variables))
        ),
        _wrap_in_tag("characteristics", b""),
        _wrap_in_tag(
            "data",
            b"".join(pack("".join(v.kind for v in variables), *row) for row in rows),
        ),
        _wrap_in_tag("strls", b"".join(strl_records)),
        _wrap_in_tag(
            "value_labels",
            b"".join(pack_label_set(*entry) for entry in (label_sets or {}).items()),
        ),
        b"</stata_dta>",
    ]
    section_offsets = accumulate(
        [len(header), len(_wrap_in_tag("map", bytes(14 * 8))), *map(len, sections)],
        initial=0,
    )
    return (
        header + _wrap_in_tag("map", pack("14Q", *section_offsets)) + b"".join(sections)
    )


def _wrap_in_tag(name: str, content: bytes) -> bytes:
    return f"<{name}>".encode() + content + f"</{name}>".encode()
