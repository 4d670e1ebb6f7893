"""One labelled Stata file (release 118), as a task sees it.

The data is a table of fixed-width rows, which numpy can view in place. pandas' reader is not used,
because it accepts files that are cut off after the data, does not tell which value-label set a
variable uses, and fails on long texts in big-endian files.
"""

import io
import struct
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wavepool.sources.decoding import UnreadableFile

# The layout of the format: its first and last bytes, the sections that its map points to, and the
# widths of a name, of a variable label and of what stands before a long text.
FILE_SIGNATURE = b"<stata_dta><header><release>118</release><byteorder>"
FILE_TRAILER = b"</stata_dta>"
SECTIONS = (
    "map",
    "variable_types",
    "varnames",
    "sortlist",
    "formats",
    "value_label_names",
    "variable_labels",
    "characteristics",
    "data",
    "strls",
    "value_labels",
)
NAME_BYTES = 129
LABEL_BYTES = 321
ENTRY_HEAD_BYTES = 20

# Storage types as numpy types; any other code is the width of a text. A long text is stored as a
# pointer. From the value in FIRST_MISSING upwards, a number is one of the missing values.
STRL_TYPE = 32768
STORAGE_DTYPES = {
    STRL_TYPE: "u8",
    65526: "f8",
    65527: "f4",
    65528: "i4",
    65529: "i2",
    65530: "i1",
}
MIN_MISSING_VALUES = {
    65526: 2.0**1023,
    65527: 2.0**127,
    65528: 2147483621,
    65529: 32741,
    65530: 101,
}

_N_VARIABLES_OFFSET = len(FILE_SIGNATURE + b"LSF</byteorder><K>")
_N_RESPONDENTS_OFFSET = _N_VARIABLES_OFFSET + 2 + len(b"</K><N>")
_MAP_PREFIX = b"</timestamp></header><map>"
_N_HEAD_SECTIONS = SECTIONS.index("data")


def require_complete_file(start: bytes, end: bytes) -> None:
    """Refuse a file by its first and last bytes, unless they are those of a finished download."""
    if not start:
        raise UnreadableFile("empty file")
    if not FILE_SIGNATURE.startswith(start[: len(FILE_SIGNATURE)]):
        raise UnreadableFile("not a Stata release 118 file")
    if not end.endswith(FILE_TRAILER):
        raise UnreadableFile("cut off")


@contextmanager
def refusing_damage() -> Iterator[None]:
    """Report whatever goes wrong in taking bytes apart as an ``UnreadableFile``."""
    try:
        yield
    except UnreadableFile:
        raise
    except UnicodeDecodeError as error:
        raise UnreadableFile("not UTF-8") from error
    except (ValueError, struct.error) as error:
        raise UnreadableFile(f"damaged: {error}") from error


class Header(NamedTuple):
    """What a file's first bytes say: its byte order, its size, and where each section ``starts``."""

    order: str
    n_variables: int
    n_respondents: int
    map_at: int
    starts: tuple[int, ...]

    @classmethod
    def of(cls, start: bytes) -> "Header":
        """From the bytes up to the end of the map, or more."""
        order = ">" if start.startswith(b"MSF", len(FILE_SIGNATURE)) else "<"
        size = struct.unpack_from(f"{order}H7xQ", start, _N_VARIABLES_OFFSET)
        map_at = start.index(_MAP_PREFIX) + len(_MAP_PREFIX)
        return cls(
            order, *size, map_at, struct.unpack_from(f"{order}8x13Q", start, map_at)
        )

    @property
    def head_bytes(self) -> int:
        """The length of all that comes before the data."""
        return self.starts[_N_HEAD_SECTIONS]

    def section_spans(
        self, read: Callable[[int, int], bytes]
    ) -> dict[str, tuple[int, int]]:
        """Where the content of each section starts and ends, after reading the tags around it."""
        spans = {}
        for name, start, end in zip(SECTIONS, self.starts, self.starts[1:]):
            opening = f"<{name}>".encode()
            closing = f"</{name}>".encode()
            first, last = spans[name] = start + len(opening), end - len(closing)
            if first > last or (read(start, first), read(last, end)) != (
                opening,
                closing,
            ):
                raise ValueError(f"no {name} section where the map says")
        return spans

    def require_rows(self, data: tuple[int, int], row_type: np.dtype) -> None:
        """Fail unless the span of the data holds exactly all respondents."""
        if data[1] - data[0] != self.n_respondents * row_type.itemsize:
            raise ValueError("the data is not as long as the header says")

    def long_entries(
        self, stream: BinaryIO, n_bytes: int
    ) -> Iterator[tuple[int, bytes]]:
        """Each long text in the next bytes of a stream, by its pointer and as it is stored."""
        while n_bytes > 0:
            head = stream.read(ENTRY_HEAD_BYTES)
            variable, row, length = struct.unpack(f"{self.order}3xIQxI", head)
            n_bytes -= ENTRY_HEAD_BYTES + length
            if n_bytes < 0:
                raise ValueError("a long text runs past the end of its section")
            yield (
                variable << 48 | row if self.order == ">" else row << 16 | variable
            ), head + stream.read(length)

    def row_of(self, pointer: int) -> int:
        """The respondent who first gave the long text that a pointer stands for."""
        return (pointer if self.order == ">" else pointer >> 16) % (1 << 48)

    def assemble(
        self,
        head: bytes,
        n_rows: int,
        data: bytes,
        long_entries: bytes,
        labels: bytes = b"",
    ) -> bytes:
        """A file with the variables of this one, and other rows, long texts and value labels."""
        head = bytearray(head)
        contents = zip(SECTIONS[_N_HEAD_SECTIONS:], (data, long_entries, labels))
        tail = [
            f"<{name}>".encode() + content + f"</{name}>".encode()
            for name, content in contents
        ]
        starts = (
            *self.starts[:_N_HEAD_SECTIONS],
            *accumulate(map(len, (*tail, FILE_TRAILER)), initial=len(head)),
        )
        struct.pack_into(f"{self.order}Q", head, _N_RESPONDENTS_OFFSET, n_rows)
        struct.pack_into(f"{self.order}8x13Q", head, self.map_at, *starts)
        return b"".join((head, *tail, FILE_TRAILER))


class StataFile:
    """A complete file. Anything else raises ``UnreadableFile`` here, and never later on."""

    def __init__(self, content: bytes):
        require_complete_file(content, content)
        self._content = content
        with refusing_damage():
            self._header = Header.of(content)
            self._spans = self._header.section_spans(
                lambda start, end: content[start:end]
            )
            self.n_respondents = self._header.n_respondents
            self.names = self._texts("varnames", NAME_BYTES)
            self.labels = self._texts("variable_labels", LABEL_BYTES)
            self.label_set_names = self._texts("value_label_names", NAME_BYTES)
            self.label_sets = dict(self._read_label_sets())
            self._view_rows()

    def values(self, name: str, rows: slice) -> pa.Array:
        """A variable's stored values in its ``value_type``; null for a missing number."""
        storage = self.storage[name]
        values = self._rows[name][rows]
        if storage == STRL_TYPE:
            return pa.array(map(self._long_texts.get, values.tolist()), pa.string())
        if storage not in STORAGE_DTYPES:
            return pa.array(map(decode_text, values.tolist()), pa.string())
        given = np.isfinite(values) & (values < MIN_MISSING_VALUES[storage])
        # Adding zero gives native byte order, and turns -0.0 into 0.0.
        return pa.array(np.where(given, values, 0) + 0, mask=~given)

    def codes(self, name: str, rows: slice) -> pa.Array:
        """The ``values`` as text, with numbers in their shortest form."""
        values = self.values(name, rows)
        texts = values.cast(pa.string())
        return (
            _expand_scientific_notation(texts, np.asarray(values))
            if pa.types.is_floating(values.type)
            else texts
        )

    def pointers_in(self, rows: np.ndarray) -> set[int]:
        """The pointers to long texts in some stored rows."""
        return {
            at
            for name, code in self.storage.items()
            if code == STRL_TYPE
            for at in rows[name].tolist()
        }

    def pieces(self, piece_bytes: int) -> Iterator[tuple[int, bytes]]:
        """Files that each hold a run of the respondents, with the number before that run.

        A piece has only the long texts of its own respondents, and no value labels.
        """
        head = self._content[: self._header.head_bytes]
        sizes = np.full(self.n_respondents if self.names else 0, self._rows.itemsize)
        for name in (name for name, code in self.storage.items() if code == STRL_TYPE):
            sizes += np.fromiter(
                (len(self._long_entries[at]) for at in self._rows[name].tolist()),
                np.int64,
            )
        # Every piece repeats the head, so it should have at least as much data.
        numbers = (np.cumsum(sizes) - sizes) // max(piece_bytes, len(head))
        for first, last in pairwise(
            [*np.flatnonzero(np.diff(numbers, prepend=-1)).tolist(), len(sizes)]
        ):
            rows = self._rows[first:last]
            entries = b"".join(
                map(self._long_entries.get, sorted(self.pointers_in(rows)))
            )
            yield first, self._header.assemble(head, len(rows), rows.tobytes(), entries)

    def _unpack(self, layout: str, source: bytes | memoryview) -> tuple:
        return struct.unpack_from(self._header.order + layout, source)

    def _section(self, name: str) -> memoryview:
        return memoryview(self._content)[slice(*self._spans[name])]

    def _texts(self, section: str, width: int) -> list[str]:
        return list(
            map(
                decode_text,
                self._unpack(
                    f"{width}s" * self._header.n_variables, self._section(section)
                ),
            )
        )

    def _read_label_sets(self) -> Iterator[tuple[str, dict[int, str]]]:
        rest = self._section("value_labels")
        while rest:
            (length,) = self._unpack("5xI", rest)
            layout = f"9x{NAME_BYTES}s3x{length}s6x"
            name, table = self._unpack(layout, rest)
            (n,) = self._unpack("I", table)
            places, texts = (
                self._unpack(f"8x{n}I{n}i", table),
                table[8 + 8 * n :] + b"\0",
            )
            labels = (
                decode_text(texts[start : texts.index(0, start)])
                for start in places[:n]
            )
            yield decode_text(name), dict(zip(places[n:], labels))
            rest = rest[struct.calcsize(layout) :]

    def _view_rows(self) -> None:
        header = self._header
        long_texts = self._section("strls")
        storage = self._unpack(
            f"{header.n_variables}H", self._section("variable_types")
        )
        formats = [
            header.order + STORAGE_DTYPES.get(code, f"S{code}") for code in storage
        ]
        self.row_type = np.dtype({"names": self.names, "formats": formats})
        header.require_rows(self._spans["data"], self.row_type)
        self._rows = np.ndarray(
            self.n_respondents, self.row_type, self._section("data")
        )
        self.storage = dict(zip(self.names, storage))
        self._long_entries = {0: b""} | dict(
            header.long_entries(io.BytesIO(long_texts), len(long_texts))
        )
        self._long_texts = {
            at: decode_text(entry[ENTRY_HEAD_BYTES:])
            for at, entry in self._long_entries.items()
        }
        for name, code in self.storage.items():
            if code == STRL_TYPE and not self._long_texts.keys() >= set(
                self._rows[name].tolist()
            ):
                raise ValueError(f"{name} refers to a text that is not stored")
            if code not in STORAGE_DTYPES and not self._rows[name].tobytes().isascii():
                for value in set(self._rows[name].tolist()):
                    decode_text(value)


def value_type(storage: int) -> pa.DataType:
    """The type that holds the values of a storage type."""
    return (
        pa.from_numpy_dtype(STORAGE_DTYPES[storage])
        if storage in MIN_MISSING_VALUES
        else pa.string()
    )


def decode_text(padded: bytes) -> str:
    """Text ends at its first NUL, and must be UTF-8."""
    return padded.partition(b"\0")[0].decode()


def _expand_scientific_notation(texts: pa.Array, numbers: np.ndarray) -> pa.Array:
    scientific = pc.match_substring(texts, "e").fill_null(False)
    plain = [
        np.format_float_positional(x, trim="-") for x in numbers[np.asarray(scientific)]
    ]
    return pc.replace_with_mask(texts, scientific, pa.array(plain, pa.string()))
