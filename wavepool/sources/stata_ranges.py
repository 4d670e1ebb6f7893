"""Read a Stata file of any size directly from storage using byte-range reads."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wavepool.sources.stata import (
    FILE_TRAILER,
    ENTRY_HEAD_BYTES,
    Header,
    StataFile,
    decode_text,
    refusing_damage,
    require_complete_file,
)

# Upper bound on the size of the header and map, allowing for the longest possible dataset label.
_HEADER_BYTES = 66_000
# Approximate cap on the number of strL blocks, because every split includes the full block list.
_MAX_TEXT_BLOCKS = 1024
_BUFFER_BYTES = 1 << 18


class StrlBlock(NamedTuple):
    """A byte range of strL entries, with the min and max row numbers in which they first occur."""

    start: int
    end: int
    lowest_row: int
    highest_row: int


class StataRangeReader:
    """Reads each split as one contiguous byte range of fixed-width rows, plus the strL blocks they reference.

    ``described`` is a metadata-only ``StataFile``. Corrupt rows are detected only when ``piece`` reads them.
    """

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        prefix = self._read(0, _HEADER_BYTES)
        require_complete_file(
            prefix, self._read(max(self._size - len(FILE_TRAILER), 0), self._size)
        )
        with refusing_damage():
            self._header = Header.of(prefix)
            self._spans = self._header.section_spans(self._read)
            self._head = self._read(0, self._header.head_bytes)
            value_labels = self._read(*self._spans["value_labels"])
            self.described = StataFile(
                self._header.assemble(self._head, 0, b"", b"", value_labels)
            )
            self._header.require_rows(self._spans["data"], self.described.row_type)
        self.n_respondents = self._header.n_respondents

    def ranges(self, split_bytes: int) -> Iterator[tuple[int, int, int]]:
        """Yield (row offset, row count, estimated size in bytes) for each split."""
        if self.n_respondents and self.described.names:
            avg_row_bytes = -(
                -(self._spans["strls"][1] - self._spans["data"][0])
                // self.n_respondents
            )
            # Every split repeats the metadata, so use the metadata size as the minimum target split size.
            rows_per_split = max(max(split_bytes, len(self._head)) // avg_row_bytes, 1)
            for row_offset in range(0, self.n_respondents, rows_per_split):
                n_rows = min(rows_per_split, self.n_respondents - row_offset)
                yield row_offset, n_rows, n_rows * avg_row_bytes

    def text_blocks(self, block_bytes: int) -> list[StrlBlock]:
        """Build a block index of the strL section. Entries vary in length, so they are scanned one at a time."""
        offset, end = self._spans["strls"]
        block_bytes = max(block_bytes, (end - offset) // _MAX_TEXT_BLOCKS)
        blocks = []
        with refusing_damage():
            for pointer, entry in self._long_entries(offset, end):
                decode_text(entry[ENTRY_HEAD_BYTES:])
                row = self._header.row_of(pointer)
                has_capacity = blocks and offset - blocks[-1].start < block_bytes
                start, _, min_row, max_row = (
                    blocks.pop() if has_capacity else (offset, offset, row, row)
                )
                offset += len(entry)
                blocks.append(
                    StrlBlock(start, offset, min(min_row, row), max(max_row, row))
                )
        return blocks

    def piece(
        self, row_offset: int, n_rows: int, blocks: Sequence[Sequence[int]]
    ) -> StataFile:
        """Read a split as a standalone ``StataFile``. A repeated value may reference a strL from a much earlier row."""
        row_dtype = self.described.row_type
        start = self._spans["data"][0] + row_offset * row_dtype.itemsize
        data = self._read(start, start + n_rows * row_dtype.itemsize)
        pointers = self.described.pointers_in(np.frombuffer(data, row_dtype)) - {0}
        referenced_rows = np.sort(list(map(self._header.row_of, pointers)))
        strl_entries = []
        for start, end, min_row, max_row in blocks:
            if np.searchsorted(referenced_rows, min_row) < np.searchsorted(
                referenced_rows, max_row, "right"
            ):
                strl_entries += (
                    entry
                    for pointer, entry in self._long_entries(start, end)
                    if pointer in pointers
                )
        return StataFile(
            self._header.assemble(self._head, n_rows, data, b"".join(strl_entries))
        )

    def _read(self, start: int, end: int) -> bytes:
        end = min(end, self._size)
        return self._file.read_at(end - start, start) if 0 <= start < end else b""

    def _long_entries(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        stream = pa.BufferedInputStream(
            self._file.get_stream(start, end - start), _BUFFER_BYTES
        )
        return self._header.long_entries(stream, end - start)
