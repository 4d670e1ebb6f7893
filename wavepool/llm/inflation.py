"""Streaming decompression of data of any size, including nested compression layers."""

import bz2
import lzma
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

# Decompressor factories, keyed by the magic bytes of gzip, zlib, bzip2 and xz streams.
_DECOMPRESSORS = {
    (b"\x1f\x8b",): lambda: zlib.decompressobj(wbits=31),
    (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"): zlib.decompressobj,
    (b"BZh",): bz2.BZ2Decompressor,
    (b"\xfd7zXZ\x00",): lambda: lzma.LZMADecompressor(memlimit=128 << 20),
}
_MAGIC_BYTES = 6
# A chunk is larger than a bzip2 block, so the first chunk is enough to detect nested compression.
_CHUNK_BYTES, _OVERLAP_BYTES = 1 << 20, 4096
# Passages are never split inside a run of these bytes, which could be a secret or encoded data.
_TOKEN_BYTES = (string.ascii_letters + string.digits + "+/_.=-%\\&#;\r\n").encode()
_MAX_TOKEN_BYTES = 16 << 20
_MAX_OPEN_STREAMS = 64


class DecompressionBombError(Exception):
    """Raised when encoded data exceeds the limits that guard against time or memory exhaustion."""


@dataclass
class DecodeBudget:
    """Tracks how much more output decoding is allowed to produce."""

    n_left: int

    def burn(self, n: int) -> None:
        """Deduct ``n`` bytes or characters, raising ``DecompressionBombError`` if the budget is exceeded."""
        self.n_left -= n
        if self.n_left < 0:
            raise DecompressionBombError


def is_compressed(data: bytes) -> bool:
    """Return whether decompressing ``data`` produces any output."""
    return any(_decompress_streams(iter([data]), DecodeBudget(_CHUNK_BYTES)))


def iter_decompressed_passages(payload: bytes, budget: DecodeBudget) -> Iterator[str]:
    """Decompress all layers of ``payload`` and yield the text in overlapping passages."""
    buffer = b""
    for chunk in _decompress_nested(payload, budget):
        if (
            len(buffer) >= _CHUNK_BYTES
            and (end := len(buffer.rstrip(_TOKEN_BYTES))) > _OVERLAP_BYTES
        ):
            yield buffer[:end].decode(errors="replace")
            buffer = buffer[end - _OVERLAP_BYTES :]
        if len(buffer) > _MAX_TOKEN_BYTES:
            raise DecompressionBombError
        buffer += chunk
    yield buffer.decode(errors="replace")


def _decompress_nested(payload: bytes, budget: DecodeBudget) -> Iterator[bytes]:
    head = [payload]
    tail = iter(())
    seen_hashes = set()
    n_open_streams = 0
    while is_compressed(prefix := b"".join(head)) and hash(prefix) not in seen_hashes:
        seen_hashes.add(hash(prefix))
        tail = _decompress_streams(chain(head, tail), budget)
        head = list(islice(tail, 2))
        # Once a layer is exhausted, its enclosing streams are no longer needed.
        n_open_streams = n_open_streams + 1 if len(head) == 2 else 0
        if n_open_streams > _MAX_OPEN_STREAMS:
            raise DecompressionBombError
    return chain(head, tail)


def _decompress_streams(
    chunks: Iterator[bytes], budget: DecodeBudget
) -> Iterator[bytes]:
    """Yield decompressed chunks from one or more concatenated streams, stopping at corrupt or truncated data."""
    data = b""
    while True:
        data += next(chunks, b"") if len(data) < _MAGIC_BYTES else b""
        decompressor = next(
            (
                factory()
                for magic, factory in _DECOMPRESSORS.items()
                if data.startswith(magic)
            ),
            None,
        )
        if decompressor is None:
            return
        while not decompressor.eof:
            try:
                decompressed = decompressor.decompress(data, _CHUNK_BYTES)
            except (zlib.error, lzma.LZMAError, OSError):
                return
            data = getattr(decompressor, "unconsumed_tail", b"")
            if decompressed:
                budget.burn(len(decompressed))
                yield decompressed
            elif not decompressor.eof and not (data := next(chunks, b"")):
                return
        data = decompressor.unused_data
