"""Split a JSON array of objects into smaller arrays without loading the whole file into memory."""

import gzip
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np

CHUNK_BYTES = 4 * 1024 * 1024

_BYTE_ORDER_MARK = "\ufeff".encode()


def _find_last_object_end(buffer: bytes) -> int:
    """Return the offset after the last complete object. ``buffer`` must start outside any object."""
    codes = np.frombuffer(
        buffer.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8
    )
    braces = np.flatnonzero((codes == ord("{")) | (codes == ord("}")))
    braces = braces[np.searchsorted(np.flatnonzero(codes == ord('"')), braces) % 2 == 0]
    object_ends = braces[np.cumsum(np.where(codes[braces] == ord("{"), 1, -1)) == 0]
    return object_ends.max(initial=-1) + 1


def _iter_json_chunks(
    read: Callable[[int], bytes], piece_bytes: int
) -> Iterator[str | None]:
    buffer = read(len(_BYTE_ORDER_MARK)).removeprefix(_BYTE_ORDER_MARK)
    expected_prefix = b"["
    while True:
        block = read(piece_bytes)
        buffer = (buffer + block).lstrip()
        if buffer.startswith(expected_prefix) and (
            end := _find_last_object_end(buffer)
        ):
            yield f"[{buffer[1:end].decode(errors='replace')}]"
            buffer = buffer[end:].lstrip()
            expected_prefix = b","
        if not block or buffer[:1] not in (b"", b"]", expected_prefix):
            break
    if b"".join(buffer.split()) != (b"[]" if expected_prefix == b"[" else b"]"):
        yield None


def array_pieces(
    stream: BinaryIO, piece_bytes: int = CHUNK_BYTES
) -> Iterator[str | None]:
    """Yield all complete objects in JSON array chunks, then None if the input is malformed."""
    return _iter_json_chunks(stream.read, piece_bytes)


def gzipped_array_pieces(
    stream: BinaryIO, piece_bytes: int = CHUNK_BYTES
) -> Iterator[str | None]:
    """Split a gzip stream like ``array_pieces``, also yielding None if decompression fails."""
    try:
        with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
            # Unlike read, read1 returns the data before a truncation and only raises afterwards.
            yield from _iter_json_chunks(gzip_file.read1, piece_bytes)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
