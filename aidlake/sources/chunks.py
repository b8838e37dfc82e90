"""Read one chunk of a file, so that a large file can be parsed correctly in parallel.

A chunk starts at a *split point*: the first apparent record end tag in its byte range. Its task
parses speculatively, assuming the same parser context as before the file's first record. This may
be wrong (e.g. inside a long comment), and only the preceding task can verify it. Each task
therefore reads until it reaches a split point where the assumption holds, and records that chunk
as its successor. The successor chain from the first chunk is the correct parse of the file; all
other chunks are discarded.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from aidlake.sources.framing import (
    RECORD_END,
    declared_encoding,
    is_ascii_compatible,
    repair,
    repair_blocks,
)
from aidlake.sources.markup import XmlFragment, StrictReader, FileLoadError

CHUNK_BYTES = 4 << 20

# Backoff in seconds before each retry of a failed read.
RETRY_PAUSES = (0.2, 2.0)

# If the first record starts beyond this offset, the first chunk's task streams the whole file.
_HEAD_BYTES = 256 << 10
_SEARCH_STEP_BYTES = 64 << 10
_TAG_BYTES = 256

# An unclosed element would pull the rest of the file into memory. Before buffering much more
# than this for a single element, a task looks ahead to verify that the element is closed.
_UNCHECKED_BYTES = 2 << 20


@dataclass
class Chunk:
    """Chunk ``number`` of a file. Consuming ``parts`` sets ``successor``, if there is one."""

    open_file: Callable[[], pa.NativeFile]
    size: int
    number: int
    chunk_bytes: int
    successor: int | None = None

    def parts(
        self, reader_factory: Callable[[str], StrictReader], encoding: str | None
    ) -> Iterator[XmlFragment]:
        """Parse the chunk into XML fragments, using ``encoding`` or else the declared encoding.

        Raises ``FileLoadError`` if the file cannot be read or parsed.
        """
        if not self.size:
            raise FileLoadError("empty")
        is_single_chunk = self.size <= self.chunk_bytes
        head = repair(self._read(0, self.size if is_single_chunk else _HEAD_BYTES))[0]
        encoding = encoding or declared_encoding(head)
        if not is_ascii_compatible(encoding):
            raise FileLoadError("unknown_encoding")
        reader = reader_factory(encoding)
        if is_single_chunk:
            return reader.whole(head)
        expected_context = reader.enter(head)
        if self.number == 0:
            return self._from(0, reader_factory(encoding), expected_context)
        start = None if expected_context is None else self._cut(self.number)
        return self._from(start, reader, expected_context) if start else iter(())

    def _from(
        self, offset: int, reader: StrictReader, expected_context: list | None
    ) -> Iterator[XmlFragment]:
        remainder = b""
        last_fragment_offset = offset
        lookahead = reader.look_ahead(self._rest(offset))
        for chunk_no in range(self.number + 1, math.ceil(self.size / self.chunk_bytes)):
            if offset - last_fragment_offset > _UNCHECKED_BYTES:
                next(lookahead, None)
            split_point = self._cut(chunk_no)
            end = split_point or max(offset, (chunk_no + 1) * self.chunk_bytes)
            block = remainder + self._read(offset, end)
            remainder = b""
            offset = end
            if not split_point:
                # Stop before a tag to avoid splitting a character or a character reference.
                last_tag_start = max(block.rfind(b"<"), 0)
                block, remainder = block[:last_tag_start], block[last_tag_start:]
            for fragment in reader.read(repair(block)[0]):
                last_fragment_offset = offset
                yield fragment
            if (
                split_point
                and expected_context is not None
                and reader.context() == expected_context
            ):
                self.successor = chunk_no
                return
        yield from reader.read(repair(remainder + self._read(offset, self.size))[0])
        yield from reader.close()

    def _rest(self, offset: int) -> Iterator[bytes]:
        block_offsets = range(offset, self.size, self.chunk_bytes)
        blocks = (
            self._read(start, start + self.chunk_bytes) for start in block_offsets
        )
        return (repaired for repaired, *_ in repair_blocks(blocks))

    def _cut(self, chunk_no: int) -> int | None:
        offsets = range(
            chunk_no * self.chunk_bytes,
            min((chunk_no + 1) * self.chunk_bytes, self.size),
        )
        for start in offsets[::_SEARCH_STEP_BYTES]:
            end = min(start + _SEARCH_STEP_BYTES, offsets.stop)
            end_tag = RECORD_END.search(self._read(start, end + _TAG_BYTES))
            if end_tag and start + end_tag.start() < end:
                return start + end_tag.end()
        return None

    def _read(self, start: int, end: int) -> bytes:
        length = min(end, self.size) - start
        for retry_delay in (*RETRY_PAUSES, None):
            try:
                with self.open_file() as file:
                    return file.read_at(length, start) if length > 0 else b""
            except OSError as error:
                if retry_delay is None or isinstance(
                    error, FileNotFoundError | PermissionError
                ):
                    raise FileLoadError("unreadable") from error
                time.sleep(retry_delay)
