"""Incremental XML readers that parse blocks into elements, with varying error tolerance.

All are thin wrappers around the standard library's streaming parser and hold one record at a time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    XMLParser,
    XMLPullParser,
    fromstring,
)
from xml.sax.saxutils import quoteattr

from aidlake.sources.framing import (
    RECORD_TAG,
    RECORD_END,
    RECORD_START,
    sanitize_record,
)

_SECTION_END = re.compile(rb"-->|]]>|\?>")
_INVALID_XML_CHAR = "\x01"
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_CHARACTERS_PER_FEED = 64 << 10


class XmlFragment(NamedTuple):
    """A parsed element with its ancestor tags (``above``), or a malformed record (``broken``).

    Every element of a file belongs to exactly one fragment.
    """

    element: Element | None
    above: tuple[str, ...] = ()
    broken: bytes | None = None


class FileLoadError(Exception):
    """Raised when a file cannot be loaded. The argument is the reason code."""


def local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


class _RecordCounter:
    """A parser target that counts completed outermost records without building a tree."""

    open = finished = 0

    def start(self, tag: str, _attributes: dict) -> None:
        self.open += local_name(tag) == RECORD_TAG

    def end(self, tag: str) -> None:
        if local_name(tag) == RECORD_TAG:
            self.open -= 1
            self.finished += not self.open


class StrictReader:
    """A reader that fails the whole file on any parse error."""

    def __init__(self, encoding: str):
        self._encoding = encoding
        self._parser = XMLPullParser(["start", "end", "start-ns"])
        self._open: list[tuple[Element, list]] = []
        self._declared: list[tuple[str, str]] = []
        self._record: Element | None = None
        self._finished_records = 0
        self._head = b""
        self._after_tag = False

    def whole(self, content: bytes) -> Iterator[XmlFragment]:
        """Parse a complete file. As a fast path, well-formed XML is parsed in a single call."""
        try:
            yield XmlFragment(fromstring(content.decode(self._encoding)))
        except (ParseError, UnicodeError):
            yield from self.read(content)
            yield from self.close()

    def read(self, block: bytes) -> Iterator[XmlFragment]:
        """Parse the next block, which must not end in the middle of a character."""
        return self._feed_to_end(block)

    def look_ahead(self, blocks: Iterable[bytes]) -> Iterator[None]:
        """Validate through the next record end on each step, without building elements.

        Raises the same errors as ``read``. ``blocks`` must start at the offset where ``read`` did.
        """
        counter = _RecordCounter()
        parser = XMLParser(target=counter)
        decoded_blocks = codecs.iterdecode(
            chain([self._head], blocks), self._encoding, "surrogateescape"
        )
        try:
            for text in decoded_blocks:
                parser.feed(_INVALID_BYTE.sub(_INVALID_XML_CHAR, text))
                while counter.finished > self._finished_records:
                    yield
            parser.flush()
            # Report a truncated file as broken_document, even if it ends inside a record.
            counter.open = 0
            parser.close()
        except (ParseError, UnicodeError) as error:
            raise FileLoadError(
                "broken_record" if counter.open else "broken_document"
            ) from error

    def close(self) -> Iterator[XmlFragment]:
        try:
            self._parser.close()
        except ParseError as error:
            raise FileLoadError("broken_document") from error
        yield from self._finished()

    def context(self) -> list | None:
        """Return the open tags and their namespaces, if just past a parsed tag outside any record."""
        if self._after_tag and self._open and self._record is None:
            return [(element.tag, declarations) for element, declarations in self._open]
        return None

    def enter(self, head: bytes) -> list | None:
        """Advance from the start of the file to its first record and return the parser context."""
        try:
            _, record_offset = self._to_next_record(head, 0)
        except FileLoadError:
            return None
        self._head = head[:record_offset]
        return self.context() if record_offset < len(head) else None

    def _to_next_record(
        self, block: bytes, offset: int
    ) -> tuple[list[XmlFragment], int]:
        """Parse up to the next record or the end of the block; return the fragments and offset."""
        fragments, search_from = [], offset
        while tag := RECORD_START.search(block, search_from):
            fragments += self._feed(block[offset : tag.start()])
            offset = tag.start()
            if list(self._feed(b"<probe/>")):
                return fragments, offset
            # The probe was read as text, so it is in a comment, CDATA or processing instruction.
            section_end = _SECTION_END.search(block, offset)
            search_from = section_end.end() if section_end else len(block)
        return [*fragments, *self._feed_to_end(block[offset:])], len(block)

    def _feed_to_end(self, content: bytes) -> Iterator[XmlFragment]:
        """Feed the content, passing the last tag separately to detect whether it parses as a tag."""
        prefix, separator, last_tag = content.rpartition(b"<")
        yield from self._feed(prefix)
        yield from self._feed(separator + last_tag)

    def _feed(self, content: bytes) -> Iterator[XmlFragment]:
        try:
            text = content.decode(self._encoding)
        except UnicodeDecodeError as error:
            text = content[: error.start].decode(self._encoding) + _INVALID_XML_CHAR
        self._after_tag = False
        try:
            for start in range(0, len(text), _CHARACTERS_PER_FEED):
                self._parser.feed(text[start : start + _CHARACTERS_PER_FEED])
                yield from self._finished()
            self._parser.flush()
            yield from self._finished()
        except ParseError as error:
            in_record = self._record is not None
            raise FileLoadError(
                "broken_record" if in_record else "broken_document"
            ) from error

    def _finished(self) -> Iterator[XmlFragment]:
        for event, node in self._parser.read_events():
            if self._record is not None and node is not self._record:
                continue
            self._after_tag = True
            if event == "start-ns":
                self._declared.append(node)
            elif event == "start":
                self._open.append((node, self._declared))
                self._declared = []
                self._record = node if local_name(node.tag) == RECORD_TAG else None
            else:
                self._open.pop()
                if self._open:
                    del self._open[-1][0][:]
                self._finished_records += node is self._record
                self._record = None
                yield XmlFragment(node, self._open_tags())

    def _open_tags(self) -> tuple[str, ...]:
        return tuple(element.tag for element, _ in self._open)


class LenientReader(StrictReader):
    """A reader that isolates errors by parsing each record separately, up to the next record end tag."""

    _unfinished = b""

    def read(self, block: bytes) -> Iterator[XmlFragment]:
        block, offset = self._unfinished + block, 0
        while offset < len(block):
            fragments, offset = self._to_next_record(block, offset)
            yield from fragments
            if not (end_tag := RECORD_END.search(block, offset)):
                break
            yield self._alone(block[offset : end_tag.end()])
            offset = end_tag.end()
        self._unfinished = block[offset:]

    def look_ahead(self, blocks: Iterable[bytes]) -> Iterator[None]:
        """Skip lookahead validation, since a parse error does not necessarily fail the file."""
        return iter(())

    def close(self) -> Iterator[XmlFragment]:
        if self._unfinished:
            raise FileLoadError("broken_document")
        return super().close()

    def _alone(self, record: bytes) -> XmlFragment:
        namespaces = dict(
            pair for _, declarations in self._open for pair in declarations
        )
        xmlns_attrs = [
            f"xmlns{prefix and ':'}{prefix}={quoteattr(uri)}"
            for prefix, uri in namespaces.items()
        ]
        try:
            wrapped = f"<scope {' '.join(xmlns_attrs)}>{record.decode(self._encoding)}</scope>"
            return XmlFragment(fromstring(wrapped)[0], self._open_tags())
        except (ParseError, UnicodeError):
            return XmlFragment(None, broken=record)


class SalvagingReader:
    """A reader that recovers every complete, repairable record and ignores surrounding content."""

    def __init__(self, encoding: str):
        self._encoding = encoding
        self._unfinished = b""

    def read(self, block: bytes) -> Iterator[XmlFragment]:
        block, offset = self._unfinished + block, 0
        while start_tag := RECORD_START.search(block, offset):
            if not (end_tag := RECORD_END.search(block, start_tag.end())):
                break
            record = block[start_tag.start() : end_tag.end()]
            offset = end_tag.end()
            try:
                yield XmlFragment(fromstring(sanitize_record(record, self._encoding)))
            except ParseError:
                yield XmlFragment(None, broken=record)
        self._unfinished = block[start_tag.start() :] if start_tag else b""

    whole = read

    def look_ahead(self, blocks: Iterable[bytes]) -> Iterator[None]:
        return iter(())

    def close(self) -> Iterator[XmlFragment]:
        return iter(())

    def context(self) -> list:
        return []

    def enter(self, head: bytes) -> list:
        return []
