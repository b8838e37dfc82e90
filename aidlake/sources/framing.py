"""Byte-level XML preprocessing: sanitization, encoding detection and record boundary matching.

Spark's functions expect valid text, but a delivery may contain arbitrary bytes that must not be
silently dropped or replaced. These steps therefore run in Python, one chunk at a time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

# XML forbids code points 0 to 31 except tab, LF and CR, whether raw or escaped as '&#...;'.
FORBIDDEN_CODES = bytes(code for code in range(32) if code not in b"\t\n\r")

RECORD_TAG = "AIUTO"

_DECIMAL_CODES = "|".join(f"{code:d}" for code in FORBIDDEN_CODES)
_HEX_CODES = "|".join(f"{code:x}" for code in FORBIDDEN_CODES)
_RECORD_NAME = rf"(?:[\w.-]++:)?+{RECORD_TAG}"
_SELF_CLOSED = r"""(?:[^<>"'/]|"[^<"]*"|'[^<']*')*+/>"""

# These match candidate record tags. Only a parser can tell if a match is in a comment or CDATA.
RECORD_START = re.compile(rf"<{_RECORD_NAME}(?=[\s>])(?!{_SELF_CLOSED})".encode())
RECORD_END = re.compile(rf"</{_RECORD_NAME}\s*>".encode())

_FORBIDDEN_ESCAPE = re.compile(
    f"&#(?:0*(?:{_DECIMAL_CODES})|x0*(?i:{_HEX_CODES}));".encode()
)
_UNFINISHED_ESCAPE = re.compile(rb"&(?:#x?[0-9a-fA-F]*+)?\Z")
_ENCODING_DECLARATION = re.compile(
    rb"""(?:\xef\xbb\xbf)?<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)"""
)
_BARE_AMPERSAND = re.compile(
    r"(?s)(<!\[CDATA\[.*?]]>|<!--.*?-->)|&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
)
_ESCAPED_AS_LATIN_1 = {0xDC00 + code: code for code in range(128, 256)}


def repair(content: bytes) -> tuple[bytes, int, int]:
    """The bytes without forbidden control characters, and how many were raw and how many escaped.

    Text that a deletion brings together is not examined again.
    """
    without_escapes, escape_count = _FORBIDDEN_ESCAPE.subn(b"", content)
    repaired = without_escapes.translate(None, FORBIDDEN_CODES)
    return repaired, len(without_escapes) - len(repaired), escape_count


def repair_blocks(blocks: Iterable[bytes]) -> Iterator[tuple[bytes, int, int]]:
    """Apply ``repair`` to a stream of blocks, handling escapes that span block boundaries."""
    remainder = b""
    for block in blocks:
        block = remainder + block
        partial_escape = _UNFINISHED_ESCAPE.search(block)
        remainder = partial_escape[0] if partial_escape else b""
        yield repair(block.removesuffix(remainder))
    yield repair(remainder)


def declared_encoding(head: bytes) -> str:
    """Return the encoding from the XML declaration, defaulting to UTF-8."""
    declaration = _ENCODING_DECLARATION.match(head)
    return declaration[1].decode() if declaration else "UTF-8"


def is_ascii_compatible(encoding: str) -> bool:
    """Return whether the encoding is known and its markup can be matched as ASCII bytes."""
    sample = string.ascii_letters + " <>/&#;+"
    try:
        return sample.encode().decode(encoding) == sample
    except (LookupError, UnicodeError):
        return False


def sanitize_record(record: bytes, encoding: str) -> str:
    """The record with invalid bytes read as ISO-8859-1 and bare ampersands taken literally."""
    text = record.decode(encoding, "surrogateescape").translate(_ESCAPED_AS_LATIN_1)
    return _BARE_AMPERSAND.sub(lambda match: match[1] or "&amp;", text)
