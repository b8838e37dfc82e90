"""Structural validation of decoded strings as private keys or signed tokens."""

from __future__ import annotations

import base64
import binascii
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Password-based encryption OIDs start with the PKCS #5 or PKCS #12 prefix.
_ENCRYPTION_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_MIN_KEY_BYTES = 16

# A DER-encoded key is a SEQUENCE that starts with version 0 or 1, or with its encryption scheme.
_DER_LENGTH_PATTERN = rb"(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_DER_PREFIX_PATTERN = re.compile(
    rb"(?s)\x30%b(?:\x02\x01[\x00\x01]|\x30%b\x06)"
    % (_DER_LENGTH_PATTERN, _DER_LENGTH_PATTERN)
)


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes on failure."""
    try:
        return base64.b64decode(text.rstrip("=") + "==", altchars="-_")
    except binascii.Error:
        return b""


def has_key_prefix(prefix: bytes) -> bool:
    """Check whether the leading bytes match a key format, as a prefilter before full decoding."""
    return prefix.startswith(_OPENSSH_MAGIC) or bool(_DER_PREFIX_PATTERN.match(prefix))


def private_key_length(data: bytes) -> int:
    """Return the length of the private key at the start of ``data``, or 0 if there is none.

    Supports OpenSSH keys and DER-encoded PKCS #1, DSA, SEC 1 and plain or encrypted PKCS #8.
    Public keys and certificates are rejected even if well-formed, because they are not secrets.
    """
    try:
        return (
            _get_openssh_key_length(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _get_der_key_length(data)
        )
    except ValueError:
        return 0


def count_jwt_parts(parts: list[str]) -> int:
    """Return how many leading dot-separated parts form a signed or encrypted JWT, or 0."""
    try:
        header = json.loads(from_base64(parts[0]).decode())
    except (ValueError, RecursionError):
        return 0
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return 0
    count = 5 if "enc" in header else 3
    return (
        count if len(parts) >= count and len(parts[count - 1]) >= _MIN_KEY_BYTES else 0
    )


def _get_der_key_length(data: bytes) -> int:
    tag, content, length = _parse_der_element(memoryview(data))
    if tag != _SEQUENCE:
        return 0
    fields = _parse_der_children(content)
    stack = list(fields)
    while stack:
        tag, content = stack.pop()
        stack += _parse_der_children(content) if tag & _DER_CONSTRUCTED_BIT else []
    return length if _contains_private_key(fields) else 0


def _contains_private_key(fields: list[tuple[int, memoryview]]) -> bool:
    tags = [tag for tag, _ in fields]
    if max((len(content) for _, content in fields), default=0) < _MIN_KEY_BYTES:
        return False
    if tags == [_SEQUENCE, _OCTETS]:
        tag, scheme_oid, _ = _parse_der_element(fields[0][1])
        return tag == _IDENTIFIER and bytes(scheme_oid).startswith(
            _ENCRYPTION_OID_PREFIXES
        )
    has_version = tags[0] == _INTEGER and fields[0][1] in (b"\0", b"\1")
    is_rsa_or_dsa = tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6
    return has_version and (
        is_rsa_or_dsa or tags[1:2] == [_OCTETS] or tags[1:3] == [_SEQUENCE, _OCTETS]
    )


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Return the tag, content and total encoded length of the first DER element."""
    if len(data) < 2 or data[1] == 0x80:
        raise ValueError("no definite length")
    start = 2 + (data[1] - 0x80 if data[1] > 0x80 else 0)
    end = start + (int.from_bytes(data[2:start]) if start > 2 else data[1])
    if end > len(data):
        raise ValueError("longer than what encloses it")
    return data[0], data[start:end], end


def _parse_der_children(content: memoryview) -> list[tuple[int, memoryview]]:
    children = []
    while content:
        tag, child_content, length = _parse_der_element(content)
        children.append((tag, child_content))
        content = content[length:]
    return children


def _get_openssh_key_length(data: bytes) -> int:
    """Return the length of an OpenSSH private key, or 0 if its key count is zero.

    The format is three encryption strings, a key count, the public keys and the private section.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("longer than what encloses it")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    return skip_strings(offset + 4, num_keys + 1) if num_keys else 0
