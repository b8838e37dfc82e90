"""Credential detection using regex matching and structural validation of decoded candidates.

A regex cannot distinguish a private key from an image or a certificate, so base64 and hex
candidates are reported only if they decode to a private key, a signed token or an embedded secret.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from aidlake.llm.batches import apply_text_udf
from aidlake.llm.key_formats import (
    has_key_prefix,
    from_base64,
    private_key_length,
    count_jwt_parts,
)

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token", "encoded_secret")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_CHARS = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_SECRET_PATTERN = re.compile("[0-9a-f]{24,}")

_CANDIDATE_PATTERN = re.compile(r"(?<![\w+/-])[\w+/-]{16,}+={0,2}", re.ASCII)
_CONTINUATION_PATTERN = re.compile(r"\s++([\w+/][\w+/-]*+={0,2})", re.ASCII)
_JWT_PATTERN = re.compile(r"[\w-]++(?:\.[\w-]*+){2,4}", re.ASCII)
_HEX_BYTES_PATTERN = re.compile("(?:0x)?((?:[0-9A-Fa-f]{2})+)")
_USER_PASSWORD_PATTERN = re.compile(rb"[!-9;-~]+:[ -~]+")
_MIN_LINE_CHARS = 32

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A detected secret. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` in each row's text, sorted by start, then kind.

    Spans of different kinds may overlap. Null or empty text yields no spans, and long texts are
    not truncated. Rows are scanned independently, regardless of id. Requires no shuffle.
    """
    return documents.select(
        "doc_id", apply_text_udf("text", _scan, _SPANS_SCHEMA)["spans"].alias("spans")
    )


def redact_secrets(text: Column | str, mask: str = "[SECRET]") -> Column:
    """Replace each secret with ``mask``, merging overlapping spans. Null text becomes empty."""

    def redact(texts: pa.Array) -> list:
        return [[_redact_text(text, mask) for text in texts.to_pylist()]]

    return apply_text_udf(text, redact, "text string")["text"]


def find_secrets(text: str) -> list[Span]:
    kind_order = (*PATTERN_KINDS, *CONFIRMED_KINDS)
    spans = [*_find_by_pattern(text), *_find_by_structure(text)]
    return sorted(spans, key=lambda span: (span.start, kind_order.index(span.kind)))


def _scan(texts: pa.Array) -> list:
    return [[find_secrets(text) for text in texts.to_pylist()]]


def _redact_text(text: str, mask: str) -> str:
    parts, last_end = [], 0
    for span in find_secrets(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], mask]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _find_by_pattern(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_VALUE_CHARS:
                yield Span("assign", *match.span())
    yield from (
        Span("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (
        Span("hex", *match.span()) for match in _HEX_SECRET_PATTERN.finditer(text)
    )


def _find_by_structure(text: str) -> Iterator[Span]:
    # Replace escaped line breaks with whitespace of the same length to preserve offsets.
    text = text.replace("\\n", " \n").replace("\\r", " \r")
    offset = 0
    while candidate := _CANDIDATE_PATTERN.search(text, offset):
        span = _match_jwt(text, candidate) or _match_basic_auth(text, candidate)
        span = span or _match_encoded_secret(text, candidate)
        if span:
            yield span
        offset = span.end if span else candidate.end()


def _match_jwt(text: str, candidate: re.Match) -> Span | None:
    jwt_match = _JWT_PATTERN.match(text, candidate.start())
    parts = jwt_match[0].split(".") if jwt_match else []
    if parts and (n_parts := count_jwt_parts(parts)):
        return Span(
            "signed_token",
            jwt_match.start(),
            jwt_match.start() + len(".".join(parts[:n_parts])),
        )
    return None


def _match_basic_auth(text: str, candidate: re.Match) -> Span | None:
    has_basic_prefix = text.endswith("Basic ", 0, candidate.start())
    if has_basic_prefix and _USER_PASSWORD_PATTERN.fullmatch(from_base64(candidate[0])):
        return Span("encoded_secret", *candidate.span())
    return None


def _match_encoded_secret(text: str, candidate: re.Match) -> Span | None:
    """Match a single- or multi-line private key, or else encoded text that contains a secret."""
    hex_match = _HEX_BYTES_PATTERN.fullmatch(text, *candidate.span())
    start = hex_match.start(1) if hex_match else candidate.start()
    decode, bits_per_char = (_decode_hex, 4) if hex_match else (from_base64, 6)
    decoded = decode(text[start : candidate.end()])
    if has_key_prefix(decoded):
        line_spans = _collect_wrapped_lines(text, start, candidate.end(), decode)
        if key_length := private_key_length(
            decode("".join(text[a:b] for a, b in line_spans))
        ):
            return Span(
                "private_key",
                start,
                _find_end_offset(text, line_spans, -(-8 * key_length // bits_per_char)),
            )
    if decoded.isascii() and any(
        span.kind != "hex" for span in find_secrets(decoded.decode())
    ):
        return Span("encoded_secret", *candidate.span())
    return None


def _decode_hex(digits: str) -> bytes:
    hex_match = _HEX_BYTES_PATTERN.match(digits)
    return bytes.fromhex(hex_match[1]) if hex_match else b""


def _collect_wrapped_lines(
    text: str, start: int, end: int, decode: Callable[[str], bytes]
) -> list[tuple[int, int]]:
    """Return the spans of a candidate and its continuation lines, ending at a short or padded line.

    A line that starts a new key is treated as a separate candidate to keep the scan linear.
    """
    line_spans = [(start, end)]
    while end - start >= _MIN_LINE_CHARS and text[end - 1] != "=":
        line_match = _CONTINUATION_PATTERN.match(text, end)
        if not line_match or has_key_prefix(decode(line_match[1])):
            break
        start, end = line_match.span(1)
        line_spans.append((start, end))
    return line_spans


def _find_end_offset(text: str, line_spans: list[tuple[int, int]], n_chars: int) -> int:
    """Return the offset after the first ``n_chars`` characters of the lines, plus any padding."""
    cumulative_lengths = accumulate(end - start for start, end in line_spans)
    end, total = next(
        (end, total)
        for (_, end), total in zip(line_spans, cumulative_lengths)
        if total >= n_chars
    )
    offset = end - (total - n_chars)
    return offset if text[offset:end].strip("=") else end
