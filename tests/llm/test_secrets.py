"""Tests for secret scanning. All passwords, keys and tokens here are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from aidlake.llm import jobs, secret_scan
from aidlake.llm.key_formats import private_key_length
from aidlake.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    read_stored_rows,
)
from tests.support.compare import assert_same_rows

RANDOM_BYTES = random.Random(1).randbytes(300)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(content):
    return base64.b64encode(content).decode()


def make_jwt(header, *parts):
    encoded = map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return ".".join(part.decode().rstrip("=") for part in encoded)


VERSION = encode_der(2, b"\0")
NUMBER = encode_der(2, RANDOM_BYTES[:64])
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
PRIVATE_KEYS = {
    "rsa": encode_der(0x30, VERSION, *[NUMBER] * 8),
    "wrapped": encode_der(
        0x30,
        VERSION,
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "elliptic": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81")),
    ),
    "encrypted": encode_der(0x30, PBES2_ALGORITHM_ID, encode_der(4, RANDOM_BYTES)),
    "ssh": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_length_prefixed(b"none", b"none", b""),
        encode_length_prefixed(RANDOM_BYTES[:51], RANDOM_BYTES[:144]),
    ),
}
NON_SECRETS = [
    b64(RANDOM_BYTES),
    b64(b"0" + RANDOM_BYTES),
    b64(encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, RANDOM_BYTES[:33]))),
    b64(encode_der(0x30, NUMBER, NUMBER)),
    b64(PRIVATE_KEYS["rsa"][:-9]),
    b64(
        encode_der(
            0x30,
            VERSION,
            encode_der(0x30, b"\x06\x7f"),
            encode_der(4, RANDOM_BYTES[:32]),
        )
    ),
    b64(PRIVATE_KEYS["ssh"][:-30]),
    b64(b"an ordinary sentence: nothing more"),
    make_jwt({"alg": "none"}, b"{}", RANDOM_BYTES[:32]),
    make_jwt({"kind": "other"}, b"{}", RANDOM_BYTES[:32]),
    "internationalisation.example.organisation-of-things",
]


def find_validated_secrets(text):
    spans = [span for span in find_secrets(text) if span.kind not in PATTERN_KINDS]
    return [(kind, text[start:end]) for kind, start, end in spans]


def find_pattern_spans(text):
    keyword_pattern = r"(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.I | re.A,
    )
    matches_by_kind = [
        [match for match in assignments if len(match[2]) >= 6],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [(PATTERN_KINDS[kind], start, end) for start, kind, end in spans]


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_detects_private_keys_across_encodings_and_delimiters(name):
    lines = textwrap.wrap(b64(PRIVATE_KEYS[name]), 64)
    for body in [
        "".join(lines),
        "\n".join(lines),
        "\\n".join(lines),
        PRIVATE_KEYS[name].hex().upper(),
    ]:
        for prefix, suffix in [
            ("🌱 key=", " and more"),
            ("-----BEGIN KEY-----\n", "\n-----END"),
        ]:
            assert find_validated_secrets(prefix + body + suffix) == [
                ("private_key", body)
            ]


def test_detects_jwts_basic_auth_and_base64_encoded_secrets():
    signed_jwt = make_jwt({"alg": "HS256"}, b'{"sub": "nobody"}', RANDOM_BYTES[:32])
    encrypted_jwt = make_jwt(
        {"alg": "dir", "enc": "A128GCM"},
        b"",
        RANDOM_BYTES[:12],
        RANDOM_BYTES[:40],
        RANDOM_BYTES[:16],
    )
    basic_auth = b64(b"nobody:made-up-word")
    encoded_password = b64(b"password = made-up-word")
    assert find_validated_secrets(
        f"Bearer {signed_jwt}. Or {encrypted_jwt}, Basic {basic_auth} or {encoded_password}"
    ) == [
        ("signed_token", signed_jwt),
        ("signed_token", encrypted_jwt),
        ("encoded_secret", basic_auth),
        ("encoded_secret", encoded_password),
    ]


@pytest.mark.parametrize("text", NON_SECRETS, ids=range(len(NON_SECRETS)))
def test_ignores_candidates_that_fail_structural_validation(text):
    assert find_validated_secrets(f"({text})") == []


def test_corrupted_keys_do_not_raise():
    rng = random.Random(2)
    for key in [*PRIVATE_KEYS.values()] * 300:
        corrupted_key = bytearray(key[: rng.choice([len(key), rng.randrange(20, 60)])])
        corrupted_key[rng.randrange(20)] = rng.randrange(256)
        find_secrets(f"{b64(corrupted_key)}\nx {corrupted_key.hex()}\nabc")


@pytest.mark.parametrize(
    "line",
    [
        "30" * 32,
        PRIVATE_KEYS["rsa"][:32].hex(),
        b64(PRIVATE_KEYS["rsa"][:48]),
        b64(PRIVATE_KEYS["ssh"][:48]),
    ],
    ids=["dump", "hex", "base64", "ssh"],
)
def test_long_lists_of_encoded_lines_are_parsed_once(line, monkeypatch):
    parsed_sizes = []

    def spy_private_key_length(content):
        parsed_sizes.append(len(content))
        return private_key_length(content)

    monkeypatch.setattr(secret_scan, "private_key_length", spy_private_key_length)
    key = "\n".join(textwrap.wrap(b64(PRIVATE_KEYS["rsa"]), 64))
    text = f"{line}\n" * 500 + key
    assert find_validated_secrets(text) == [("private_key", key)]
    assert sum(parsed_sizes) < len(text)


def test_pattern_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(3)
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        "abc123",
        "AKIA",
        "🌱",
        " ",
    ]
    fragments += ["0123456789", "ABCDEFGH"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 200_000) + " AKIA" + "0" * 24]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    expected = [(doc_id, find_pattern_spans(text or "")) for doc_id, text in rows]
    result_rows = scan_secrets(make_corpus_df(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.spans))) for row in result_rows], expected
    )


def test_sample_findings_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_pattern_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(jobs.secret_findings(spark, sample_dir), expected)


def test_overlapping_findings_are_redacted_once(spark):
    documents_df = make_corpus_df(spark, [(1, f"a token={'ab' * 20} b"), (2, None)])
    assert_same_rows(
        documents_df.select(redact_secrets("text")), [("a [SECRET] b",), ("",)]
    )
