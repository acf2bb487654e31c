"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import base64
import hashlib
import json
import random
import re
import struct
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_column_by_id,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.key_formats import OPENSSH_MAGIC, PKCS, private_key
from tillbook.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = (
    (ASSIGNMENT_PATTERN, 2, 6),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
)


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def encode_ssh_strings(*strings):
    return b"".join(struct.pack(">I", len(string)) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def token(header, signature=random_bytes(32)):
    parts = (json.dumps(header).encode(), b'{"sub": "nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(0x30, encode_der(6, PKCS + b"\x01\x01"), encode_der(5))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(60 + n)) for n in range(8))
)
KEYS = {
    "pkcs1": RSA,
    "dsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(40 + n)) for n in range(5)),
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04")),
    ),
    "pkcs8": encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)),
    "pkcs12": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(
            0x30, encode_der(6, PKCS + b"\7\1"), encode_der(0xA0, random_bytes(90))
        ),
    ),
    "encrypted_pkcs8": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, PKCS + b"\x05\x0d")),
        encode_der(4, random_bytes(200)),
    ),
    "openssh": OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + struct.pack(">I", 1)
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
    "openpgp": b"\xc5\x58\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(82)
    + b"\xb4\x06nobody",
}
LAYOUTS = {
    "one line": b64,
    "wrapped": lambda key: "\r\n  ".join(textwrap.wrap(b64(key), 64)),
    "escaped": lambda key: "\\n".join(textwrap.wrap(b64(key), 64)),
    "url-safe": lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    "hex": lambda key: key.hex().upper(),
}


def find_confirmed_secrets(text):
    return [
        (s.kind, s.detail, text[s.start : s.end])
        for s in find_secrets(text)
        if s.detail
    ]


def find_spans_reference(text):
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(PATTERN_KINDS[kind_index], start, end) for start, kind_index, end in spans]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("name", KEYS)
def test_confirms_private_key_with_exact_span(name, layout):
    encoded_key = LAYOUTS[layout](KEYS[name])
    assert find_confirmed_secrets(f"😀 é:\n{encoded_key}\nand more") == [
        ("private_key", name, encoded_key)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\\n", " ", ""])
def test_detects_pem_key_with_any_line_separator(line_end):
    body = line_end.join(textwrap.wrap(b64(RSA), 64))
    text = line_end.join(
        ["-----BEGIN MADE-UP KEY-----", body, "-----END MADE-UP KEY-----"]
    )
    assert find_confirmed_secrets(text) == [("private_key", "pkcs1", body)]


@pytest.mark.parametrize(
    "data",
    [
        random_bytes(600),
        b"\x30\x82\x02\x54" + random_bytes(596),
        RSA[:-20],
        RSA[:8] + b"\x7f" + RSA[9:],
        encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(270))),
        encode_der(0x30, encode_der(2, random_bytes(257)), encode_der(2, b"\1\0\1")),
        KEYS["openssh"][:-9],
        b"just a harmless sentence, encoded for transport",
    ],
)
def test_noise_corrupt_keys_and_public_keys_are_not_confirmed(data):
    assert find_confirmed_secrets(f"{b64(data)}, {data.hex()}.") == []


def test_jwt_requires_signing_algorithm_and_signature():
    signed = token({"typ": "JWT", "alg": "HS256"})
    assert find_confirmed_secrets(f"Bearer {signed}.") == [
        ("signed_token", "HS256", signed)
    ]
    invalid_tokens = [token({"alg": "none"}), token({"alg": 1}), token({"typ": "JWT"})]
    invalid_tokens += [f"eyJx{signed[8:]}", token({"alg": "HS256"}, b"")]
    assert find_confirmed_secrets(" ".join(invalid_tokens)) == []


def test_detects_secrets_in_encoded_text():
    encoded_key = b64(f"key:\n{b64(RSA)}\n".encode())
    encoded_setting = b"db password=made-up-1".hex()
    assert find_confirmed_secrets(f"{encoded_key}, 0x{encoded_setting}") == [
        ("encoded_secret", "private_key", encoded_key),
        ("encoded_secret", "assign", encoded_setting),
    ]


def test_detects_keys_on_adjacent_lines():
    lines = [random_bytes(40).hex(), RSA.hex(), KEYS["sec1"].hex()]
    assert [
        matched_text for *_, matched_text in find_confirmed_secrets("\n".join(lines))
    ] == lines[1:]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_key_parsers_handle_truncated_and_corrupt_input(key, position, replacement):
    for data in (key[:position], key[:position] + replacement + key[position + 1 :]):
        parsed = private_key(data)
        assert parsed is None or 0 < parsed[1] <= len(data)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 Password: made-up", [("assign", 2, 19)]),
        ('{"api_key": "made-up"}', [("assign", 2, 20)]),
        (f"token = '{'f' * 24}'", [("assign", 0, 33), ("hex", 9, 33)]),
        ("password=12345 secret=123456", [("assign", 15, 28)]),
    ],
)
def test_assignment_span_includes_name_but_min_length_applies_to_value(text, spans):
    assert [secret[:3] for secret in find_secrets(text)] == spans


def test_query_counts_and_hashes_pattern_matches(spark, sample_dir, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    fragments += ["abc", "x.y-z", "AKIA", "MADEUP01", "0123456789ab", "A"]
    texts = ["".join(random.Random(n).choices(fragments, k=60)) for n in range(2000)]
    texts += [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    texts += [
        "token=12345",
        "AKIA" + "0" * 15,
        "AKIA" + "0" * 16,
        "f" * 23,
        "f" * 24,
        "",
        None,
    ]
    tables_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))

    rows = queries.secret_scan(spark, tables_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = find_spans_reference(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_scans_long_texts_without_truncation(spark):
    prefixes = [
        generate_text(0, 300_000),
        "\n".join([b64(b"\x30" + random_bytes(47))] * 20_000),
        "e" * 10**6,
    ]
    texts = [f"{prefix}, {b64(RSA)}" for prefix in prefixes]
    spans_per_doc = collect_column_by_id(
        scan_secrets(documents(spark, texts)), "secrets"
    )
    assert [(spans[-1].kind, spans[-1].end) for spans in spans_per_doc] == [
        ("private_key", len(text)) for text in texts
    ]
