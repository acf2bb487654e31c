"""Detect credentials in text by pattern matching and by decoding and validating candidates.

Three patterns match assignments, access key ids and long hex strings. In addition, every run of
base64 or hex characters is decoded and parsed. It is reported only if it has the structure of a
private key or signed token, or decodes to text that itself contains a secret.
"""

import base64
import json
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.key_formats import private_key
from tillbook.llm.words import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded_secret")

# Each kind maps to a pattern whose first group captures the secret, and that group's minimum length.
_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
_TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]++)\.([\w-]*+)\.([\w-]{22,})", re.ASCII)
# Every finding contains a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"

_LINE = re.compile(r"\S+")
_PRINTABLE = re.compile(rb"[\t\n\r -~]*")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "detail": pa.string(),
}


class Secret(NamedTuple):
    """A span in code points (`end` exclusive). `detail` identifies the confirmed secret type."""

    kind: str
    start: int
    end: int
    detail: str | None = None


class _Encoding(NamedTuple):
    run: re.Pattern
    bits: int
    decode: Callable[[str], bytes]


def _from_base64(characters: str) -> bytes:
    trimmed = characters[: len(characters) - (len(characters) % 4 == 1)]
    return base64.urlsafe_b64decode(trimmed + "=" * (-len(trimmed) % 4))


def _from_hex(characters: str) -> bytes:
    return bytes.fromhex(characters[: len(characters) // 2 * 2])


def _make_encoding(
    alphabet: str, bits: int, decode: Callable[[str], bytes]
) -> _Encoding:
    """Build an encoding whose runs have 20+ characters and may wrap after lines of 32 or more."""
    run_pattern = rf"(?={alphabet}{{20}})(?:{alphabet}{{32,}}+\s++)*{alphabet}++"
    return _Encoding(re.compile(run_pattern), bits, decode)


_ENCODINGS = (
    _make_encoding("[A-Za-z0-9+/_-]", 6, _from_base64),
    _make_encoding("[0-9A-Fa-f]", 4, _from_hex),
)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add a `secrets` array column with one struct per `find_secrets` result for `text`.

    Null or empty text produces an empty array, and long texts are not truncated. Rows are scanned
    independently, and empty input produces empty output. An existing `secrets` column is replaced.
    """
    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, detail: string>>"
    )
    return documents.withColumn("secrets", map_texts(_scan_texts, "text", return_type))


def find_secrets(text: str) -> list[Secret]:
    """Return the secrets in `text`, sorted by start offset and then by `KINDS` order.

    Matches of the same kind don't overlap, but matches of different kinds may. An assignment's span
    runs from its name, such as `password`, to the end of its value.
    """
    secrets = [
        Secret(kind, *match.span())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    secrets += _find_signed_tokens(text)
    # Mask escaped line breaks and PEM armor dashes to keep them out of runs. Offsets are preserved.
    masked_text = (
        text.replace("\\n", "  ").replace("\\r", "  ").replace("-----", ".....")
    )
    for encoding in _ENCODINGS:
        for run in encoding.run.finditer(masked_text):
            secrets += _find_encoded_secrets(masked_text, run, encoding)
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _scan_texts(texts: pa.Array) -> pa.Array:
    findings: list[list[Secret]] = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        findings[row] = find_secrets(texts[row].as_py())
    return pa.array(findings, pa.list_(pa.struct(_SPAN_FIELDS)))


def _find_signed_tokens(text: str) -> Iterator[Secret]:
    """Yield JSON Web Signatures (RFC 7515) whose header specifies a signing algorithm."""
    for match in _TOKEN.finditer(text):
        try:
            algorithm = json.loads(_from_base64(match[1]))["alg"]
        except (ValueError, KeyError, RecursionError):
            continue
        if isinstance(algorithm, str) and re.fullmatch(
            r"[HREP]S\d{3}K?|Ed(DSA|\d+)", algorithm
        ):
            yield Secret("signed_token", *match.span(), algorithm)


def _find_encoded_secrets(
    text: str, run: re.Match, encoding: _Encoding
) -> Iterator[Secret]:
    """Yield secrets that start at any line of an encoded run, decoding once per alignment."""
    lines = list(_LINE.finditer(text, *run.span()))
    offsets = list(accumulate((len(line[0]) for line in lines), initial=0))
    encoded = "".join(line[0] for line in lines)
    shifts = {offset % 4 for offset in offsets[:-1]}
    decoded = {shift: memoryview(encoding.decode(encoded[shift:])) for shift in shifts}

    consumed = 0
    for line, offset in zip(lines, offsets):
        if offset < consumed:
            continue
        kind, detail, size = _identify_secret(
            decoded[offset % 4][offset // 4 * encoding.bits // 2 :]
        )
        consumed = offset + math.ceil(size * 8 / encoding.bits)
        if kind:
            last_line = bisect_left(offsets, consumed) - 1
            end = lines[last_line].start() + consumed - offsets[last_line]
            padding = text[end : end + 2] if encoding.bits == 6 else ""
            yield Secret(
                kind,
                line.start(),
                end + len(padding) - len(padding.lstrip("=")),
                detail,
            )


def _identify_secret(data: memoryview) -> tuple[str | None, str | None, int]:
    """Return the kind and detail of any secret at the start of `data`, and the bytes consumed."""
    if key := private_key(data):
        return "private_key", *key
    text = _PRINTABLE.match(data)[0].decode()
    kinds = [secret.kind for secret in find_secrets(text) if secret.kind != "hex"]
    return ("encoded_secret", kinds[0], len(text)) if kinds else (None, None, len(text))
