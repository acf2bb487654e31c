"""Detect private keys by their binary structure.

False positives are very unlikely: random bytes almost never have consistent nested length fields,
and public keys and certificates are structured differently.
"""

from contextlib import suppress

# DER tags (X.690), and the encoded prefix 1.2.840.113549.1 of the PKCS object identifiers.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
PKCS = bytes.fromhex("2a864886f70d01")

OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret-key packet header bytes and public-key algorithm IDs (RFC 9580).
OPENPGP_SECRET_KEY = (0x94, 0x95, 0x96, 0xC5)
OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)


def private_key(data: bytes | memoryview) -> tuple[str, int] | None:
    """Return the format and byte length of the private key at the start of `data`, or None.

    The parsers only take slices, so a memoryview of a large buffer is never copied.
    """
    for parse in (_parse_der_key, _parse_openssh_key, _parse_openpgp_key):
        with suppress(ValueError):
            return parse(data)
    return None


def _read_uint(data: bytes, offset: int, size: int) -> int:
    return int.from_bytes(data[offset : _check_bounds(data, offset + size)])


def _check_bounds(data: bytes, end: int) -> int:
    if end > len(data):
        raise ValueError("a length reaches beyond its container")
    return end


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at `offset`."""
    tag = _read_uint(data, offset, 1)
    length = _read_uint(data, offset + 1, 1)
    body_start = offset + 2
    if length >= 0x80:
        length, body_start = (
            _read_uint(data, body_start, length - 0x80),
            body_start + length - 0x80,
        )
    end = _check_bounds(data, body_start + length)
    return tag, data[body_start:end], end


def _parse_der_fields(content: bytes) -> list[tuple[int, bytes]]:
    fields, offset = [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        fields.append((tag, value))
    return fields


def _parse_algorithm_oid(content: bytes) -> bytes:
    (tag, oid), *_ = _parse_der_fields(content)
    if tag != OBJECT_ID:
        raise ValueError("no algorithm identifier")
    return bytes(oid)


def _parse_der_key(data: bytes) -> tuple[str, int]:
    outer_tag, content, end = _parse_der_element(data, 0)
    if outer_tag != SEQUENCE:
        raise ValueError("no sequence")
    tags, values = zip(*_parse_der_fields(content))
    version = int.from_bytes(values[0]) if tags[0] == INTEGER else None

    if version in (0, 1) and tags[:9] == (INTEGER,) * 9:
        return "pkcs1", end
    if version == 0 and tags == (INTEGER,) * 6:
        return "dsa", end
    if version == 1 and tags[1:2] == (OCTET_STRING,) and len(values[1]) >= 20:
        return "sec1", end
    if (
        version in (0, 1)
        and tags[1:3] == (SEQUENCE, OCTET_STRING)
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8", end
    if (
        version == 3
        and tags[1:2] == (SEQUENCE,)
        and _parse_algorithm_oid(values[1]).startswith(PKCS)
    ):
        return "pkcs12", end
    if tags == (SEQUENCE, OCTET_STRING) and _parse_algorithm_oid(values[0]).startswith(
        PKCS
    ):
        return "encrypted_pkcs8", end
    raise ValueError("not the shape of a private key")


def _parse_openssh_key(data: bytes) -> tuple[str, int]:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset = _check_bounds(data, offset + 4 + _read_uint(data, offset, 4))
        return offset

    if data[: len(OPENSSH_MAGIC)] != OPENSSH_MAGIC:
        raise ValueError("no OpenSSH key")
    # Skip the cipher name, KDF name and KDF options, then the public keys and one private section.
    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    return "openssh", skip_strings(offset + 4, _read_uint(data, offset, 4) + 1)


def _parse_openpgp_key(data: bytes) -> tuple[str, int]:
    if _read_uint(data, 0, 1) not in OPENPGP_SECRET_KEY:
        raise ValueError("no secret-key packet")
    start, end = _parse_openpgp_packet(data, 0)
    if (
        end - start < 64
        or data[start] not in (4, 6)
        or data[start + 5] not in OPENPGP_ALGORITHMS
    ):
        raise ValueError("no key material")
    # User IDs, signatures and secret subkeys follow in separate packets.
    with suppress(ValueError):
        while _read_uint(data, end, 1) & 0x80:
            end = _parse_openpgp_packet(data, end)[1]
    return "openpgp", end


def _parse_openpgp_packet(data: bytes, offset: int) -> tuple[int, int]:
    """Return the start and end offsets of the body of the packet at `offset`."""
    header = _read_uint(data, offset, 1)
    length_byte = _read_uint(data, offset + 1, 1)
    if not header & 0x40:
        length_size = 1 << (header & 3)
        length = _read_uint(data, offset + 1, length_size)
    elif length_byte < 192:
        length_size, length = 1, length_byte
    elif length_byte < 224:
        length_size = 2
        length = _read_uint(data, offset + 1, 2) - (192 << 8) + 192
    else:
        length_size = 5
        length = _read_uint(data, offset + 2, 4)
    return offset + 1 + length_size, _check_bounds(
        data, offset + 1 + length_size + length
    )
