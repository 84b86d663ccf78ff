"""Detect private keys and signed tokens by their structure. A key's length fields must match its data exactly."""

import base64
import json
import re

_SEQUENCE = 0x30
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_CONSTRUCTED = 0x20
_MAX_DEPTH = 12
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP (RFC 9580): the secret key packet tag, its versions, and the public-key algorithm IDs.
_SECRET_KEY_PACKET = 5
_PACKET_VERSIONS = (4, 5, 6)
_PACKET_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# An encrypted PEM key declares its cipher and a one-block initialization vector (RFC 1423).
_DEK_INFO_PATTERN = re.compile(
    r"DEK-Info: *[A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b"
)
_MIN_ENCRYPTED_BYTES = 48

# JSON Web Signature algorithms (RFC 7518, RFC 8037), and the minimum signature length across them.
_SIGNING_ALGORITHM = re.compile("(HS|RS|PS|ES)(256|384|512)|ES256K|EdDSA")
_MIN_SIGNATURE_BYTES = 32


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalized + "=" * (-len(normalized) % 4), validate=True
        )
    except ValueError:
        return b""


def decode_hex_or_base64(text: str) -> bytes:
    """Decode ``text`` as hexadecimal if possible, otherwise as base64."""
    return (
        bytes.fromhex(text)
        if re.fullmatch("(?:[0-9A-Fa-f]{2})++", text)
        else from_base64(text)
    )


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple]:
    """Parse all of ``data`` into DER (tag, content) pairs, recursing into constructed elements."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            width = length & 0x7F
            length = int.from_bytes(data[offset : offset + width])
            offset = offset + width
            if length < 0x80:
                raise ValueError("a short length in the long form")
        if offset + length > len(data) or depth > _MAX_DEPTH:
            raise ValueError("an element overruns the one around it")
        content = data[offset : offset + length]
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
        offset += length
    return elements


def _detect_der_format(data: bytes) -> str | None:
    [(_, fields)] = _parse_der_elements(data)
    tags, contents = map(list, zip(*fields))

    def has_algorithm_oid(identifier: list[tuple]) -> bool:
        return bool(identifier) and identifier[0][0] == _OBJECT_ID

    if tags == [_SEQUENCE, _OCTETS]:
        # A DigestInfo has the same outer structure, but no sequence of encryption parameters.
        return (
            "encrypted pkcs8"
            if [tag for tag, _ in contents[0]] == [_OBJECT_ID, _SEQUENCE]
            else None
        )
    if tags[0] != _INTEGER or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa"
    if tags == [_INTEGER] * 6:
        return "dsa"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and has_algorithm_oid(contents[1])
        and len(_parse_der_elements(contents[2])) == 1
    ):
        return "pkcs8"
    if (
        tags[1:2] == [_OCTETS]
        and 20 <= len(contents[1]) <= 66
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec"
    return None


def _parse_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Parse the first ``count`` length-prefixed strings and return them with the remaining bytes."""
    strings, offset = [], 0
    for _ in range(count):
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("a string overruns the key")
        strings.append(data[offset + 4 : end])
        offset = end
    return strings, data[offset:]


def _detect_openssh_format(data: bytes) -> str | None:
    _, rest = _parse_ssh_strings(data.removeprefix(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(rest[:4])
    sections, rest = _parse_ssh_strings(rest[4:], num_keys + 1)
    return (
        "openssh"
        if num_keys
        and all(sections)
        and len(sections[-1]) % 8 == 0
        and len(rest) in (0, 16)
        else None
    )


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into (tag, body) pairs, accepting both the old and new packet formats."""
    packets, offset = [], 0
    while offset < len(data):
        tag_byte, length_byte = data[offset : offset + 2]
        if not tag_byte & 0x80:
            raise ValueError("not the start of a packet")
        if tag_byte & 0x40:
            tag = tag_byte & 0x3F
            skip_bytes, width, bias = (
                (0, 1, 0)
                if length_byte < 192
                else (0, 2, 0xC000 - 192) if length_byte < 255 else (1, 4, 0)
            )
        else:
            tag = tag_byte >> 2 & 0x0F
            skip_bytes = 0
            width = 1 << (tag_byte & 3)
            bias = 0
        body_start = offset + 1 + skip_bytes + width
        offset = (
            body_start + int.from_bytes(data[body_start - width : body_start]) - bias
        )
        if not body_start <= offset <= len(data):
            raise ValueError("a packet overruns the key")
        packets.append((tag, data[body_start:offset]))
    return packets


def _detect_openpgp_format(data: bytes) -> str | None:
    (tag, body), *_ = _parse_openpgp_packets(data)
    version, algorithm = body[0:6:5]
    is_key = (
        tag == _SECRET_KEY_PACKET
        and version in _PACKET_VERSIONS
        and algorithm in _PACKET_ALGORITHMS
    )
    return "openpgp" if is_key else None


def private_key_format(data: bytes) -> str | None:
    """Detect the private key format of ``data``. Return None for public keys, certificates and truncated keys."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_format(data)
        return (
            _detect_der_format(data)
            if data.startswith(bytes([_SEQUENCE]))
            else _detect_openpgp_format(data)
        )
    except ValueError:
        return None


def armoured_key_format(label: str, headers: str, data: bytes) -> str | None:
    """Like :func:`private_key_format`, but check label, size and block alignment if ``headers`` declare encryption."""
    if not (dek_info := _DEK_INFO_PATTERN.search(headers)):
        return private_key_format(data)
    has_valid_length = (
        len(data) >= _MIN_ENCRYPTED_BYTES and len(data) % (len(dek_info[1]) // 2) == 0
    )
    return (
        "encrypted pem" if label.endswith("PRIVATE KEY") and has_valid_length else None
    )


def jwt_algorithm(token: str) -> str | None:
    """Return a JWT's signing algorithm if its header declares a known one and it has a payload and a signature."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        algorithm = json.loads(header)["alg"]
        is_signed = (
            _SIGNING_ALGORITHM.fullmatch(algorithm)
            and len(signature) >= _MIN_SIGNATURE_BYTES
        )
        return algorithm if payload and is_signed else None
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
