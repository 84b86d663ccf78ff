"""Tests for secret pattern matching and structural validation. All credentials and keys are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tests.building import collect_sorted
from tests.llm.corpus import make_documents, random_text
from tillroll.llm.key_formats import private_key_format
from tillroll.llm.queries import leaked_secrets
from tillroll.llm.secret_scan import find_secrets, redact_secrets, with_secrets

RNG = random.Random(0)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    width = (len(content).bit_length() + 7) // 8
    length = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([0x80 + width]) + len(content).to_bytes(width)
    )
    return bytes([tag]) + length + content


def integers(count: int) -> list[bytes]:
    return [encode_der(2, RNG.randbytes(64)) for _ in range(count)]


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_openpgp_packet(tag: int, body: bytes) -> bytes:
    size = len(body)
    length = (
        bytes([size])
        if size < 192
        else (size - 192 + 0xC000).to_bytes(2) if size < 8384 else None
    )
    return bytes([0xC0 + tag]) + (length or b"\xff" + size.to_bytes(4)) + body


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def armoured(content: bytes, line_end: str = "\n") -> str:
    return line_end.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(content), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RNG.randbytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
KEY_PACKET_HEADER = b"\4" + bytes(4) + b"\1"
KEYS = {
    "rsa": encode_der(0x30, encode_der(2, b"\0"), *integers(8)),
    "dsa": encode_der(0x30, encode_der(2, b"\0"), *integers(5)),
    "ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RNG.randbytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2a\x86")),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, RNG.randbytes(32))),
    ),
    "encrypted pkcs8": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2a"), encode_der(0x30, ALGORITHM)),
        encode_der(4, RNG.randbytes(64)),
    ),
    "openssh": OPENSSH_HEADER + encode_ssh_strings(b"p" * 51, b"s" * 136),
    "openpgp": encode_openpgp_packet(5, KEY_PACKET_HEADER + RNG.randbytes(300)),
}


def find_validated_secrets(text: str) -> list[tuple]:
    return [
        (secret.kind, secret.format, text[secret.start : secret.end])
        for secret in find_secrets(text)
        if secret.format
    ]


def reference_spans(text: str) -> str:
    """Compute the expected spans by matching all three patterns, then filtering by minimum value length."""
    assignment_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize(
    "spell", [b64, bytes.hex, armoured, lambda key: armoured(key, "\\n")]
)
def test_detects_private_keys_in_every_encoding(name, spell):
    assert find_validated_secrets(f"😀 key={spell(KEYS[name])}, more") == [
        ("private_key", name, spell(KEYS[name]))
    ]


@pytest.mark.parametrize("name", KEYS)
def test_rejects_truncated_keys_and_trailing_bytes(name):
    key = KEYS[name]
    assert not any(
        map(private_key_format, [key + b"\0", *(key[:end] for end in range(len(key)))])
    )


@pytest.mark.parametrize("size", [80, 185, 186, 8377, 8378])
def test_keyring_is_classified_by_first_packet_not_armour_label(size):
    def make_pgp_block(first_packet: bytes) -> str:
        lines = [
            "Version: made-up 1.0",
            "",
            *textwrap.wrap(
                b64(first_packet + encode_openpgp_packet(13, b"nobody")), 64
            ),
            "=AbCd",
        ]
        return "\r\n".join(
            [
                "-----BEGIN PGP PRIVATE KEY BLOCK-----",
                *lines,
                "-----END PGP PRIVATE KEY BLOCK-----",
            ]
        )

    body = KEY_PACKET_HEADER + RNG.randbytes(size)
    new_format = make_pgp_block(encode_openpgp_packet(5, body))
    old_format = make_pgp_block(b"\x95" + len(body).to_bytes(2) + body)
    actual = find_validated_secrets(
        f"{new_format} {make_pgp_block(encode_openpgp_packet(6, body))} {old_format}"
    )
    assert actual == [
        ("private_key", "openpgp", new_format),
        ("private_key", "openpgp", old_format),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\\n"])
def test_encrypted_pem_requires_valid_ciphertext_length(line_end):
    def make_encrypted_pem(size: int) -> str:
        headers = [
            "",
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{'A7' * 16}",
            "",
            "",
        ]
        return armoured(RNG.randbytes(size), line_end).replace(
            line_end, line_end.join(headers), 1
        )

    valid_pem = make_encrypted_pem(640)
    assert find_validated_secrets(
        f"{make_encrypted_pem(632)} {valid_pem} {make_encrypted_pem(16)}"
    ) == [("private_key", "encrypted pem", valid_pem)]


@pytest.mark.parametrize(
    "unit",
    ["-----BEGIN A-----", "\nName: x", "\\", " ", "=", "-----BEGIN A----- Name: "],
)
def test_adversarial_pem_input_is_scanned_in_linear_time(unit):
    assert find_secrets(f"-----BEGIN A-----{unit * 200_000}-----END A-----") == []


def test_validation_rejects_false_positives():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, RNG.randbytes(33)))
    nested = b""
    for _ in range(2000):
        nested = encode_der(0x30, nested)
    tokens = [
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"typ": "JWT"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ]
    blobs = [
        b64(prefix + RNG.randbytes(size))
        for size in range(15, 400)
        for prefix in (b"\x30", b"\x94", b"\xc5")
    ]
    non_secrets = [armoured(public_key), b64(nested), b64(b"only some harmless words")]
    assert find_validated_secrets(" ".join(non_secrets + tokens + blobs)) == []


def test_corrupt_keys_do_not_raise():
    for key in KEYS.values():
        for offset in range(len(key)):
            for byte in (0, 0x30, 0x80, 0xFF):
                assert private_key_format(
                    key[:offset] + bytes([byte]) + key[offset + 1 :]
                ) in (None, *KEYS)


def test_detects_jwts_and_encoded_credentials():
    token = make_jwt({"alg": "ES256", "typ": "JWT"}, 64)
    setting = b"db_password: made-up-value"
    assert find_validated_secrets(f"Bearer {token}.") == [("jwt", "ES256", token)]
    assert find_validated_secrets(f"a {b64(setting)} b") == [
        ("encoded", "assign", b64(setting))
    ]
    double_encoded = b64(armoured(KEYS["ec"]).encode()).encode().hex()
    assert find_validated_secrets(double_encoded) == [
        ("encoded", "encoded", double_encoded)
    ]


def test_pattern_spans_match_reference_implementation(spark, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "0123456789ab",
        "ABCDEF",
        "é😀",
        " ",
        "x",
    ]
    texts = [
        "".join(RNG.choices(parts, [3, 3, 1, 1, 5, 2, 2, 2, 8, 3, 1, 2, 1], k=40))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        "token=token:abcdefghij",
        "é" * 3_000_000 + " passwd=12345678",
        "token=" + armoured(KEYS["ec"]),
    ]
    make_documents(spark, texts).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for (_, *counts, digest, spans), text in zip(
        collect_sorted(leaked_secrets(spark, tmp_path)), texts, strict=True
    ):
        expected = reference_spans(text or "")
        assert counts == [expected.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(expected.encode()).hexdigest()
        assert spans == expected or spans.startswith(f"{expected},private_key:6:")


def test_redaction_masks_values_and_merges_overlaps(spark):
    texts = [None, "nothing", f'😀 token = "{"a1" * 20}" and AKIA{"Z" * 16}.']
    redacted = with_secrets(make_documents(spark, texts)).select(
        "doc_id", redact_secrets()
    )
    assert [text for _, text in collect_sorted(redacted)] == [
        None,
        "nothing",
        '😀 token = "[SECRET]" and [SECRET].',
    ]


def test_finds_no_secrets_in_edge_case_rows(odd_docs):
    scanned = with_secrets(odd_docs)
    assert scanned.columns == odd_docs.columns
    assert [row.secrets for row in scanned.collect()] == [[]] * odd_docs.count()
    assert find_secrets(random_text("plain", 5000)) == []
