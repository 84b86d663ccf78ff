"""Detect credentials in text using three regex patterns and structural validation of decoded candidates.

| Kind | Description |
| --- | --- |
| ``assign`` | A password, secret, token or API key assigned a value of 8 or more characters |
| ``access`` | A cloud access key ID |
| ``hex`` | 32 or more lowercase hexadecimal digits |
| ``private_key`` | Base64 or hex data, with or without ASCII armour, that parses as a private key |
| ``jwt`` | A JSON Web Token whose header specifies a signing algorithm |
| ``encoded`` | Base64- or hex-encoded text that contains a credential |

The last three are reported only after their structure is validated, so random base64, certificates
and public keys are not flagged.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.key_formats import (
    armoured_key_format,
    decode_hex_or_base64,
    from_base64,
    private_key_format,
    jwt_algorithm,
)
from tillroll.llm.workers import make_arrow_udf

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "jwt", "encoded")
MIN_ASSIGNED_LENGTH = 8

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")
_LINE_BREAK_PATTERN = re.compile(r"\s|(?<!\\)\\++[nr]")
_ARMOURED_BLOCK_PATTERN = re.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]+)-----"
    r"(?P<headers>(?:(?:\s|\\++[nr])++[A-Za-z][A-Za-z-]*+: (?:(?!-----)[^\r\n\\])*+)*+)"
    r"(?P<digits>[A-Za-z0-9+/\s\\]++)[A-Za-z0-9+/=\s\\]*+"
    r"-----END (?P=label)-----"
)
_JWT_PATTERN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+\.[\w-]++\.[\w-]+", re.ASCII)
_ENCODED_PATTERN = re.compile(r"(?:0x(?=[0-9A-Fa-f]{20}))?([A-Za-z0-9+/_-]{20,}=*)")
# Every finding contains a match for this prefilter, which is much cheaper to run in Arrow than the patterns above.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_NAME_PATTERN})|AKIA|-----BEGIN|[A-Za-z0-9+/_-]{{20}}"
)


class Finding(NamedTuple):
    """A detected span in code point offsets, with ``end`` exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    format: str | None = None


def _find_by_pattern(text: str) -> Iterator[Finding]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= MIN_ASSIGNED_LENGTH:
            yield Finding("assign", *match.span(), match.start(2))
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield Finding(kind, *match.span(), match.start())


def _find_by_structure(text: str) -> list[Finding]:
    findings = []

    def record_if_valid(match: re.Match, kind: str, detected_format: str | None) -> str:
        """Record a validated match and blank it out so that its substrings aren't reported again."""
        if not detected_format:
            return match[0]
        findings.append(Finding(kind, *match.span(), match.start(), detected_format))
        return " " * len(match[0])

    def check_armoured_block(match: re.Match) -> str:
        data = from_base64(_LINE_BREAK_PATTERN.sub("", match["digits"]))
        return record_if_valid(
            match,
            "private_key",
            armoured_key_format(match["label"], match["headers"], data),
        )

    remaining = _JWT_PATTERN.sub(
        lambda match: record_if_valid(match, "jwt", jwt_algorithm(match[0])),
        _ARMOURED_BLOCK_PATTERN.sub(check_armoured_block, text),
    )
    for match in _ENCODED_PATTERN.finditer(remaining):
        decoded = decode_hex_or_base64(match[1])
        if key_format := private_key_format(decoded):
            record_if_valid(match, "private_key", key_format)
        elif decoded.isascii():
            kinds = [
                finding.kind
                for finding in find_secrets(decoded.decode())
                if finding.kind != "hex"
            ]
            record_if_valid(match, "encoded", next(iter(kinds), None))
    return findings


def find_secrets(text: str) -> list[Finding]:
    """Return all findings, sorted by start offset and then ``KINDS`` order. Findings of different kinds may overlap."""
    return sorted(
        [*_find_by_pattern(text), *_find_by_structure(text)],
        key=lambda finding: (finding.start, KINDS.index(finding.kind)),
    )


def _scan(texts: pa.Array) -> list[list[Finding]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add or replace ``secrets`` with the findings from each row's full ``text``. Null text has no findings."""
    return_type = "array<struct<kind: string, start: int, end: int, value_start: int, format: string>>"
    return docs.withColumn(
        "secrets", make_arrow_udf(docs.sparkSession, _scan, return_type)("text")
    )


def redact_secrets(
    text: Column | str = "text",
    secrets: Column | str = "secrets",
    mask: str = "[SECRET]",
) -> Column:
    """Replace each secret value in the text with ``mask``. Overlapping values are merged into one mask."""
    spans = F.array_sort(
        F.transform(
            secrets, lambda finding: F.array(finding["value_start"], finding["end"])
        )
    )

    def make_accumulator(redacted: Column, offset: Column) -> Column:
        return F.struct(redacted.alias("kept"), offset.alias("done"))

    def redact_span(acc: Column, span: Column) -> Column:
        offset = acc["done"]
        segment = F.when(
            span[0] >= offset,
            F.concat(F.substr(text, offset + 1, span[0] - offset), F.lit(mask)),
        )
        return make_accumulator(
            F.concat_ws("", acc["kept"], segment), F.greatest(offset, span[1])
        )

    return F.aggregate(
        spans,
        make_accumulator(F.lit(""), F.lit(0)),
        redact_span,
        lambda acc: F.concat(acc["kept"], F.substr(text, acc["done"] + 1)),
    )
