"""Detect and redact credentials in text.

Three regex detectors find password assignments, cloud access keys and long hex strings. Encoded strings
would cause too many false positives on a regex match alone, so each is decoded and reported only if it
validates as a private key, a signed token, basic auth credentials, or text that itself contains a secret.

Scanning is a column expression, so it needs no shuffle and composes with any other transformation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe.llm.columns import prepare_text_for_udf
from stayframe.llm.key_formats import (
    from_base64,
    is_signed_token,
    detect_private_key_kind,
)

PLAIN_KINDS = ("assign", "access", "hex")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
        }
    )
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


class _Detector(NamedTuple):
    """A regex and a validator for its matches.

    Group 1 of `pattern` is the reported span, and the last group is the candidate value. `confirm`
    returns the candidate's kind, or None if it is not a secret.
    """

    pattern: str
    confirm: Callable[[str], str | None]


def _make_min_length_check(length: int, kind: str) -> Callable[[str], str | None]:
    return lambda candidate: kind if len(candidate) >= length else None


def _classify_pem_key(block: str) -> str | None:
    # Line breaks may be escaped, for example in JSON.
    return detect_private_key_kind(
        from_base64(re.sub(r"\s|\\+[nr]?", "", block.split("-----")[2]))
    )


def _classify_signed_token(token: str) -> str | None:
    return "signed_token" if is_signed_token(token) else None


def _classify_basic_auth(encoded: str) -> str | None:
    return (
        "basic_auth"
        if re.fullmatch(rb"[!-9;-~]+:[ -~]+", from_base64(encoded))
        else None
    )


def _classify_encoded_secret(candidate: str) -> str | None:
    """Decode a hex or base64 candidate and scan it recursively. Decoding shrinks the input, so recursion terminates."""
    is_hex = len(candidate) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", candidate)
    decoded = bytes.fromhex(candidate) if is_hex else from_base64(candidate)
    if kind := detect_private_key_kind(decoded):
        return kind
    nested_spans = _scan_text(decoded.decode(errors="replace"), _DETECTORS)
    return (
        "encoded_secret" if any(span.kind != "hex" for span in nested_spans) else None
    )


_DETECTORS = (
    _Detector(
        r"""((?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        _make_min_length_check(6, "assign"),
    ),
    _Detector(r"(AKIA[A-Z0-9]+)", _make_min_length_check(20, "access")),
    _Detector(r"([0-9a-f]{24,})", _make_min_length_check(24, "hex")),
    _Detector(
        r"(-----BEGIN [A-Z0-9 ]+-----[A-Za-z0-9+/=\s\\]+-----END [A-Z0-9 ]+-----)",
        _classify_pem_key,
    ),
    _Detector(r"(?:^|[^\w-])(e[wy][\w-]{10,}\.[\w-]+\.[\w-]+)", _classify_signed_token),
    _Detector(r"\b(?i:basic) +([A-Za-z0-9+/]{8,}={0,2})", _classify_basic_auth),
    _Detector(r"(?:0x)?([A-Za-z0-9+/_-]{24,}={0,2})", _classify_encoded_secret),
)


def find_secret_spans(text: Column) -> Column:
    """Return all secrets in `text` as an array of `kind`, `start` and `end` (code point offsets, end exclusive).

    The plain kinds are `assign`, a password, secret, token or API key assigned a value of 6 or more
    characters; `access`, a cloud access key id; and `hex`, 24 or more lower-case hex digits. The
    validated kinds are `rsa_key`, `dsa_key`, `ec_key`, `pkcs8_key`, `encrypted_key`, `key_store`,
    `openssh_key`, `signed_token`, `basic_auth` and `encoded_secret`. An assignment's span includes its
    keyword, so each span also has `value_start`, the offset of the secret value.

    Spans of different kinds may overlap. They are sorted by start; on ties the plain kinds come
    first, in the order above. Null or empty text returns an empty array.
    """
    scan_udf = F.arrow_udf(
        _build_span_array,
        "array<struct<kind: string, start: int, end: int, value_start: int>>",
    )
    return scan_udf(prepare_text_for_udf(text))


def redacted(text: Column, mark: str = "<redacted>") -> Column:
    """Replace each secret value in `text` with `mark`, merging overlapping secrets. Nulls are preserved."""

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan_batch(texts)
        replacements = pa.array(
            [
                _replace_spans(texts[row].as_py(), spans, mark)
                for row, spans in spans_by_row.items()
            ],
            texts.type,
        )
        return pc.replace_with_mask(
            texts,
            pa.array([row in spans_by_row for row in range(len(texts))], pa.bool_()),
            replacements,
        )

    return F.when(
        text.isNotNull(), F.arrow_udf(redact, "string")(prepare_text_for_udf(text))
    )


def _build_span_array(texts: pa.Array) -> pa.Array:
    spans_by_row = _scan_batch(texts)
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
    )


def _scan_batch(texts: pa.Array) -> dict[int, list[_Span]]:
    """Return spans by row index for rows with secrets. Arrow's regex engine prefilters the rows for each detector."""
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, detector.pattern) for detector in _DETECTORS]
    )
    spans_by_row = {}
    for row in np.flatnonzero(match_mask.any(axis=1)).tolist():
        if spans := _scan_text(
            texts[row].as_py(), [_DETECTORS[i] for i in np.flatnonzero(match_mask[row])]
        ):
            spans_by_row[row] = spans
    return spans_by_row


def _scan_text(text: str, detectors: Iterable[_Detector]) -> list[_Span]:
    spans = [
        _Span(kind, *match.span(1), match.start(match.re.groups))
        for detector in detectors
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if (kind := detector.confirm(match[match.re.groups]))
    ]
    return sorted(spans, key=lambda span: span.start)


def _replace_spans(text: str, spans: list[_Span], replacement: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
