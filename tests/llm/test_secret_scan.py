"""Tests for secret scanning. All credentials are fake: the keys are well-formed but contain only filler bytes."""

from __future__ import annotations

import base64
import json
import textwrap

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayframe.llm.key_formats import detect_private_key_kind
from stayframe.llm.secret_scan import PLAIN_KINDS, redacted, find_secret_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        b"\xfb" * signature_length,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


NUMBER = encode_der(2, b"\x55" * 40)
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY = encode_der(0x30, encode_der(2, b"\0"), *[NUMBER] * 8)
PKCS8_KEY = encode_der(
    0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, encode_der(4, b"\x55" * 32))
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, b"\xab" * 32),
    encode_der(0xA0, encode_der(6, b"\x2a\x03")),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(b"p" * 51, b"s" * 96)
)


def spans_of(spark, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", find_secret_spans(F.col("text")))
        .collect()
    )
    return [[span[:3] for span in spans] for _, spans in sorted(rows)]


def test_plain_pattern_boundary_cases(spark):
    cases = {
        "🙂 PassWord = 'abc/12' x": [("assign", 2, 20)],
        "token=abcde apikey:abcdef": [("assign", 12, 25)],
        "token=token: abcdefgh": [],
        "paſſword=abcdefgh": [],
        "AKIA" + "Z" * 15 + " AKIA" + "Z" * 16: [("access", 20, 40)],
        "f" * 23 + " g" + "f" * 24: [("hex", 25, 49)],
        "secret=" + "0" * 24: [("assign", 0, 31), ("hex", 7, 31)],
    }
    assert spans_of(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_reports_only_structurally_valid_secrets(spark):
    cases = [
        (encode_pem(RSA_KEY), "rsa_key"),
        (encode_pem(RSA_KEY, "\\n"), "rsa_key"),
        (encode_pem(OPENSSH_KEY), "openssh_key"),
        (b64(PKCS8_KEY), "pkcs8_key"),
        (EC_KEY.hex().upper(), "ec_key"),
        (make_jwt({"alg": "HS256"}, 32), "signed_token"),
        (b64(encode_pem(RSA_KEY).encode()), "encoded_secret"),
        (b64(b"host=db password=made-up-value"), "encoded_secret"),
        (encode_pem(RSA_KEY[:-1]), None),
        (encode_pem(RSA_KEY.replace(b"\x02\x28", b"\x02\x29", 1)), None),
        (encode_pem(OPENSSH_KEY + b"!"), None),
        (b64(encode_der(0x30, ALGORITHM, encode_der(3, b"\x55" * 33))), None),
        (make_jwt({"alg": "HS256"}, 31), None),
        (make_jwt({"alg": ["HS256"]}, 32), None),
        (make_jwt({"type": "example"}, 32), None),
        (b64(b"an ordinary sentence of no consequence"), None),
    ]
    for (candidate, kind), spans in zip(
        cases, spans_of(spark, [f"é {text} z" for text, _ in cases]), strict=True
    ):
        validated_spans = [span for span in spans if span[0] not in PLAIN_KINDS]
        assert validated_spans == ([(kind, 2, 2 + len(candidate))] if kind else [])
    assert spans_of(
        spark, [f"Basic {b64(b'nobody:made-up')}", "Basic information"]
    ) == [[("basic_auth", 6, 26)], []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text_with_secrets = f"é token='{'a' * 30}x' and {encode_pem(RSA_KEY)}."
    docs_df = documents(
        spark,
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            *[(None, text) for text in EDGE_CASE_TEXTS],
        ],
    )
    expected = ["é token='<redacted>' and <redacted>."] * 2 + list(EDGE_CASE_TEXTS)
    assert_same_rows(docs_df.select(redacted(F.col("text"))), zip(expected))
    assert (
        documents(spark, [])
        .select(redacted(F.col("text")), find_secret_spans(F.col("text")))
        .isEmpty()
    )


@given(
    st.sampled_from([b"", b"\x30", b"\x30\x82", b"\x30\x04" * 40, OPENSSH_KEY[:40]]),
    st.binary(max_size=30),
)
def test_parsing_arbitrary_bytes_never_raises(prefix, suffix):
    assert detect_private_key_kind(prefix + suffix) in (
        None,
        "ec_key",
        "dsa_key",
        "openssh_key",
    )
