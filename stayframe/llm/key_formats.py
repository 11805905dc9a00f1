"""Detect private keys and signed tokens by validating the structure of their decoded bytes."""

from __future__ import annotations

import base64
import json
import re

# The ASN.1 tags used in key encodings, mapped to the letters that represent them in a structure string.
_DER_TAG_LETTERS = {0x02: "i", 0x03: "b", 0x04: "s", 0x05: "n", 0x06: "o"}
_SEQUENCE, _CONSTRUCTED = 0x30, 0x20
_MAX_NESTING_DEPTH = 12

# Structure patterns for DER-encoded private keys: PKCS #1, DSA, SEC 1, plain and encrypted PKCS #8, and
# PKCS #12. Angle brackets denote a SEQUENCE, and braces denote any other constructed value.
_KEY_STRUCTURE_PATTERNS = {
    "rsa_key": re.compile(r"<i{9}(<.+>)?>"),
    "dsa_key": re.compile(r"<i{6}>"),
    "ec_key": re.compile(r"<is(\{.+\})?>"),
    "pkcs8_key": re.compile(r"<i<o.*>s(\{.*\})?\??>"),
    "encrypted_key": re.compile(r"<<o<.+>>s>"),
    "key_store": re.compile(r"<i<o\{.+\}>(<.+>)?>"),
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JWT signing algorithm.
_RSA_SIZES = range(128, 2049, 64)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
    "EdDSA": (64, 114),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type if all of `data` is a private key, or None otherwise (e.g. a public key or certificate)."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data) else None
    if not data or data[0] != _SEQUENCE:
        return None
    try:
        structure = _parse_der_structure(memoryview(data), _MAX_NESTING_DEPTH)
    except ValueError:
        return None
    return next(
        (
            kind
            for kind, pattern in _KEY_STRUCTURE_PATTERNS.items()
            if pattern.fullmatch(structure)
        ),
        None,
    )


def is_signed_token(token: str) -> bool:
    """Check that a `header.payload.signature` JWT has a payload and a signature size valid for its `alg` header."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _parse_der_structure(data: memoryview, max_depth: int) -> str:
    """Return a structure string of the ASN.1 types in `data`. Lengths must add up exactly at every nesting level."""
    parts, offset = [], 0
    while offset < len(data):
        if max_depth == 0 or offset + 2 > len(data):
            raise ValueError("not DER")
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        if offset + length > len(data):
            raise ValueError("not DER")
        if tag & _CONSTRUCTED:
            nested = _parse_der_structure(data[offset : offset + length], max_depth - 1)
            parts.append(f"<{nested}>" if tag == _SEQUENCE else f"{{{nested}}}")
        else:
            parts.append(_DER_TAG_LETTERS.get(tag, "?"))
        offset += length
    return "".join(parts)


def _is_openssh_key(data: bytes) -> bool:
    """Validate the OpenSSH key layout: cipher, KDF name, KDF options, key count, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        while count and offset <= len(data):
            offset = offset + 4 + int.from_bytes(data[offset : offset + 4])
            count = count - 1
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    # Authenticated ciphers append a 16-byte tag.
    return num_keys > 0 and len(data) - skip_strings(offset + 4, num_keys + 1) in (
        0,
        16,
    )
