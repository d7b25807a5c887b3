"""All keys, tokens and passwords here are synthetic test data, not real credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import queries
from cartcast.llm.key_formats import (
    PKCS12_KEY_BAG_OIDS,
    OPENSSH_MAGIC,
    detect_private_key_format,
)
from tests.llm.corpora import documents


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    if len(content) < 128:
        return bytes([tag, len(content)]) + content
    length_bytes = len(content).to_bytes(2).lstrip(b"\0")
    return bytes([tag, 0x80 + len(length_bytes)]) + length_bytes + content


def encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY", header_lines=(), trailer_lines=()):
    lines = [*header_lines, *textwrap.wrap(b64(data), 64), *trailer_lines]
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def token(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def make_key_store(bag_oid):
    return encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0xA0, encode_der(4, bag_oid, random_bytes(90))),
        ),
    )


def make_pgp_key(size):
    return b"\4" + random_bytes(4) + b"\1" + random_bytes(size - 6)


PGP_USER_ID_PACKET = b"\xb4\6nobody"
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5))
RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(60 + n)) for n in range(8))
)
KEYS = {
    "pkcs1_rsa": RSA_KEY,
    "pkcs8": encode_der(
        0x30, encode_der(2, b"\0"), ALGORITHM_IDENTIFIER, encode_der(4, RSA_KEY)
    ),
    "pkcs8_encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9)), ALGORITHM_IDENTIFIER),
        encode_der(4, random_bytes(160)),
    ),
    "sec1_ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "dsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(40 + n)) for n in range(5)),
    ),
    "pkcs12": make_key_store(PKCS12_KEY_BAG_OIDS[1]),
    "openpgp": b"\x95\1\x2c" + make_pgp_key(300) + PGP_USER_ID_PACKET,
    "openssh": OPENSSH_MAGIC
    + encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_fields(random_bytes(51), b"samesame" + random_bytes(128)),
}
SIGNED_JWT = token({"alg": "HS256", "typ": "JWT"}, 32)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.sampled_from(sorted(KEYS.values())), st.integers(0, 50), st.binary(max_size=4)
)
def test_format_detection_does_not_raise_on_corrupted_keys(key, offset, replacement):
    assert detect_private_key_format(
        key[:offset] + replacement + key[offset + 1 :]
    ) in (None, *KEYS)
