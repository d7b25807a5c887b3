"""Detect private keys and signed tokens by validating their structure.

Each detector returns the format name if its input is well formed, and None otherwise. Public keys
and certificates are not secrets and are not detected.
"""

import base64
import json
import re

# ASN.1 tags, and the bit that marks a value as constructed (containing nested values).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20

OPENSSH_MAGIC = b"openssh-key-v1\0"
AUTHENTICATION_TAG_BYTES = 16

# DER-encoded OIDs of the plain and encrypted key bags in a PKCS #12 keystore.
PKCS12_KEY_BAG_OIDS = bytes.fromhex("060b2a864886f70d010c0a0101"), bytes.fromhex(
    "060b2a864886f70d010c0a0102"
)

# OpenPGP (RFC 9580): the secret key packet tag, its versions and its public-key algorithms.
OPENPGP_SECRET_KEY_TAG = 5
OPENPGP_VERSIONS = (4, 5, 6)
OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
OPENPGP_MIN_KEY_BYTES = 70

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}S{bits}": range(128, 1025, 64)
        for padding in "RP"
        for bits in (256, 384, 512)
    },
}

_HEX = re.compile(r"(?:0[xX])?((?:[0-9A-Fa-f]{2})++)")
_CIPHER_HEADER = re.compile(r"DEK-Info: [A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b")


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if invalid."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalized + "=" * (-len(normalized) % 4), validate=True
        )
    except ValueError:
        return b""


def decode(text: str) -> bytes:
    """Decode a hex or base64 string. Return empty bytes if it is neither."""
    hex_match = _HEX.fullmatch(text)
    return bytes.fromhex(hex_match[1]) if hex_match else decode_base64(text)


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format of a binary private key if all its nested length fields are consistent."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(data)
        return _detect_der_format(data) or _detect_openpgp_format(data)
    except ValueError:
        return None


def detect_encrypted_pem_format(headers: str, data: bytes) -> str | None:
    """Detect an encrypted PEM key: the headers name a cipher and the body is block-aligned."""
    cipher_match = _CIPHER_HEADER.search(headers)
    if not cipher_match or "Proc-Type: 4,ENCRYPTED" not in headers:
        return None
    block_bytes = (
        len(cipher_match[1]) // 2
    )  # the initialization vector is one block long
    num_blocks, remainder = divmod(len(data), block_bytes)
    return "pem_encrypted" if num_blocks > 2 and not remainder else None


def detect_signed_token_format(token: str) -> str | None:
    """Return a ``header.payload.signature`` token's algorithm if the signature size matches it."""
    header, payload, signature = map(decode_base64, token.split("."))
    try:
        algorithm = json.loads(header)["alg"]
        valid_sizes = SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return algorithm if payload and len(signature) in valid_sizes else None


def _parse_der_values(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse consecutive DER values into (tag, content) pairs. They must span ``data`` exactly."""
    values, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
            if length < 0x80:
                raise ValueError("a length is not in its shortest form")
        if offset + length > len(data):
            raise ValueError("a value is longer than what encloses it")
        values.append((tag, data[offset : offset + length]))
        offset += length
    return values


def _detect_der_format(data: bytes) -> str | None:
    if not data or data[0] != SEQUENCE:
        return None
    ((_, body),) = _parse_der_values(memoryview(data))
    fields = _parse_der_values(body)
    stack = list(fields)
    while stack:
        tag, content = stack.pop()
        if tag & DER_CONSTRUCTED_BIT:
            stack += _parse_der_values(content)

    tags = [tag for tag, _ in fields]
    first_bytes = [content[0] if content else None for _, content in fields]
    if tags == [SEQUENCE, OCTET_STRING] and first_bytes[0] == OBJECT_ID:
        # A digest has the same structure, but its algorithm has no parameter sequence.
        algorithm_tags = [tag for tag, _ in _parse_der_values(fields[0][1])]
        return "pkcs8_encrypted" if algorithm_tags == [OBJECT_ID, SEQUENCE] else None
    if (
        tags[:2] == [INTEGER, SEQUENCE]
        and fields[0][1] == b"\3"
        and first_bytes[1] == OBJECT_ID
    ):
        # A keystore without a key bag contains only certificates.
        return "pkcs12" if any(oid in data for oid in PKCS12_KEY_BAG_OIDS) else None
    if tags[:1] != [INTEGER] or bytes(fields[0][1]) not in (b"\0", b"\1"):
        return None
    if tags[1:3] == [SEQUENCE, OCTET_STRING] and first_bytes[1] == OBJECT_ID:
        return "pkcs8"
    if tags[1:2] == [OCTET_STRING] and first_bytes[0] == 1 and len(fields[1][1]) >= 20:
        return "sec1_ec"
    if tags[:9] == [INTEGER] * 9:
        return "pkcs1_rsa"
    return "dsa" if tags == [INTEGER] * 6 else None


class _ByteReader:
    """Sequential reader for a binary key. Raises ValueError when reading past the end."""

    def __init__(self, data: bytes) -> None:
        self.rest = memoryview(data)

    def take(self, size: int) -> bytes:
        if size > len(self.rest):
            raise ValueError("a field is longer than the key")
        field, self.rest = self.rest[:size], self.rest[size:]
        return bytes(field)

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def string(self) -> bytes:
        return self.take(self.number(4))


def _detect_openssh_format(data: bytes) -> str | None:
    reader = _ByteReader(data.removeprefix(OPENSSH_MAGIC))
    cipher = reader.string()
    _kdf_name = reader.string()
    _kdf_options = reader.string()
    public_keys = [reader.string() for _ in range(reader.number(4))]
    private_section = reader.string()
    if (
        cipher == b"none"
    ):  # an unencrypted private section starts with two equal check integers
        is_valid = not reader.rest and private_section[:4] == private_section[4:8]
    else:
        is_valid = len(reader.rest) in (0, AUTHENTICATION_TAG_BYTES)
    return (
        "openssh"
        if is_valid
        and public_keys
        and private_section
        and len(private_section) % 8 == 0
        else None
    )


def _detect_openpgp_format(data: bytes) -> str | None:
    """Detect a secret key packet followed by complete packets (user ids, signatures, subkeys)."""
    reader = _ByteReader(data)
    tag, key = _read_openpgp_packet(reader)
    if tag != OPENPGP_SECRET_KEY_TAG or len(key) < OPENPGP_MIN_KEY_BYTES:
        return None
    while reader.rest:
        _read_openpgp_packet(reader)
    version, algorithm = key[0], key[5]
    return (
        "openpgp"
        if version in OPENPGP_VERSIONS and algorithm in OPENPGP_ALGORITHMS
        else None
    )


def _read_openpgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    """Read the next packet's tag and body. Supports both the legacy and current header formats."""
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("a packet doesn't start with a header")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length == 255:
        length = reader.number(4)
    elif length >= 224:
        raise ValueError("the packets of a key can't be sent in parts")
    elif length >= 192:
        length = 192 + 256 * (length - 192) + reader.number(1)
    return header & 0x3F, reader.take(length)
