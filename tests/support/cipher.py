"""Pure-Python AES-256-GCM (FIPS 197, NIST SP 800-38D), used to verify Spark's implementation independently."""

import os
import re
from decimal import Decimal
from functools import cache

# Test-only keys. TABLE_KEY encrypts the sample tables.
TABLE_KEY = b"made-up-key-for-test-tables-0001"
NEW_KEY = b"made-up-key-for-test-tables-0002"
LOST_KEY = b"made-up-key-that-nobody-has-kept"
WRONG_KEY = b"made-up-key-that-opens-no-tables"
SECRET = b"made-up-secret-for-test-releases"


def _gf_double(byte):
    return (byte << 1) ^ (0x11B if byte & 0x80 else 0)


def _build_sbox():
    powers = [1]
    while len(powers) < 255:
        powers.append(powers[-1] ^ _gf_double(powers[-1]))
    inverse = {0: 0} | {
        power: powers[-exponent] for exponent, power in enumerate(powers)
    }
    unreduced = [
        x ^ x << 1 ^ x << 2 ^ x << 3 ^ x << 4 for x in map(inverse.get, range(256))
    ]
    return bytes((x ^ x >> 8 ^ 0x63) & 0xFF for x in unreduced)


_SBOX = _build_sbox()
_GF_DOUBLE_TABLE = bytes(map(_gf_double, range(256)))


def _xor(*blocks):
    result = 0
    for block in blocks:
        result ^= int.from_bytes(block)
    return result.to_bytes(len(blocks[0]))


@cache
def _expand_key(key):
    words = [key[i : i + 4] for i in range(0, 32, 4)]
    round_constant = 1
    for index in range(8, 60):
        word = words[-1]
        if index % 8 == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_SBOX), bytes([round_constant, 0, 0, 0])
            )
            round_constant = _gf_double(round_constant)
        elif index % 8 == 4:
            word = word.translate(_SBOX)
        words.append(_xor(word, words[-8]))
    return [b"".join(words[i : i + 4]) for i in range(0, 60, 4)]


@cache
def _encrypt_block(key, block):
    initial_key, *round_keys = _expand_key(key)
    state = _xor(block, initial_key)
    for round_key in round_keys:
        state = (state.translate(_SBOX) * 5)[::5]
        if round_key is not round_keys[-1]:
            a, b, c = (
                bytes(state[i & 12 | (i + shift) & 3] for i in range(16))
                for shift in (1, 2, 3)
            )
            state = _xor(_xor(state, a).translate(_GF_DOUBLE_TABLE), a, b, c)
        state = _xor(state, round_key)
    return state


def _keystream(key, nonce, length):
    counters = range(2, 2 + (length + 15) // 16)
    return b"".join(
        _encrypt_block(key, nonce + counter.to_bytes(4)) for counter in counters
    )[:length]


def _compute_auth_tag(key, nonce, ciphertext):
    message = (
        ciphertext + bytes(-len(ciphertext) % 16) + (8 * len(ciphertext)).to_bytes(16)
    )
    digest = 0
    for start in range(0, len(message), 16):
        factor = digest ^ int.from_bytes(message[start : start + 16])
        digest = 0
        shifted = int.from_bytes(_encrypt_block(key, bytes(16)))
        for bit in f"{factor:0128b}":
            digest ^= shifted if bit == "1" else 0
            shifted = shifted >> 1 ^ (0xE1 << 120 if shifted & 1 else 0)
    return _xor(digest.to_bytes(16), _encrypt_block(key, nonce + (1).to_bytes(4)))


def encrypt(value, key=TABLE_KEY):
    if value is None:
        return None
    plaintext = str(value).encode()
    nonce = os.urandom(12)
    ciphertext = _xor(plaintext, _keystream(key, nonce, len(plaintext)))
    return nonce + ciphertext + _compute_auth_tag(key, nonce, ciphertext)


@cache
def decrypt(sealed, key=TABLE_KEY):
    """Return the plaintext, or None if the value is null or cannot be decrypted."""
    if (
        sealed is None
        or len(sealed) < 28
        or _compute_auth_tag(key, sealed[:12], sealed[12:-16]) != sealed[-16:]
    ):
        return None
    return _xor(sealed[12:-16], _keystream(key, sealed[:12], len(sealed) - 28)).decode()


def grade_of(row):
    """Return the decrypted grade of a ``grades`` row, or None if it cannot be decrypted or parsed."""
    text = decrypt(row.grade_value_encrypted)
    return (
        Decimal(text)
        if text and re.fullmatch(r"-?[0-9]{1,3}(\.[0-9]{1,2})?", text)
        else None
    )
