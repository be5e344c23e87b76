"""Column encryption and HMAC digests that keep keys out of query plans.

A literal would be printed by ``explain()`` and copied into event logs. Key material is therefore passed
as a scalar subquery over a one-row local relation, for which plans show only the column name.
"""

import hashlib
import hmac
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.text import cast_if_matches

KEY_BYTES = 32
NONCE_BYTES = 12
TAG_BYTES = 16
GRADE_TYPE = "decimal(5,2)"

# Block size and padding bytes of HMAC-SHA-256 (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_INNER_PAD = 0x36
_HMAC_OUTER_PAD = 0x5C

# Key material, or a callable that loads it lazily when a query needs it.
KeyMaterial = bytes | Callable[[], bytes]


def _resolve_key_material(material: KeyMaterial) -> bytes:
    return material() if callable(material) else material


def _fingerprint(material: bytes) -> str:
    return hmac.digest(material, b"fingerprint", "sha256").hex()[:16]


def _redacted_literal(value: bytes) -> Column:
    return SparkSession.active().sql("VALUES (?)", [value]).scalar()


class Secret:
    """An HMAC secret used to derive pseudonyms, noise and deterministic digests."""

    def __init__(self, material: KeyMaterial):
        self._material = material

    def _padded(self, pad: int) -> Column:
        material = _resolve_key_material(self._material)
        if not material:
            raise ValueError("a secret must not be empty")
        if len(material) > _HMAC_BLOCK_BYTES:
            material = hashlib.sha256(material).digest()
        return _redacted_literal(
            bytes(byte ^ pad for byte in material.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        )

    def fingerprint(self) -> str:
        """Return an identifier for this secret that reveals no more about it than a digest does."""
        return _fingerprint(_resolve_key_material(self._material))

    def digest(self, message: Column) -> Column:
        """Return the hex-encoded HMAC-SHA-256 of a string or binary column. Nulls are preserved."""
        inner_hash = F.sha2(
            F.concat(self._padded(_HMAC_INNER_PAD), message.cast("binary")), 256
        )
        return F.sha2(F.concat(self._padded(_HMAC_OUTER_PAD), F.unhex(inner_hash)), 256)


class Key:
    """An AES-256-GCM key, given as 32 bytes or as 64 hexadecimal digits.

    A ciphertext consists of a random 12-byte nonce, the encrypted text and a 16-byte tag. Encryption is
    non-deterministic, so never join or group on ciphertext. Decryption never fails a job: a value that is
    corrupt or was encrypted with another key decrypts to null.
    """

    def __init__(self, material: KeyMaterial):
        self._material = material

    def _bytes(self) -> bytes:
        material = _resolve_key_material(self._material)
        if len(material) == 2 * KEY_BYTES:
            return bytes.fromhex(material.decode("latin-1"))
        if len(material) != KEY_BYTES:
            raise ValueError(
                f"a key must be {KEY_BYTES} bytes long, not {len(material)}"
            )
        return material

    def derive(self, purpose: str) -> Secret:
        """Derive a purpose-specific secret that can only be computed with this key."""
        return Secret(hmac.digest(self._bytes(), purpose.encode(), "sha256"))

    def fingerprint(self) -> str:
        """Return an identifier for this key that reveals nothing else about it."""
        return _fingerprint(self._bytes())

    def encrypt(self, value: Column) -> Column:
        """Encrypt a value as a UTF-8 string with a fresh nonce. Nulls are preserved."""
        return F.aes_encrypt(value.cast("string"), _redacted_literal(self._bytes()))

    def decrypt(self, ciphertext: Column | str) -> Column:
        """Decrypt to a string, or null if decryption fails."""
        return F.try_aes_decrypt(ciphertext, _redacted_literal(self._bytes())).cast(
            "string"
        )

    def decrypt_integer(self, ciphertext: Column | str) -> Column:
        """Decrypt to a bigint, or null if the plaintext is not a valid integer."""
        return cast_if_matches(self.decrypt(ciphertext), "[+-]?[0-9]+", "bigint")

    def decrypt_grade(
        self, ciphertext: Column | str = "grade_value_encrypted"
    ) -> Column:
        """Decrypt to a grade, or null if ``decimal(5,2)`` cannot represent the plaintext exactly."""
        return cast_if_matches(
            self.decrypt(ciphertext), r"[+-]?[0-9]+(\.[0-9]{1,2}0*)?", GRADE_TYPE
        )


def _read_env_bytes(variable: str) -> bytes:
    if not os.environ.get(variable):
        raise ValueError(f"pass the job its key or secret, or set {variable}")
    return os.fsencode(os.environ[variable])


# Default keys and secret for jobs. The environment variables are read lazily.
ENVIRONMENT_KEY = Key(partial(_read_env_bytes, "ROLLVAULT_KEY"))
ENVIRONMENT_NEW_KEY = Key(partial(_read_env_bytes, "ROLLVAULT_NEW_KEY"))
ENVIRONMENT_SECRET = Secret(partial(_read_env_bytes, "ROLLVAULT_SECRET"))
