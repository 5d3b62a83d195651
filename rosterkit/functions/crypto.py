"""AES-256-GCM over columns, with the key kept out of plans and logs.

The key never enters an expression as a literal.  It lives in a one-row
DataFrame and reaches the cipher as a scalar subquery, so ``explain()`` and the
query logs show only ``scalar-subquery#N``.

Ciphertexts are upper-case hex of ``IV (12 bytes) || ciphertext || tag (16 bytes)``.
Spark draws a fresh random IV for every value.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KDF_ROUNDS = 65_536
KEY_BYTES = 32


def derive_key(passphrase: str, salt: bytes | str, rounds: int = KDF_ROUNDS) -> bytes:
    """256-bit key from a passphrase by PBKDF2-HMAC-SHA256."""
    salt_bytes = salt.encode("utf-8") if isinstance(salt, str) else salt
    return hashlib.pbkdf2_hmac("sha256", passphrase.encode("utf-8"), salt_bytes, rounds, KEY_BYTES)


def key_column(spark: SparkSession, key: bytes) -> Column:
    """The key as a scalar subquery over a one-row table, never as a literal."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    holder = spark.createDataFrame([(bytearray(key),)], "k binary")
    return holder.scalar()


def encrypt_text(c: Column, key: Column) -> Column:
    """Upper-case hex of IV, ciphertext and tag for the UTF-8 text; NULL stays NULL."""
    return F.upper(F.hex(F.aes_encrypt(c.cast("string").cast("binary"), key, F.lit("GCM"))))


def decrypt_text(c: Column, key: Column, iv: bytes | None = None, strict: bool = False) -> Column:
    """Text from hex ciphertext.

    With ``iv`` the hex holds ciphertext and tag only and the IV is put in front.
    A value whose tag fails verification is NULL, or fails the job when
    ``strict``.
    """
    data = F.unhex(c)
    if iv is not None:
        data = F.concat(F.lit(bytearray(iv)), data)
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    return fn(data, key, F.lit("GCM")).cast("string")


def encrypt_columns(df: DataFrame, cols: list[str], key: bytes, suffix: str | None = None) -> DataFrame:
    """Encrypt each column of ``cols`` (in place, or into ``<col><suffix>``)."""
    k = key_column(df.sparkSession, key)
    return df.withColumns({(c if suffix is None else c + suffix): encrypt_text(F.col(c), k) for c in cols})


def decrypt_columns(df: DataFrame, cols: list[str], key: bytes, iv: bytes | None = None,
                    strict: bool = False, suffix: str | None = None) -> DataFrame:
    """Decrypt each column of ``cols``; see :func:`decrypt_text`."""
    k = key_column(df.sparkSession, key)
    return df.withColumns({(c if suffix is None else c + suffix): decrypt_text(F.col(c), k, iv, strict)
                           for c in cols})
