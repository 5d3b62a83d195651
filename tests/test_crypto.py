"""AES-256-GCM columns: a known test vector, round trips, tampering and key secrecy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterkit.functions import crypto
from rosterkit.plans.cleaning import encrypt_columns

# Test vector: passphrase, salt and IV, plaintext and ciphertext-with-tag.
PASSPHRASE = "test_password"
SALT_AND_IV = b"012345678901"
PLAINTEXT = "SomePassword"
CIPHER_HEX = "0B1C0227C7E9CB912D79BB9271ADE0EDD7823D989926590B167C7738"


def test_known_vector_decrypts(spark):
    key = crypto.derive_key(PASSPHRASE, SALT_AND_IV)
    df = spark.createDataFrame([(CIPHER_HEX,)], "c string")
    out = crypto.decrypt_columns(df, ["c"], key, iv=SALT_AND_IV).collect()
    assert out[0]["c"] == PLAINTEXT


def test_round_trip_and_length(spark):
    key = crypto.derive_key("made-up passphrase for the test", "salt")
    # Made-up identifiers for the test.
    values = ["123-45-6789", "", "ÄÖÜ-名前", None, "123-45-6789"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, ssn string")
    enc = crypto.encrypt_columns(df, ["ssn"], key, suffix="_enc")
    rows = enc.orderBy("id").collect()
    for r in rows:
        if r["ssn"] is None:
            assert r["ssn_enc"] is None
        else:
            assert len(r["ssn_enc"]) == 2 * (len(r["ssn"].encode("utf-8")) + 28)
            assert r["ssn_enc"] == r["ssn_enc"].upper()
    assert rows[0]["ssn_enc"] != rows[4]["ssn_enc"]  # a fresh IV per value
    back = crypto.decrypt_columns(enc.select("id", "ssn", F.col("ssn_enc").alias("c")), ["c"], key)
    assert all(r["c"] == r["ssn"] for r in back.collect())


def test_tampered_value_is_rejected(spark):
    key = crypto.derive_key("made-up passphrase for the test", "salt")
    df = spark.createDataFrame([("123-45-6789",)], "ssn string")
    enc = crypto.encrypt_columns(df, ["ssn"], key).collect()[0]["ssn"]
    # Deliberately corrupted for the test: the last hex digit of the tag is changed.
    flipped = enc[:-1] + ("0" if enc[-1] != "0" else "1")
    bad = spark.createDataFrame([(flipped,)], "c string")
    assert crypto.decrypt_columns(bad, ["c"], key).collect()[0]["c"] is None
    with pytest.raises(Exception):
        crypto.decrypt_columns(bad, ["c"], key, strict=True).collect()


def test_key_stays_out_of_plans(spark):
    key = crypto.derive_key("made-up passphrase for the test", "salt")
    df = spark.createDataFrame([("x",)], "ssn string")
    enc = crypto.encrypt_columns(df, ["ssn"], key)
    plan = enc._jdf.queryExecution().toString()
    assert key.hex().upper() not in plan.upper()


def test_encrypting_without_a_key_fails(spark, sf_tiny):
    with pytest.raises(ValueError, match="secret"):
        encrypt_columns(spark, sf_tiny)
