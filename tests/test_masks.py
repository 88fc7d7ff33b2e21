"""Mask expressions: hash vectors, brute-force agreement, constants, plans, leaks."""

import datetime as dt
import decimal
import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veilkit.functions import masks as M

INT_VECTORS = [(0, 593689054), (1, -68075478), (-1, 1982413648), (42, -1134849565),
               (2147483647, -1653689534), (-2147483648, -1718298732), (None, None)]
BIGINT_VECTORS = [(0, -6284781860667377211), (1, -8517097267634966620),
                  (-1, -8289690350564177859), (42, -55488592825689361),
                  (9223372036854775807, -8289549613075766851),
                  (-9223372036854775808, -6284922598155788219), (None, None)]


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """Plain MurmurHash3 x86 32-bit, for checking the Spark expression."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    for i in range(0, len(data) - len(data) % 4, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def fnv1a_64(data: bytes) -> int:
    h = 0xCBF29CE484222325
    for b in data:
        h = ((h ^ b) * 0x100000001B3) & 0xFFFFFFFFFFFFFFFF
    return h - (1 << 64) if h >= (1 << 63) else h


def test_int_and_bigint_vectors(spark):
    df = spark.createDataFrame(INT_VECTORS, "v int, expected int")
    got = df.select("expected", M.mask_int(F.col("v")).alias("m")).collect()
    assert all(r["m"] == r["expected"] for r in got)
    df = spark.createDataFrame(BIGINT_VECTORS, "v bigint, expected bigint")
    got = df.select("expected", M.mask_bigint(F.col("v")).alias("m")).collect()
    assert all(r["m"] == r["expected"] for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-2**63, 2**63 - 1), min_size=1, max_size=40))
def test_hashes_match_plain_python(spark, values):
    rows = [(v, v & 0xFFFFFFFF) for v in values]
    rows = [(big, small - (1 << 32) if small >= (1 << 31) else small) for big, small in rows]
    df = spark.createDataFrame(rows, "b bigint, i int")
    got = df.select("b", "i", M.mask_bigint(F.col("b")).alias("mb"),
                    M.mask_int(F.col("i")).alias("mi")).collect()
    for r in got:
        assert r["mb"] == fnv1a_64(struct.pack("<q", r["b"]))
        assert r["mi"] == murmur3_32(struct.pack("<i", r["i"]))


def test_varchar_digest(spark):
    # Made-up names for the test, including a non-ASCII one.
    texts = ["Customer#000000000", "", "A", "a", " Ana  Lima ", "Zoë", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["m"] for r in df.select(M.mask_varchar(F.col("t")).alias("m")).collect()]
    want = [hashlib.md5(t.encode("utf-8")).hexdigest() if t is not None else None for t in texts]
    assert got == want
    assert got[0] == "83791d5040f24a425b59e8f9ef801409"
    assert got[1] == "d41d8cd98f00b204e9800998ecf8427e"


def test_type_names_classify_like_the_warehouse(spark):
    names = {" Character Varying(256) ": "varchar", "Numeric(12, 2)": "decimal",
             "timestamptz": "timestamptz", "bpchar(11)": "char", "float": "double_precision",
             "INTEGER ": "int", "time with time zone": "timetz", "super": "super",
             "interval": None, "geometry": None, "varbyte(1024)": None}
    df = spark.createDataFrame([(k,) for k in names], "t string")
    got = {r["t"]: r["f"] for r in df.select("t", M.family_of_type_name(F.col("t")).alias("f"))
           .collect()}
    assert got == names
    assert all(M.type_family(k) == v for k, v in names.items())


def _records(spark):
    schema = ("record_id bigint, email string, country_code string, age smallint, "
              "loyalty_points int, account_no bigint, balance decimal(12,2), risk_score float, "
              "lifetime_value double, is_vip boolean, birth_date date, signed_up_at timestamp_ntz, "
              "call_time string, profile_json string")
    # Made-up member rows for the test; the second is all nulls.
    rows = [(1, "A@X.EXAMPLE", "KE", 79, 7, 11, decimal.Decimal("12.50"), 1.5, 2.5, True,
             dt.date(1990, 1, 2), dt.datetime(2024, 1, 1, 3, 4, 5), "05:12:07", '{"a": 1}'),
            (2, None, None, None, None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, schema)


FAMILIES = {"country_code": "char(2)", "call_time": "time", "profile_json": "super"}
