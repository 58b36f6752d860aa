"""Scalar text functions against Python's own string semantics."""

import sys

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import text as T
from ledgermatch.profile import WS_CHARS


def test_whitespace_set_is_pythons():
    assert sorted(WS_CHARS) == sorted(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


SAMPLES = ["  srv-1.Corp\t", " x　", "​ y ​", "", "\x1c\x85a b ", "ÄÖ", "İ", None]


@pytest.mark.parametrize("fn,py", [
    (T.strip, lambda s: s.strip()),
    (T.normalize_key, lambda s: s.strip().lower()),
])
def test_matches_python(spark, fn, py):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r[0] for r in df.select(fn("s")).collect()]
    assert got == [None if s is None else py(s) for s in SAMPLES]


def test_normalize_header(spark):
    df = spark.createDataFrame([("IP-адрес",), ("IP Address",), ("IP_адрес",), (" Имя сервера ",), ("a–b",)], "s string")
    assert [r[0] for r in df.select(T.normalize_header("s")).collect()] == ["ipадрес", "ipaddress", "ip_адрес",
                                                                         "имясервера", "a–b"]


def test_comparison_and_na(spark):
    df = spark.createDataFrame([(None,), (" 4/8 ",), ("N/A",), ("",), ("na",)], "s string")
    assert [r[0] for r in df.select(T.comparison_text("s")).collect()] == ["nan", "4/8", "N/A", "", "na"]
    assert [r[0] for r in df.select(T.null_na_tokens("s")).collect()] == [None, " 4/8 ", None, None, "na"]
