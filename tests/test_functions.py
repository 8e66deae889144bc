"""Column expressions: Java-style splitting, parse checks, double text, records, tokens."""

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.functions.fields import is_decimal_text, is_long_text, java_split, java_trim
from telemetra.functions.text import java_double_text, named_fields, reading_fields, record_text
from telemetra.functions.tokens import is_blank, split_tokens


def shortest_java_text(x):
    """Java's double text built from Python's shortest round-trip digits (``repr``)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp = repr(abs(x)).partition("e")
    whole, _, frac = mantissa.partition(".")
    exp = int(exp) if exp else 0
    if whole.strip("0"):
        exp10 = exp + len(whole.lstrip("0")) - 1
    else:
        exp10 = exp - (len(frac) - len(frac.lstrip("0"))) - 1
    digits = (whole + frac).lstrip("0").rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            return sign + digits[:exp10 + 1].ljust(exp10 + 1, "0") + "." + (digits[exp10 + 1:] or "0")
        return sign + "0." + "0" * (-exp10 - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp10)


def _eval(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_java_split_edges(spark):
    got = _eval(spark, [" a  b  ", "", "  ", "a,b", None], "s string", lambda c: java_split(c, " "))
    assert got == [["", "a", "", "b"], [""], [], ["a,b"], None]
    got = _eval(spark, ["a,1", "a,x,2", "a,1,2,extra", ",1,2", "a,,c,,", ",,,"], "s string",
                lambda c: java_split(c, ","))
    assert got == [["a", "1"], ["a", "x", "2"], ["a", "1", "2", "extra"], ["", "1", "2"], ["a", "", "c"], []]


def test_field_checks(spark):
    longs = ["1", "+1", "-12", " 1", "1.0", "9223372036854775807", "9223372036854775808", "", "2026-03-02"]
    assert _eval(spark, longs, "s string", is_long_text) == [True, True, True, False, False, True, False,
                                                              False, False]
    nums = ["1", "-1.5", "1e5", ".5", "5.", "NaN", "nan", "n/a", "23,4", "1.0E-4", ""]
    assert _eval(spark, nums, "s string", is_decimal_text) == [True, True, True, True, True, True, False,
                                                                False, False, True, False]
    assert _eval(spark, ["\t 1.5 \r", "x"], "s string", java_trim) == ["1.5", "x"]


def test_java_double_text_known(spark):
    values = [24.0, -3.5, 1e7, 1e-4, 0.001, 1e23, 2e23, 8.41e21, float("nan"), float("inf"), None,
              100.0, 0.1 + 0.2, 9999999.999]
    got = _eval(spark, values, "x double", java_double_text)
    assert got == ["24.0", "-3.5", "1.0E7", "1.0E-4", "0.001", "1.0E23", "2.0E23", "8.41E21", "NaN",
                   "Infinity", None, "100.0", "0.30000000000000004", "9999999.999"]


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(st.integers(min_value=0, max_value=2**64 - 1), min_size=200, max_size=200))
def test_java_double_text_shortest(spark, bits):
    values = [struct.unpack("d", struct.pack("Q", b))[0] for b in bits]
    values = [v for v in values if v != 5e-324]
    got = _eval(spark, values, "x double", java_double_text)
    assert got == [shortest_java_text(v) for v in values]


def test_record_and_named_fields(spark):
    df = spark.createDataFrame([("1", 100, 100.0), ("1", None, 100.0)], "id string, ts bigint, t double")
    rec = df.select(record_text(F.col("id"), F.col("ts"), F.col("t"))).collect()
    assert [r[0] for r in rec] == ["Sensor(id=1, timestamp=100, temperature=100.0)",
                                   "Sensor(id=1, timestamp=null, temperature=100.0)"]
    fields = reading_fields(F.col("id"), F.col("ts"), F.col("t"))
    first = df.limit(1)
    assert first.select(named_fields(fields, "|")).first()[0] == "temperature:100.0|timestamp:100|id:1"
    assert first.select(named_fields(fields, "|", quote_strings=True)).first()[0] == \
        'temperature:100.0|timestamp:100|"id:1"'
    nulls = df.filter(F.col("ts").isNull())
    assert nulls.select(named_fields(fields, "|", allow_null=True)).first()[0] == "temperature:100.0||id:1"
    try:
        nulls.select(named_fields(fields, "|")).collect()
        raise AssertionError("a null field must fail")
    except Exception as err:
        assert "position 1" in str(err)


def test_tokens_and_blank(spark):
    got = _eval(spark, ["hello world", " a  b  ", "  ", "", "x\ty"], "s string", split_tokens)
    assert got == [["hello", "world"], ["", "a", "", "b"], [], [""], ["x\ty"]]
    blanks = ["", "\t", "　", " ", " ", " ", "a", " \u001c"]
    assert _eval(spark, blanks, "s string", is_blank) == [True, True, True, False, False, False, False, True]
