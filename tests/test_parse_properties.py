"""The column parsers agree with plain-Python statements of the same rules on generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions import parse

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")
DEC_RE = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")

texts = st.one_of(
    st.none(),
    st.from_regex(r"^ {0,2}[+-]?[0-9]{1,12}(\.[0-9]{0,3})? {0,2}$", fullmatch=True),
    st.text(alphabet=" +-.0123456789eaN/", max_size=8),
)


def int_rule(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s.strip())
    return v if -(2**31) <= v < 2**31 else None


def decimal_rule(s):
    if s is None or not DEC_RE.match(s):
        return None
    return float(s.strip())


def days_rule(x, epoch):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    n = math.trunc(x)
    if not -(2**31) <= n < 2**31:
        return None
    try:
        return epoch + dt.timedelta(days=n)
    except OverflowError:
        return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_text_parsers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse.parse_int_text("s").alias("i"), parse.parse_decimal_text("s").alias("d")).collect()
    assert [r.i for r in got] == [int_rule(v) for v in values]
    for r, v in zip(got, values):
        expected = decimal_rule(v)
        assert (r.d is None and expected is None) or math.isclose(r.d, expected, rel_tol=1e-12)


doubles = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-1e6, max_value=4e6),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(doubles, min_size=1, max_size=60))
def test_day_offsets(spark, values):
    epoch = dt.date(1960, 1, 1)
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(parse.days_after(epoch, "x")).collect()]
    assert got == [days_rule(v, epoch) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(doubles, min_size=1, max_size=60))
def test_whole_and_truncating_casts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(parse.whole_to_int("x").alias("w"), parse.truncate_to("x", "bigint").alias("t")).collect()
    for r, v in zip(got, values):
        finite = v is not None and not math.isnan(v) and not math.isinf(v)
        whole = finite and v == math.trunc(v) and -(2**31) <= v < 2**31
        assert r.w == (int(v) if whole else None)
        in_range = finite and -(2**63) <= math.trunc(v) < 2**63
        assert r.t == (math.trunc(v) if in_range else None)
