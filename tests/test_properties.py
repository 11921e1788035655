"""Generated inputs checked against small pure-Python models of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from bizreport.functions import format_amount, title_case
from bizreport.functions.numbers import Mask
from bizreport.operators import Band, band_value

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_format(v: Decimal | None, m: Mask) -> str | None:
    if v is None:
        return None
    r = v.quantize(Decimal(1).scaleb(-m.decimals), rounding=ROUND_HALF_UP)
    if abs(r) >= Decimal(10) ** m.digits:
        return "#" * m.width
    whole, _, frac = f"{abs(r):.{m.decimals}f}".partition(".")
    if m.grouped:
        whole = f"{int(whole):,}"
    if m.decimals and not m.int_zero and abs(r) < 1:
        whole = ""
    text = ("-" if r < 0 else "") + ("$" if m.currency else "") + whole + ("." + frac if m.decimals else "")
    return text.rjust(m.width) if m.padded else text


masks = st.builds(
    Mask,
    digits=st.integers(1, 11),
    decimals=st.sampled_from([0, 2]),
    grouped=st.booleans(),
    currency=st.booleans(),
    padded=st.booleans(),
    int_zero=st.booleans(),
)
amounts = st.lists(
    st.one_of(st.none(), st.decimals(min_value=-10**12, max_value=10**12, places=3, allow_nan=False)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(mask=masks, values=amounts)
def test_format_matches_model(spark, mask, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x decimal(18,3)")
    got = {r.i: r.t for r in df.select("i", format_amount(F.col("x"), mask).alias("t")).collect()}
    assert got == {i: model_format(v, mask) for i, v in enumerate(values)}


_RUN = re.compile(r"[^\W_]+|[\W_]+")


def model_title(s: str | None) -> str | None:
    if s is None:
        return None
    return "".join(p[:1].upper() + p[1:].lower() if p[0].isalnum() else p for p in _RUN.findall(s))


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet="abcXYZ áéñÑü-'. _09", max_size=20)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(values=texts)
def test_title_case_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", title_case(F.col("s")).alias("t")).collect()}
    assert got == {i: model_title(v) for i, v in enumerate(values)}


@SETTINGS
@given(
    cuts=st.lists(st.integers(-5, 60), min_size=2, max_size=6, unique=True),
    xs=st.lists(st.one_of(st.none(), st.integers(-10, 70)), min_size=1, max_size=60),
)
def test_band_value_matches_scan(spark, cuts, xs):
    cuts = sorted(cuts)
    bands = [Band(lo, hi, lo * 10) for lo, hi in zip(cuts, cuts[1:])]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x long")
    got = {r.i: r.v for r in df.select("i", band_value(F.col("x"), bands).alias("v")).collect()}
    want = {i: next((b.value for b in bands if x is not None and b.low <= x < b.high), None) for i, x in enumerate(xs)}
    assert got == want
