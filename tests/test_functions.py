"""Hand-computed cases for the text, number and date builders (names and amounts are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizreport.functions import (
    concat_text,
    day_month_spanish,
    email_domain,
    exact_mean,
    format_amount,
    plain_decimal_text,
    title_case,
    whole_days_between,
    whole_years_between,
)
from bizreport.functions.numbers import GROUPED_6, MONEY_8, RUT_PADDED, USD_2, Mask


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_title_case_splits_on_any_non_alphanumeric(spark):
    df = one_col(spark, ["ana-maria o'neil", "  JOSÉ  ñuñoa", None, "", "x2y z"], "string")
    got = [r[0] for r in df.select(title_case(F.col("x"))).collect()]
    assert got == ["Ana-Maria O'Neil", "  José  Ñuñoa", None, "", "X2y Z"]


def test_concat_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Ana", None, "Soto"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(concat_text(F.col("a"), " ", F.col("b"), " ", F.col("c"))).collect()]
    assert got == ["Ana  Soto", "  "]
    got = [r[0] for r in df.select(concat_text(F.col("b"), F.col("b"))).collect()]
    assert got == [None, None]


def test_email_domain_fallbacks(spark):
    df = one_col(spark, ["a@b.cl", "ab", "a@", None, "", " x@Y.CL ", "a@b@", "a@b@c"], "string")
    got = [r[0] for r in df.select(email_domain(F.col("x"), "none")).collect()]
    assert got == ["b.cl", "ab", "none", "none", "none", "Y.CL ", "none", "b@c"]


@pytest.mark.parametrize(
    "value,mask,expected",
    [
        (Decimal("1234567"), Mask(8, padded=True), "  1,234,567"),
        (Decimal("0"), Mask(4, padded=True), "     0"),
        (Decimal("9999"), Mask(4, padded=True), " 9,999"),
        (Decimal("10000"), Mask(4, padded=True), "######"),
        (Decimal("-1500"), MONEY_8, "-$1,500"),
        (Decimal("100000000"), MONEY_8, "############"),
        (Decimal("99999999.5"), MONEY_8, "############"),
        (Decimal("0.5"), USD_2, ".50"),
        (Decimal("99.994"), USD_2, "99.99"),
        (Decimal("99.995"), USD_2, "######"),
        (Decimal("2.5"), Mask(1, grouped=False), "3"),
        (Decimal("-2.5"), Mask(1, grouped=False), "-3"),
        (Decimal("1000000"), GROUPED_6, "########"),
        (Decimal("45"), RUT_PADDED, "         45"),
    ],
)
def test_number_masks(spark, value, mask, expected):
    df = one_col(spark, [value], "decimal(18,3)")
    assert df.select(format_amount(F.col("x"), mask)).first()[0] == expected


def test_number_mask_null_and_separators(spark):
    df = one_col(spark, [None, Decimal("1234567.25")], "decimal(18,2)")
    got = [r[0] for r in df.select(format_amount(F.col("x"), Mask(11, decimals=2), group_mark=".", decimal_mark=",")).collect()]
    assert got == [None, "1.234.567,25"]


def test_rounding_is_exact_decimal_half_away(spark):
    df = spark.createDataFrame([(Decimal("50"),)], "s decimal(18,0)")
    assert df.select(F.round(F.col("s") * F.lit(Decimal("1.15")))).first()[0] == Decimal("58")


def test_exact_mean_does_not_round_twice(spark):
    rows = [(Decimal(1),)] * 49999 + [(Decimal(0),)] * 50001
    df = spark.createDataFrame(rows, "x decimal(18,0)")
    assert df.agg(F.round(exact_mean(F.col("x")))).first()[0] == 0


def test_plain_decimal_text(spark):
    df = one_col(spark, [Decimal("5.00"), Decimal("2.50"), Decimal("10.25"), Decimal("0.00")], "decimal(18,2)")
    assert [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()] == ["5", "2.5", "10.25", "0"]


def test_spanish_day_month(spark):
    df = one_col(spark, [dt.date(2000, 3, 5), dt.date(2001, 9, 30)], "date")
    got = [r[0] for r in df.select(day_month_spanish(F.col("x"))).collect()]
    assert got == ["05 de Marzo     ", "30 de Septiembre"]


def test_tenure_counts_leap_day_to_month_end(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2021, 2, 27)), (dt.date(2020, 2, 29), dt.date(2021, 2, 28))], "d date, now date")
    assert [r[0] for r in df.select(whole_years_between(F.col("now"), F.col("d"))).collect()] == [0, 1]


def test_days_late_truncates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 5, 2, 23), dt.datetime(2024, 5, 3, 1)), (dt.datetime(2024, 5, 2, 23), dt.datetime(2024, 6, 1, 22, 27))],
        "due timestamp_ntz, back timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between(F.col("due"), F.col("back"))).collect()] == [0, 29]


def test_parse_number_fails_on_text(spark):
    from bizreport.functions import parse_number

    df = one_col(spark, ["1200", None, "2.5"], "string")
    assert [r[0] for r in df.select(parse_number(F.col("x"))).collect()] == [Decimal("1200"), None, Decimal("2.5")]
    with pytest.raises(Exception, match="not a number"):
        one_col(spark, ["12a"], "string").select(parse_number(F.col("x"))).collect()


def test_month_and_year_ranges_are_half_open(spark):
    from bizreport.functions import in_month, in_year

    days = [dt.date(2024, 11, 30), dt.date(2024, 12, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1), None]
    df = one_col(spark, days, "date")
    dec = [r[0] for r in df.filter(in_month(F.col("x"), 2024, 12)).collect()]
    assert dec == [dt.date(2024, 12, 1), dt.date(2024, 12, 31)]
    assert df.filter(in_year(F.col("x"), 2024)).count() == 3
    ts = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59, 59),), (dt.datetime(2025, 1, 1),)], "x timestamp_ntz")
    assert ts.filter(in_year(F.col("x"), 2024, ts.schema["x"].dataType)).count() == 1
