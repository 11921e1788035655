"""Long IDs, single rounding, and results that do not depend on the session's time zone."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizreport.functions import concat_text, format_amount, whole_days_between
from bizreport.functions.numbers import GROUPED, MONEY, RUT_PADDED
from bizreport.operators.profile import profile_columns
from bizreport.plans import rentals


@pytest.fixture()
def santiago(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("mask, text", [(GROUPED, "1,150,000,000"), (MONEY, "$1,150,000,000"), (RUT_PADDED, "1,150,000,000")])
def test_open_formats_print_any_size(spark, mask, text):
    one = spark.range(1).select(format_amount(F.lit(Decimal(1_150_000_000)), mask).alias("t"))
    assert one.first().t == text


def test_missing_check_digit_keeps_the_dash(spark):
    assert spark.range(1).select(concat_text(F.lit("123"), "-", F.lit(None).cast("string")).alias("t")).first().t == "123-"


def test_ratio_of_means_is_rounded_once(spark):
    types = spark.createDataFrame([(1, "casa"), (2, "depto")], "id_tipo_propiedad int, desc_tipo_propiedad string")
    rows = [(1, 1, Decimal(10_004_999_998), Decimal(10_000_000)), (2, 2, Decimal(20_011), Decimal(10)), (3, 2, None, None)]
    homes = spark.createDataFrame(rows, "nro_propiedad int, id_tipo_propiedad int, valor_arriendo decimal(18,0), superficie decimal(18,0)")
    got = {r.tipo_propiedad: int(r.razon_arriendo_m2) for r in rentals.rent_per_area(homes, types).collect()}
    assert got == {"depto": 2001}  # casa: 1000.4999998 is 1000, which is not above 1000


def test_days_late_across_a_clock_change(santiago):
    row = santiago.sql("SELECT TIMESTAMP_NTZ'2024-09-07 23:30:00' a, TIMESTAMP_NTZ'2024-09-08 23:15:00' b, TIMESTAMP_NTZ'2024-09-09 23:30:00' c")
    assert tuple(row.select(whole_days_between(F.col("a"), F.col("b")), whole_days_between(F.col("a"), F.col("c"))).first()) == (0, 2)


def test_profile_prints_stored_times(santiago):
    times = santiago.sql("SELECT TIMESTAMP_NTZ'2024-09-08 00:30:00' t UNION ALL SELECT TIMESTAMP_NTZ'2024-09-09 01:00:00.5'")
    row = profile_columns(times).first()
    assert (row.minimo, row.maximo) == ("2024-09-08 00:30:00", "2024-09-09 01:00:00.500000")
