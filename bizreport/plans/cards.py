"""Credit-card customer reports: recent enrolments and top credit limits.

The credit-limit report takes ``cliente`` (numrun, dvrun, fecha_nacimiento)
and ``tarjeta_cliente`` (numrun, cupo_disp_compra, fecha_solic_tarjeta).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreport.functions import concat_text, format_amount, in_year, title_case, whole_years_between
from bizreport.functions.numbers import GROUPED, GROUPED_6, RUT_PADDED, Mask
from bizreport.sources import read_table

YEAR_PADDED = Mask(4, grouped=False, padded=True)


def _rut(numrun: str, dv: str):
    return concat_text(format_amount(F.col(numrun), RUT_PADDED), "-", F.col(dv))


def recent_enrolments(
    cliente: DataFrame,
    *,
    customer_type: str = "TRABAJADORES DEPENDIENTES",
    occupations: tuple[str, ...] = ("CONTADOR", "VENDEDOR"),
) -> DataFrame:
    """Customers of one type and occupation enrolled after the mean enrolment year.

    The mean is the rounded mean enrolment year over *all* customers, an
    uncorrelated aggregate that Spark computes once as a scalar subquery.
    Type and occupation are compared case-insensitively.  Ordered by ID.
    """
    year = F.year("fecha_inscripcion")
    mean_year = cliente.agg(F.round(F.avg(year.cast("decimal(28,10)"))).cast("long").alias("m")).scalar()
    chosen = (F.upper("nombre_tipo_cliente") == customer_type.upper()) & F.upper("nombre_prof_ofic").isin(*[o.upper() for o in occupations])
    joined = cliente.filter((year > mean_year) & chosen)
    return joined.select(
        _rut("numrun", "dvrun").alias("rut_cliente"),
        concat_text(title_case(F.col("pnombre")), " ", title_case(F.col("appaterno"))).alias("nombre_completo"),
        title_case(F.col("nombre_prof_ofic")).alias("profesion_oficio"),
        F.upper("nombre_tipo_cliente").alias("tipo_cliente"),
        F.date_format("fecha_inscripcion", "yyyy").alias("anio_inscripcion"),
        format_amount(mean_year, YEAR_PADDED).alias("promedio_anios"),
        "numrun",
    ).orderBy(F.col("numrun").asc_nulls_last()).drop("numrun")


def recent_enrolments_job(spark: SparkSession, folder: str) -> DataFrame:
    return recent_enrolments(read_table(spark, folder, "cliente_inscrito"))


def top_credit_limits(cliente: DataFrame, tarjeta_cliente: DataFrame, as_of: dt.date) -> DataFrame:
    """Every card whose available limit reaches last year's largest requested limit.

    M is the maximum limit among cards requested in the year before
    ``as_of`` (a scalar subquery, computed once); cards of any year with a
    limit >= M are listed with the holder's RUT and age.  No card last year
    means no rows.  The maximum prints with a six-digit format, so it shows
    ``#`` from 1,000,000 up.  Ordered by age.
    """
    cards = tarjeta_cliente
    date_type = cards.schema["fecha_solic_tarjeta"].dataType
    limit = F.col("cupo_disp_compra")
    last_year = cards.filter(in_year(F.col("fecha_solic_tarjeta"), as_of.year - 1, date_type))
    m = last_year.agg(F.max(limit).alias("m")).scalar()
    chosen = cards.filter(limit >= m).join(cliente, "numrun")
    age = whole_years_between(F.lit(as_of), F.col("fecha_nacimiento"))
    return chosen.select(
        F.concat(F.lit("RUT:"), _rut("numrun", "dvrun")).alias("rut_cliente"),
        age.alias("edad"),
        F.concat(F.lit("$"), format_amount(limit, GROUPED)).alias("cupo_disponible"),
        F.concat(F.lit("$"), format_amount(m, GROUPED_6)).alias("max_cupo_anio_anterior"),
        F.lit(as_of.year - 1).cast("long").alias("anio_comparacion"),
    ).orderBy(F.col("edad").asc_nulls_last())
