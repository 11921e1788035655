"""Rental-company reports: customer income brackets, branch salaries, rent per area.

Inputs follow the rentals schema: ``cliente`` (numrut_cli, dvrut_cli,
nombre_cli, appaterno_cli, apmaterno_cli, celular_cli, renta_cli),
``empleado`` (id_categoria_emp, id_sucursal, sueldo_emp),
``categoria_empleado``, ``sucursal``, ``propiedad`` (nro_propiedad,
id_tipo_propiedad, valor_arriendo, superficie) and ``tipo_propiedad``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreport.functions import concat_text, exact_mean, format_amount
from bizreport.functions.numbers import GROUPED


def income_brackets(cliente: DataFrame, min_income: int = 200000, max_income: int = 1800000) -> DataFrame:
    """Customers with a mobile number whose income lies in [min_income, max_income].

    Formatted ID, full name (a NULL part is empty, so spaces remain), mobile,
    income and bracket (up to 500,000 / 1,000,000 / 1,500,000, else 4).
    Ordered by full name.
    """
    renta = F.col("renta_cli")
    c = cliente.filter(renta.between(min_income, max_income) & F.col("celular_cli").isNotNull())
    name = concat_text(F.col("nombre_cli"), " ", F.col("appaterno_cli"), " ", F.col("apmaterno_cli"))
    bracket = (
        F.when(renta <= 500000, "TRAMO 1").when(renta <= 1000000, "TRAMO 2").when(renta <= 1500000, "TRAMO 3")
        .otherwise("TRAMO 4")
    )
    return (
        c.orderBy(name.asc_nulls_last())
        .select(
            concat_text(format_amount(F.col("numrut_cli"), GROUPED), "-", F.col("dvrut_cli")).alias("rut_formateado"),
            name.alias("nombre_completo"),
            F.col("celular_cli").alias("celular"),
            renta.alias("renta_mensual"),
            bracket.alias("tramo_renta"),
        )
    )


def branch_salaries(
    empleado: DataFrame,
    categoria_empleado: DataFrame,
    sucursal: DataFrame,
    min_avg: int = 900000,
    *,
    group_mark: str = ",",
    decimal_mark: str = ".",
) -> DataFrame:
    """Rounded mean salary per category and branch description, kept when >= ``min_avg``.

    Grouping is by description text, so categories or branches sharing a
    description merge.  The formatted mean uses the given separators and
    the result is ordered by that text, descending (so ``950,000`` comes
    before ``1,200,000``).  Salaries are averaged per (category, branch) code
    pair first, then joined to the two small code tables, then re-averaged
    exactly from sums and counts.
    """
    per_code = empleado.groupBy("id_categoria_emp", "id_sucursal").agg(
        F.sum("sueldo_emp").alias("_s"), F.count("sueldo_emp").alias("_n")
    )
    joined = per_code.join(categoria_empleado, "id_categoria_emp").join(sucursal, "id_sucursal")
    grouped = joined.groupBy("desc_categoria_emp", "desc_sucursal").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("decimal(38,10)") / F.col("_n"))
    rounded = F.round(mean).cast("decimal(18,0)")
    out = grouped.select(
        F.col("desc_categoria_emp").alias("categoria_empleado"),
        F.col("desc_sucursal").alias("sucursal"),
        rounded.alias("promedio_sueldo_raw"),
        format_amount(rounded, GROUPED, group_mark=group_mark, decimal_mark=decimal_mark).alias("sueldo_promedio"),
    ).filter(F.col("promedio_sueldo_raw") >= min_avg)
    return out.orderBy(F.col("sueldo_promedio").desc_nulls_first())


def rent_per_area(propiedad: DataFrame, tipo_propiedad: DataFrame) -> DataFrame:
    """Per property type: count, rounded mean rent and area, and their ratio.

    The ratio is round(mean rent / mean area) -- a ratio of means, not a
    mean of ratios.  Types with ratio above 1,000 are kept; up to 1,500 is
    Económico, up to 2,500 Medio, otherwise Alto.  A type whose mean area is
    0 fails the job (division by zero).  Ordered by ratio, descending.
    """
    joined = propiedad.join(tipo_propiedad, "id_tipo_propiedad")
    rent, size = F.col("valor_arriendo"), F.col("superficie")
    g = joined.groupBy("desc_tipo_propiedad").agg(
        F.count("nro_propiedad").alias("total_propiedades"),
        exact_mean(rent).alias("_rent"), exact_mean(size).alias("_area"),
        F.sum(rent).alias("_rents"), F.count(rent).alias("_n_rents"), F.sum(size).alias("_areas"), F.count(size).alias("_n_areas"),
    )
    # Mean over mean as one fraction of whole sums and counts, so that it is rounded once.
    over = (F.col("_rents") * F.col("_n_areas")).cast("decimal(38,4)")
    under = (F.col("_areas") * F.col("_n_rents")).cast("decimal(38,4)")
    under = F.when(under == 0, F.raise_error(F.concat(F.lit("mean area is 0 for "), F.col("desc_tipo_propiedad")))).otherwise(under)
    g = g.withColumns({"_over": F.abs(over), "_under": F.abs(under), "_sign": F.signum(over) * F.signum(under)})
    ratio = (F.expr("(2 * _over + _under) div (2 * _under)") * F.col("_sign")).cast("decimal(18,0)")
    out = g.select(
        F.col("desc_tipo_propiedad").alias("tipo_propiedad"),
        F.col("total_propiedades").cast("long").alias("total_propiedades"),
        F.round("_rent").cast("decimal(18,0)").alias("promedio_arriendo"),
        F.round("_area").cast("decimal(18,0)").alias("promedio_superficie"),
        ratio.alias("razon_arriendo_m2"),
    ).filter(F.col("razon_arriendo_m2") > 1000)
    r = F.col("razon_arriendo_m2")
    label = F.when(r <= 1500, "Económico").when(r <= 2500, "Medio").otherwise("Alto")
    return out.withColumn("clasificacion", label).orderBy(r.desc_nulls_first())
