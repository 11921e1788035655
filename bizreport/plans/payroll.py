"""Payroll reports and jobs: roster, cashier sales, benefits, bonus load, raise view.

A worker's dependants and marital statuses, and a ticket's commissions, lie in
list columns of ``trabajador`` and ``tickets_concierto``.  They are counted,
summed and filtered inside the row; no list is unfolded into rows to be
aggregated again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from bizreport.functions import (
    concat_text,
    format_amount,
    list_count,
    list_sum,
    parse_number,
    title_case,
    whole_years_between,
)
from bizreport.functions.numbers import GROUPED, MONEY, RUT_PADDED, Mask
from bizreport.operators import Band, band_join, number_rows, top_row_per_group
from bizreport.sources import TableStore, read_table

NS = "payroll"
AS_OF = dt.date(2026, 12, 15)
CASHIER = "CAJERO"
PADDED_7 = Mask(7, padded=True, bounded=False)
PADDED_4 = Mask(4, padded=True, bounded=False)


def _rut_padded():
    return concat_text(format_amount(F.col("numrut"), RUT_PADDED), "-", F.col("dvrut"))


def worker_roster(trabajador: DataFrame, comuna: DataFrame, low: int = 650000, high: int = 3000000) -> DataFrame:
    """Workers earning ``low`` to ``high``: padded RUT, title-cased name and city.

    Ordered by city descending, then by numeric salary.
    """
    joined = trabajador.filter(F.col("sueldo_base").between(low, high)).join(comuna, "cod_comuna")
    name = concat_text(F.col("nombre"), " ", F.col("appaterno"), " ", F.col("apmaterno"))
    return (
        joined.orderBy(title_case(F.col("nom_comuna")).desc_nulls_first(), F.col("sueldo_base").asc_nulls_last())
        .select(
            _rut_padded().alias("rut_trabajador"),
            title_case(name).alias("nombre_completo"),
            F.col("desc_categoria").alias("tipo_trabajador"),
            title_case(F.col("nom_comuna")).alias("ciudad"),
            format_amount(F.round("sueldo_base"), MONEY).alias("sueldo_base"),
        )
    )


def worker_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    return worker_roster(read_table(spark, folder, "trabajador"), read_table(spark, folder, "comuna"))


def cashier_sales(trabajador: DataFrame, tickets: DataFrame, comuna: DataFrame, min_sales: int = 50000) -> DataFrame:
    """Per cashier: tickets, sales and commissions, kept when sales exceed ``min_sales``.

    A ticket counts once per commission paid on it, so one with two
    commissions counts twice, amount included, and one without drops.
    Tickets are summed per seller before workers are joined, so a seller with
    very many tickets is one row by then.  Ordered by the formatted sales
    text, descending.
    """
    paid = F.size("comisiones")
    per_seller = (
        tickets.filter(paid > 0)
        .groupBy("numrut_t")
        .agg(
            F.sum(paid).alias("total_tickets"),
            F.sum(F.col("monto_ticket") * paid).alias("_sales"),
            F.sum(list_sum("comisiones")).alias("_commission"),
        )
        .filter(F.col("_sales") > min_sales)
    )
    cashiers = trabajador.filter(F.col("desc_categoria") == CASHIER)
    named = per_seller.join(cashiers, F.col("numrut_t") == F.col("numrut")).join(comuna, "cod_comuna")
    sales = format_amount(F.col("_sales"), MONEY)
    return named.orderBy(sales.desc_nulls_first()).select(
        _rut_padded().alias("rut_trabajador"),
        title_case(concat_text(F.col("nombre"), " ", F.col("appaterno"))).alias("nombre_trabajador"),
        F.col("total_tickets").cast("long").alias("total_tickets"),
        sales.alias("total_vendido"),
        format_amount(F.col("_commission"), MONEY).alias("comision_total"),
        F.col("desc_categoria").alias("tipo_trabajador"),
        title_case(F.col("nom_comuna")).alias("ciudad_trabajador"),
    )


def cashier_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return cashier_sales(*(read_table(spark, folder, t) for t in ("trabajador", "tickets_concierto", "comuna")))


def worker_benefits(trabajador: DataFrame, as_of: dt.date = AS_OF, *, public_insurer: str = "FONASA") -> DataFrame:
    """Per worker and current marital status: tenure, dependants and bonuses.

    A status is current when it has no end date or ends after ``as_of``.
    Health bonus: 1% of salary for members of the public insurer.  Tenure
    bonus: 10% of salary up to 10 years, 15% beyond.  Two different current
    statuses give two rows; two identical ones give one row that counts the
    dependants twice.  Workers without a current status, an insurer or a
    pension fund are left out.  Ordered by numeric ID.
    """
    ended = lambda s: s["fecter_estcivil"] <= F.lit(as_of)
    current = F.filter("estados_civiles", lambda s: s["desc_estcivil"].isNotNull() & ~F.coalesce(ended(s), F.lit(False)))
    insured = trabajador.filter(F.col("nombre_isapre").isNotNull() & F.col("nombre_afp").isNotNull())
    with_status = insured.withColumn("_current", current).withColumn("_status", F.explode(F.array_distinct("_current")))
    same = F.size(F.filter("_current", lambda s: s.eqNullSafe(F.col("_status"))))
    salary = F.col("sueldo_base")
    tenure = whole_years_between(F.lit(as_of), F.col("fecing"))
    health = F.round(F.when(F.col("nombre_isapre") == public_insurer, salary * F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal(0))))
    seniority = F.round(salary * F.when(tenure <= 10, F.lit(Decimal("0.10"))).otherwise(F.lit(Decimal("0.15"))))
    return (
        with_status.orderBy(F.col("numrut").asc_nulls_last())
        .select(
            _rut_padded().alias("rut_trabajador"),
            title_case(concat_text(F.col("nombre"), " ", F.col("appaterno"))).alias("nombre_trabajador"),
            F.year("fecing").cast("long").alias("anio_ingreso"),
            tenure.alias("anios_antiguedad"),
            (list_count("cargas") * same).cast("long").alias("num_cargas_familiares"),
            "nombre_isapre",
            format_amount(F.round(salary), PADDED_7).alias("sueldo_base"),
            format_amount(health, PADDED_4).alias("bono_fonasa"),
            format_amount(seniority, PADDED_7).alias("bono_antiguedad"),
            "nombre_afp",
            F.col("_status.desc_estcivil").alias("estado_civil"),
        )
    )


def worker_benefits_job(spark: SparkSession, folder: str) -> DataFrame:
    return worker_benefits(read_table(spark, folder, "trabajador"))


# ---------------------------------------------------------------------------
# Bonus table: empty and reload
# ---------------------------------------------------------------------------
DEFAULT_TENURE_BANDS = (Band(0, 5, Decimal("5")), Band(6, 10, Decimal("10")), Band(11, 20, Decimal("15")))
BONUS_TABLE = "detalle_bonificaciones_trabajador"
BONUS_SCHEMA = StructType(
    [StructField("num", LongType())]
    + [
        StructField(c, StringType())
        for c in (
            "rut", "nombre_trabajador", "sueldo_base", "num_ticket", "direccion", "sistema_salud", "monto",
            "bonif_x_ticket", "simulacion_x_ticket", "simulacion_antiguedad",
        )
    ]
)
NO_INFO = "No hay info"


def bonus_rows(
    spark: SparkSession,
    trabajador: DataFrame,
    tickets: DataFrame,
    comuna: DataFrame,
    as_of: dt.date = AS_OF,
    *,
    max_age: int = 50,
    min_deduction: Decimal = Decimal("4"),
    tenure_bands: Sequence[Band] | DataFrame = DEFAULT_TENURE_BANDS,
) -> DataFrame:
    """Bonus rows for workers under ``max_age`` whose pension or health deduction exceeds 4%.

    Each worker's largest ticket (ties to the higher ticket number; a NULL
    amount ranks first) earns 0 up to 50,000, 5% up to 100,000, 7% above; no
    ticket earns 0.  The tenure band (closed ranges, joined, so a worker in
    no band drops and one in two bands appears twice) gives a salary
    simulation; ``tenure_bands`` is a list or a table (low, high, value).
    Rows are numbered 1..n by RUT, then band.
    """
    age = whole_years_between(F.lit(as_of), F.col("fecnac"))
    high = (F.col("porc_descto_afp") > min_deduction) | (F.col("porc_descto_isapre") > min_deduction)
    insured = F.col("nombre_afp").isNotNull() & F.col("nombre_isapre").isNotNull()
    eligible = trabajador.filter((age < max_age) & insured & high).join(comuna, "cod_comuna")
    tickets = tickets.join(eligible.select(F.col("numrut").alias("numrut_t")), "numrut_t", "left_semi")
    # The largest ticket is found per task first, so a seller with very many tickets sends few of them on.
    best = top_row_per_group(
        tickets.drop("comisiones"), ["numrut_t"], [F.col("monto_ticket").desc_nulls_first(), F.col("nro_ticket").desc_nulls_first()]
    )
    with_ticket = eligible.join(best, F.col("numrut") == F.col("numrut_t"), "left")
    banded = band_join(
        spark, with_ticket, whole_years_between(F.lit(as_of), F.col("fecing")), tenure_bands, "_pct", DecimalType(18, 2)
    )
    amount, salary = F.col("monto_ticket"), F.col("sueldo_base")
    bonus = (
        F.when(amount.isNull() | (amount <= 50000), F.lit(Decimal(0)))
        .when(amount <= 100000, amount * F.lit(Decimal("0.05")))
        .otherwise(amount * F.lit(Decimal("0.07")))
    )
    typed = banded.select(
        "numrut", "dvrut", "nombre", "appaterno", "apmaterno", "sueldo_base", "nro_ticket", "monto_ticket", "direccion",
        "nom_comuna", "nombre_afp", "nombre_isapre", "_pct",
    )
    numbered = number_rows(typed, [F.col("numrut").asc_nulls_last(), F.col("_pct").asc_nulls_last()])
    return numbered.select(
        "num",
        concat_text(F.col("numrut").cast("string"), "-", F.col("dvrut")).alias("rut"),
        concat_text(F.col("nombre"), " ", F.col("appaterno"), " ", F.col("apmaterno")).alias("nombre_trabajador"),
        format_amount(salary, GROUPED).alias("sueldo_base"),
        F.coalesce(F.col("nro_ticket").cast("string"), F.lit(NO_INFO)).alias("num_ticket"),
        concat_text(F.col("direccion"), ", ", F.col("nom_comuna")).alias("direccion"),
        concat_text(F.col("nombre_afp"), " / ", F.col("nombre_isapre")).alias("sistema_salud"),
        F.coalesce(F.round(amount).cast("string"), F.lit(NO_INFO)).alias("monto"),
        F.coalesce(F.round(bonus).cast("string"), F.lit(NO_INFO)).alias("bonif_x_ticket"),
        F.coalesce(F.round(salary + bonus).cast("string"), salary.cast("string")).alias("simulacion_x_ticket"),
        F.round(salary * (F.lit(1) + F.col("_pct") / F.lit(100))).cast("string").alias("simulacion_antiguedad"),
    )


def bonus_load(spark: SparkSession, folder: str, store: TableStore | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Empty the fixed-schema bonus table and insert the bonus rows by its column list."""
    store = store or TableStore(spark)
    store.create_if_absent(NS, BONUS_TABLE, BONUS_SCHEMA)
    tables = (read_table(spark, folder, t) for t in ("trabajador", "tickets_concierto", "comuna"))
    return store.truncate_reload(bonus_rows(spark, *tables, as_of), NS, BONUS_TABLE)


def bonus_readback(bonus_table: DataFrame) -> DataFrame:
    """The bonus table by numeric salary + bonus (separators removed) descending, then name."""
    numeric = parse_number(F.translate(F.col("simulacion_x_ticket"), ".,", ""))
    return bonus_table.orderBy(numeric.desc_nulls_first(), F.col("nombre_trabajador").asc_nulls_last())


def bonus_readback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the bonus table and read it back by name."""
    store = TableStore(spark)
    bonus_load(spark, folder, store)
    return bonus_readback(store.table(NS, BONUS_TABLE))


# ---------------------------------------------------------------------------
# Education raise view
# ---------------------------------------------------------------------------
RAISE_VIEW = "v_aumentos_estudios"
EDUCATION_RAISES = """
  SELECT nullif(concat_ws('', numrut, '-', dvrut), '') AS rut,
    concat_ws('', nombre, ' ', appaterno, ' ', apmaterno) AS nombre_completo,
    nivel_educacion,
    trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST(bono AS STRING))) || '%' AS porc_bono,
    format_number(sueldo_base, 0) AS sueldo_actual,
    format_number(round(sueldo_base * (bono / 100)), 0) AS aumento_calculado,
    format_number(round(sueldo_base * (1 + bono / 100)), 0) AS simulacion_sueldo
  FROM (SELECT *, CAST(porc_bono AS DECIMAL(18,2)) AS bono FROM {trabajador})
  WHERE nivel_educacion IS NOT NULL AND (desc_categoria = 'CAJERO' OR array_size(cargas) IN (1, 2))
"""


def education_raises(trabajador: DataFrame) -> DataFrame:
    """Cashiers, or workers with one or two dependants, with their education bonus.

    Workers without a schooling level are left out.
    """
    return trabajador.sparkSession.sql(EDUCATION_RAISES, trabajador=trabajador)


def education_raises_readback(view: DataFrame) -> DataFrame:
    """The raise view by numeric bonus percentage, then name."""
    pct = parse_number(F.replace(F.col("porc_bono"), F.lit("%"), F.lit("")))
    return view.orderBy(pct.asc_nulls_last(), F.col("nombre_completo").asc_nulls_last())


def publish_education_raises(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Define the lasting raise view and its alias, and read it through the alias."""
    store = store or TableStore(spark)
    view = store.define_view(NS, RAISE_VIEW, EDUCATION_RAISES, trabajador=store.register_raw(folder, NS, "trabajador"))
    return spark.table(store.alias("syn_vista_aumentos", view))


def education_raises_readback_job(spark: SparkSession, folder: str) -> DataFrame:
    return education_raises_readback(publish_education_raises(spark, folder))


def payroll_publish(spark: SparkSession, folder: str, store: TableStore | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """The whole payroll job.

    Rebuilds the bonus table (empty and reload), publishes the raise view
    and the aliases consumers use, and reads both back in report order.
    Returns one row per published object with its kind and row count.
    """
    store = store or TableStore(spark)
    loaded = bonus_load(spark, folder, store, as_of)
    store.alias("syn_" + BONUS_TABLE, f"{NS}.{BONUS_TABLE}")
    raises = publish_education_raises(spark, folder, store)
    reads = {
        f"{NS}.{BONUS_TABLE}": ("tabla", bonus_readback(loaded)),
        f"{NS}.syn_vista_aumentos": ("vista", education_raises_readback(raises)),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(n).alias("objeto"), F.lit(k).alias("tipo"), "filas")
        for n, (k, df) in reads.items()
    ]
    return parts[0].unionByName(parts[1])
