"""Billing reports and table jobs over invoices, customers and products.

Invoices (``factura``) are the large, growing table: about one customer in
ten thousand holds a tenth of them, and about 1% of rows are loaded twice.
Reports therefore deduplicate on the invoice number (copies share it) after
the period filter, and per-customer work is pre-aggregated on
(customer, invoice) so the hot customer is spread over many tasks first.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from bizreport.functions import day_month_spanish, email_domain, format_amount, in_year, title_case
from bizreport.functions.numbers import MONEY, MONEY_8, USD_2
from bizreport.operators import number_new, number_rows
from bizreport.plans import AS_OF
from bizreport.sources import TableStore, read_table
from bizreport.sources.schemas import BILLING

NS = "billing"


# ---------------------------------------------------------------------------
# Invoice analysis
# ---------------------------------------------------------------------------
def invoice_analysis(factura: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Last year's invoices, one row per invoice number, newest first.

    Spanish issue date, customer ID zero-padded to 10, currency amounts,
    an amount category (0..50,000 Bajo, 50,001..100,000 Medio, anything else
    Alto) and the payment form by pay code (other codes are cheques).
    """
    year = as_of.year - 1
    # Rows sharing an invoice number are exact copies, so a hash distinct
    # over the row removes them without sorting.
    f = factura.filter(in_year(F.col("fecha"), year)).distinct()
    total = F.col("total")
    category = (
        F.when(total.between(0, 50000), "Bajo").when(total.between(50001, 100000), "Medio").otherwise("Alto")
    )
    code = F.col("codpago")
    payment = (
        F.when(code == 1, "EFECTIVO").when(code == 2, "TARJETA DEBITO").when(code == 3, "TARJETA CREDITO")
        .otherwise("CHEQUE")
    )
    return (
        f.orderBy(F.col("fecha").desc_nulls_first(), F.col("neto").desc_nulls_first())
        .select(
            "numfactura",
            day_month_spanish(F.col("fecha")).alias("fecha_emision"),
            F.lpad("rutcliente", 10, "0").alias("rut_cliente"),
            format_amount(F.col("neto"), MONEY_8).alias("monto_neto"),
            format_amount(F.col("iva"), MONEY_8).alias("monto_iva"),
            format_amount(total, MONEY_8).alias("total_factura"),
            category.alias("categoria_monto"),
            payment.alias("forma_pago"),
        )
    )


def invoice_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_analysis(read_table(spark, folder, "factura"))


# ---------------------------------------------------------------------------
# Credit status
# ---------------------------------------------------------------------------
def credit_status(cliente: DataFrame) -> DataFrame:
    """Active customers (state exactly ``A``) with a credit line, by credit use.

    Balance/credit below 0.5 is Bueno (showing the unused credit), 0.5 to 0.8
    Regular (showing the balance), anything else -- a NULL balance included --
    Crítico.  Also the padded ID, title-cased name, phone and district with
    fallbacks, and the e-mail domain.  Ordered by the raw name.
    """
    c = cliente.filter((F.col("estado") == "A") & (F.col("credito") > 0))
    saldo, credito = F.col("saldo"), F.col("credito")
    ratio = F.try_divide(saldo, credito)
    status = (
        F.when(ratio < F.lit(Decimal("0.5")), F.concat(F.lit("Bueno ("), format_amount(credito - saldo, MONEY), F.lit(")")))
        .when(ratio.between(F.lit(Decimal("0.5")), F.lit(Decimal("0.8"))), F.concat(F.lit("Regular ("), format_amount(saldo, MONEY), F.lit(")")))
        .otherwise(F.lit("Crítico"))
    )
    return (
        c.orderBy(F.col("nombre").asc_nulls_last())
        .select(
            F.lpad("rutcliente", 14, "*").alias("rut"),
            title_case(F.col("nombre")).alias("cliente"),
            F.coalesce(F.col("telefono").cast("string"), F.lit("Sin teléfono")).alias("telefono"),
            F.coalesce(F.col("codcomuna").cast("string"), F.lit("Sin comuna")).alias("comuna"),
            "estado",
            status.alias("estado_credito"),
            email_domain(F.col("mail"), "Correo no registrado").alias("dominio_correo"),
        )
    )


def credit_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_status(read_table(spark, folder, "cliente"))


# ---------------------------------------------------------------------------
# Stock alerts
# ---------------------------------------------------------------------------
def stock_alerts(
    producto: DataFrame,
    fx_rate: Decimal = Decimal("950"),
    low: int = 40,
    high: int = 60,
    *,
    text: str = "zapato",
    origin: str = "i",
) -> DataFrame:
    """Imported products whose description contains ``text`` (any case).

    USD cost and its peso value at ``fx_rate``, stock, an alert against the
    ``low``/``high`` thresholds, and a 10% discount price when stock exceeds
    80.  Ordered by product code, descending.
    """
    p = producto.filter(F.upper(F.col("descripcion")).contains(text.upper()) & (F.col("procedencia") == origin))
    usd, stock = F.col("valorcompradolar"), F.col("totalstock")
    pesos = F.round(usd * F.lit(Decimal(fx_rate)))
    alert = (
        F.when(stock.isNull(), "Sin datos")
        .when(stock < low, "¡ ALERTA stock muy bajo!")
        .when(stock.between(low, high), "¡Reabastecer pronto!")
        .otherwise("OK")
    )
    offer = F.when(stock > 80, format_amount(F.round(F.col("vunitario") * F.lit(Decimal("0.9"))), MONEY)).otherwise("N/A")
    return (
        p.orderBy(F.col("codproducto").desc_nulls_first())
        .select(
            F.col("codproducto").alias("id"),
            "descripcion",
            F.coalesce(format_amount(usd, USD_2, suffix=" USD"), F.lit("Sin registro")).alias("compra_usd"),
            F.when(usd.isNull(), "Sin registro").otherwise(format_amount(pesos, MONEY, suffix=" PESOS")).alias("usd_convertido"),
            stock.alias("stock"),
            alert.alias("alerta_stock"),
            offer.alias("precio_oferta"),
        )
    )


def stock_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stock_alerts(read_table(spark, folder, "producto"))


# ---------------------------------------------------------------------------
# Largest invoice per customer
# ---------------------------------------------------------------------------
def largest_invoice_per_customer(factura: DataFrame) -> DataFrame:
    """Each customer's largest invoice and its number of distinct invoices.

    Ties and NULLs follow the report order "total descending with NULL
    totals first, then invoice number descending".  Customers are compared
    as stored text.  Copies are removed by grouping on (customer, invoice),
    which spreads a hot customer over many tasks; the per-customer pick is a
    max over an ordered struct, so it is combined map-side before the second
    shuffle.
    """
    per_invoice = (
        factura.filter(F.col("rutcliente").isNotNull())
        .groupBy("rutcliente", "numfactura")
        .agg(F.first("total").alias("total"))
    )
    best = per_invoice.groupBy("rutcliente").agg(
        F.max(F.struct(F.col("total").isNull().alias("null_total"), "total", "numfactura")).alias("best"),
        F.count(F.lit(1)).alias("n_facturas"),
    )
    return best.select(
        "rutcliente",
        F.col("best.numfactura").alias("numfactura"),
        F.col("best.total").alias("total"),
        "n_facturas",
    )


def largest_invoice_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return largest_invoice_per_customer(read_table(spark, folder, "factura"))


LARGEST_INVOICE_PER_CUSTOMER_SQL = """
WITH f AS (SELECT DISTINCT rutcliente, numfactura, total FROM factura WHERE rutcliente IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY rutcliente ORDER BY total DESC NULLS FIRST, numfactura DESC) AS rn,
         count(*) OVER (PARTITION BY rutcliente) AS n_facturas
  FROM f
)
SELECT rutcliente, numfactura, total, n_facturas FROM r WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Billing statement per customer
# ---------------------------------------------------------------------------
def _clean_rut() -> "F.Column":
    """The customer ID without dots and spaces and with an upper-case K; NULL when nothing is left."""
    return F.nullif(F.translate("rutcliente", "k. ", "K"), F.lit(""))


def customer_billing_statement(factura: DataFrame, cliente: DataFrame) -> DataFrame:
    """Invoices, amount billed and first and last issue date per customer ID.

    IDs are compared however they are written; those of either table count.
    Both tables go into one aggregation, so there is no join to skew on a
    customer with many invoices.  Invoices without an ID are left out; see
    ``invoices_without_customer``.
    """
    invoices = factura.select(_clean_rut().alias("rut"), "numfactura", "total", "fecha").distinct()
    known = cliente.select(_clean_rut().alias("rut"), F.lit(True).alias("known"))
    rows = invoices.unionByName(known, allowMissingColumns=True).filter(F.col("rut").isNotNull())
    return rows.groupBy("rut").agg(
        F.coalesce(F.max("known"), F.lit(False)).alias("registrado"),
        F.count("numfactura").alias("n_facturas"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,0)").alias("total_facturado"),
        F.min("fecha").alias("primera_factura"),
        F.max("fecha").alias("ultima_factura"),
    )


def invoices_without_customer(factura: DataFrame) -> DataFrame:
    """Invoices whose customer ID is missing or blank, each once."""
    return factura.filter(_clean_rut().isNull()).dropDuplicates(["numfactura"])


def customer_billing_statement_job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The statement; invoices without a customer go to ``billing.facturas_sin_cliente``."""
    store = store or TableStore(spark)
    factura = read_table(spark, folder, "factura")
    store.replace(invoices_without_customer(factura), NS, "facturas_sin_cliente")
    return customer_billing_statement(factura, read_table(spark, folder, "cliente"))


CUSTOMER_BILLING_STATEMENT_SQL = """
WITH f AS (
  SELECT DISTINCT replace(replace(replace(rutcliente, '.', ''), ' ', ''), 'k', 'K') AS rut, numfactura, total, fecha FROM factura
),
c AS (SELECT DISTINCT replace(replace(replace(rutcliente, '.', ''), ' ', ''), 'k', 'K') AS rut FROM cliente)
SELECT coalesce(c.rut, f.rut) AS rut, bool_or(c.rut IS NOT NULL) AS registrado, count(f.numfactura) AS n_facturas,
  CAST(coalesce(sum(f.total), 0) AS DECIMAL(38,0)) AS total_facturado, min(f.fecha) AS primera_factura, max(f.fecha) AS ultima_factura
FROM f FULL JOIN c ON f.rut = c.rut
WHERE coalesce(c.rut, f.rut) <> '' GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Invoice numbering
# ---------------------------------------------------------------------------
def invoice_numbering(factura: DataFrame, start: int = 1) -> DataFrame:
    """Gap-free numbers for distinct invoices by issue date (NULL last), then number."""
    distinct = factura.select("numfactura", "fecha").distinct()
    order = [F.col("fecha").asc_nulls_last(), F.col("numfactura").asc_nulls_last()]
    return number_rows(distinct, order, "num", start).select("num", "numfactura", "fecha")


def invoice_numbering_job(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_numbering(read_table(spark, folder, "factura"))


INVOICE_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY fecha ASC NULLS LAST, numfactura) AS num, numfactura, fecha
FROM (SELECT DISTINCT numfactura, fecha FROM factura)
"""


# ---------------------------------------------------------------------------
# Loading, clustering and reloading
# ---------------------------------------------------------------------------
def load_billing_tables(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Load raw invoices, customers and products as typed tables.

    Every file is checked against its declared types.  Invoices loaded twice
    are kept once (exact copies); customers and products are stored as read.
    Each table is replaced, so a rerun never appends.  Returns the stored
    invoice table.
    """
    store = store or TableStore(spark)
    tables = {name: read_table(spark, folder, name) for name in BILLING}
    tables["factura"] = tables["factura"].distinct()
    for name in ("cliente", "producto"):
        store.replace(tables[name], NS, name)
    return store.replace(tables["factura"], NS, "factura")


LOAD_BILLING_TABLES_SQL = "SELECT DISTINCT * FROM factura"


def invoice_date_clustering(
    spark: SparkSession, folder: str, store: TableStore | None = None, target_file_bytes: int = 256 * 1024 * 1024
) -> DataFrame:
    """Rewrite all invoices clustered by issue date (NULL last); return the stored copy."""
    store = store or TableStore(spark)
    factura = read_table(spark, folder, "factura")
    size = store.size_of(f"{folder.rstrip('/')}/factura.parquet")
    return store.write_clustered(
        factura, NS, "factura_por_fecha", [F.col("fecha").asc_nulls_last()],
        source_bytes=size, target_file_bytes=target_file_bytes,
    )


INVOICE_DATE_CLUSTERING_SQL = "SELECT * FROM factura"

YEAR_TABLE_SCHEMA = StructType([
    StructField("num", LongType()),
    StructField("numfactura", LongType()),
    StructField("fecha", DateType()),
    StructField("rutcliente", StringType()),
    StructField("total", DecimalType(18, 0)),
])


def invoice_year_reload(
    factura: DataFrame, store: TableStore, as_of: dt.date = AS_OF, table: str = "facturas_anio_anterior"
) -> DataFrame:
    """Empty the fixed-schema year table and reload it with last year's invoices.

    The table is created once with its own schema; each run replaces all
    of its rows by its column list, so repeated or restarted runs leave one
    copy of each invoice.  Rows are numbered 1..n by date, then number.
    """
    store.create_if_absent(NS, table, YEAR_TABLE_SCHEMA)
    year = factura.filter(in_year(F.col("fecha"), as_of.year - 1)).select("numfactura", "fecha", "rutcliente", "total")
    rows = number_rows(
        year.distinct(),
        [F.col("fecha").asc_nulls_last(), F.col("numfactura").asc_nulls_last()],
    )
    return store.truncate_reload(rows, NS, table)


def invoice_year_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_year_reload(read_table(spark, folder, "factura"), TableStore(spark))


INVOICE_YEAR_RELOAD_SQL = """
SELECT row_number() OVER (ORDER BY fecha, numfactura) AS num, numfactura, fecha, rutcliente, total
FROM (SELECT DISTINCT * FROM factura WHERE fecha >= DATE '2025-01-01' AND fecha < DATE '2026-01-01')
"""


CUSTOMER_KEYS = "cliente_clave"


def load_customer_keys(factura: DataFrame, store: TableStore, year: int | None, *, restart: bool = False) -> DataFrame:
    """Add the customers first seen in the invoices of ``year`` (None: those without a date) to ``billing.cliente_clave``.

    New customers get the numbers after the highest stored one, in the order
    of their cleaned RUT; stored ones keep theirs.  A repeated load adds
    nothing.
    """
    dated = F.col("fecha").isNull() if year is None else in_year(F.col("fecha"), year)
    seen = factura.filter(dated).select(_clean_rut().alias("rut"))
    if restart:
        empty = seen.limit(0).select(F.lit(0).cast("long").alias("id_cliente"), "rut", F.lit(0).cast("long").alias("anio_alta"))
        store.grow(empty, NS, CUSTOMER_KEYS, "anio_alta", restart=True)
    new = number_new(seen, store.table(NS, CUSTOMER_KEYS), "rut", "id_cliente")
    added = new.select("id_cliente", "rut", F.lit(year).cast("long").alias("anio_alta"))
    return store.grow(added, NS, CUSTOMER_KEYS, "anio_alta", whole_parts=False)


def customer_key_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Build the customer dimension anew, one load per invoice year and a last one for invoices without a date."""
    store = store or TableStore(spark)
    factura = read_table(spark, folder, "factura")
    years = sorted(r[0] for r in factura.select(F.year("fecha")).distinct().collect() if r[0] is not None)
    for i, year in enumerate([*years, None]):
        loaded = load_customer_keys(factura, store, year, restart=i == 0)
    return loaded


CUSTOMER_KEY_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY anio ASC NULLS LAST, rut) AS id_cliente, rut, anio AS anio_alta
FROM (
  SELECT replace(replace(replace(rutcliente, '.', ''), ' ', ''), 'k', 'K') AS rut, min(year(fecha)) AS anio
  FROM factura GROUP BY 1
) WHERE rut <> ''
"""


def invoice_quarantine(
    spark: SparkSession, folder: str, store: TableStore | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Split the distinct invoices into sound ones and ones with problems; return one row per invoice and problem.

    Sound invoices are stored unchanged as ``billing.factura_valida``, the
    others with the list of their problems as ``billing.factura_observada``:
    ``fecha`` (no date, or one after ``as_of``), ``total`` (missing, or not
    net plus tax) and ``cliente`` (a RUT that no customer has, however it is
    written).  A rerun replaces both tables.
    """
    store = store or TableStore(spark)
    factura, cliente = (read_table(spark, folder, t) for t in ("factura", "cliente"))
    known = cliente.select(_clean_rut().alias("_rut"), F.lit(True).alias("_known")).filter("_rut IS NOT NULL").distinct()
    total, date = F.col("total"), F.col("fecha")
    checks = {
        "fecha": date.isNull() | (date > F.lit(as_of)),
        "total": total.isNull() | (total != F.col("neto") + F.col("iva")),
        "cliente": F.col("_known").isNull(),
    }
    problems = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    once = factura.dropDuplicates(["numfactura"]).withColumn("_rut", _clean_rut()).join(known, "_rut", "left")
    checked = store.replace(once.select(*factura.columns, problems.alias("problemas")), NS, "factura_revisada")
    store.replace(checked.filter(F.size("problemas") == 0).drop("problemas"), NS, "factura_valida")
    held = store.replace(checked.filter(F.size("problemas") > 0), NS, "factura_observada")
    return held.select("numfactura", F.explode("problemas").alias("problema"))


INVOICE_QUARANTINE_SQL = """
WITH f AS (SELECT DISTINCT * FROM factura),
k AS (SELECT DISTINCT replace(replace(replace(rutcliente, '.', ''), ' ', ''), 'k', 'K') AS rut FROM cliente)
SELECT numfactura, 'fecha' AS problema FROM f WHERE fecha IS NULL OR fecha > DATE '2026-12-15'
UNION ALL SELECT numfactura, 'total' FROM f WHERE total IS NULL OR total <> neto + iva
UNION ALL SELECT numfactura, 'cliente' FROM f
WHERE rutcliente IS NULL OR replace(replace(replace(rutcliente, '.', ''), ' ', ''), 'k', 'K') NOT IN (SELECT rut FROM k)
"""


def billing_report_set(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = AS_OF,
    fx_rate: Decimal = Decimal("950"),
    low: int = 40,
    high: int = 60,
    store: TableStore | None = None,
) -> DataFrame:
    """Run the three billing reports with one parameter set and publish them.

    Each report is stored as a table in the billing namespace and published
    under a view name for consumers.  Returns one row per report: its name,
    the published view and its row count (read from the stored table).
    """
    store = store or TableStore(spark)
    reports = {
        "informe_facturas": invoice_analysis(read_table(spark, folder, "factura"), as_of),
        "informe_credito": credit_status(read_table(spark, folder, "cliente")),
        "informe_stock": stock_alerts(read_table(spark, folder, "producto"), fx_rate, low, high),
    }
    summaries = []
    for name, df in reports.items():
        stored = store.replace(df, NS, name)
        view = store.alias(f"v_{name}", f"{NS}.{name}")
        summaries.append(stored.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("informe"), F.lit(view).alias("vista"), "filas"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
