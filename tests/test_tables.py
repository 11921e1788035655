"""Writes: replace, reload, versions, views, aliases, layouts and the plans they give."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizreport.plans import billing, library
from bizreport.sources import TableStore, read_declared
from bizreport.sources.readers import SchemaMismatch
from bizreport.sources.schemas import SCHEMAS
from tests.conftest import data_dir


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR")))


def test_loads_replace_not_append(spark, store):
    path = data_dir("sf0.001")
    first = billing.load_billing_tables(spark, path, store).count()
    second = billing.load_billing_tables(spark, path, store).count()
    assert first == second == store.table("billing", "factura").count()


def test_reload_keeps_schema_and_one_copy(spark, store):
    factura = billing.read_table(spark, data_dir("sf0.001"), "factura")
    a = billing.invoice_year_reload(factura, store).count()
    b = billing.invoice_year_reload(factura, store)
    assert b.count() == a
    assert b.columns == ["num", "numfactura", "fecha", "rutcliente", "total"]
    nums = sorted(r.num for r in b.collect())
    assert nums == list(range(1, a + 1))


def test_reload_with_no_rows_empties_table(spark, store):
    import datetime as dt

    factura = billing.read_table(spark, data_dir("sf0.001"), "factura")
    billing.invoice_year_reload(factura, store)
    assert billing.invoice_year_reload(factura, store, as_of=dt.date(1990, 1, 1)).count() == 0


def test_schema_mismatch_fails(spark):
    with pytest.raises(SchemaMismatch):
        read_declared(spark, os.path.join(data_dir("sf0.001"), "factura.parquet"), SCHEMAS["cliente"])


def test_alias_shows_current_rows(spark, store):
    path = data_dir("sf0.001")
    library.library_aliases(spark, path, store)
    assert spark.table("library.s_prestamo").count() == spark.read.parquet(os.path.join(path, "prestamo.parquet")).count()
    assert spark.newSession().table("library.s_libro").count() == spark.read.parquet(os.path.join(path, "libro.parquet")).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_scan(spark):
    plan = _plan(billing.invoice_analysis_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2025-01-01), LessThan(fecha,2026-01-01)]" in plan


def test_replace_keeps_earlier_files_and_switches_readers(spark, store):
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "x")
    store.replace(a, "demo", "t")
    first_files = store.table("demo", "t").inputFiles()
    assert store.replace(b, "demo", "t").count() == 5
    assert all(os.path.exists(f.removeprefix("file:")) for f in first_files)
    assert store.replace(spark.range(2).selectExpr("'a' AS y"), "demo", "t").columns == ["y"]


def test_reload_after_stop_part_way_leaves_one_copy(spark, store):
    factura = billing.read_table(spark, data_dir("sf0.001"), "factura")
    n = billing.invoice_year_reload(factura, store).count()
    # A stopped run leaves an uncommitted version folder with some rows and no _SUCCESS marker.
    _, partial = store._next_location("billing", "facturas_anio_anterior")
    store.table("billing", "facturas_anio_anterior").limit(5).write.parquet(partial)
    os.remove(os.path.join(partial.removeprefix("file:"), "_SUCCESS"))
    assert store.table("billing", "facturas_anio_anterior").count() == n
    assert billing.invoice_year_reload(factura, store).count() == n


def test_views_publish_alias_and_drop(spark, store):
    view = store.publish_view(spark.range(4), "demo_view")
    alias = store.alias("demo_alias", view)
    assert spark.newSession().table(alias).count() == 4
    store.publish_view(spark.range(6), "demo_view")
    assert spark.table(alias).count() == 6
    assert store.drop_view("demo_alias") and not store.drop_view("demo_alias")


def test_view_takes_names_and_numbers_only(store):
    with pytest.raises(ValueError, match="not a plain identifier"):
        store.define_view("demo", "v", "SELECT * FROM {t}", t="x; DROP TABLE y")


def test_profile_stores_planner_statistics(spark, store):
    path = data_dir("sf0.001")
    profile = {r.columna: r for r in library.loan_table_profile(spark, path, store).collect()}
    rows = spark.read.parquet(os.path.join(path, "prestamo.parquet")).count()
    assert profile["prestamoid"].n_filas == rows
    stats = spark.sql("DESCRIBE EXTENDED library.prestamo_fuente").filter("col_name = 'Statistics'").first()
    assert stats is not None and f"{rows} rows" in stats.data_type
    col = {r.info_name: r.info_value for r in spark.sql("DESCRIBE EXTENDED library.prestamo_fuente fecha_termino").collect()}
    assert col["max"] is not None and col["num_nulls"] is not None


def test_uncommitted_version_is_not_readable(spark, store):
    v1 = store.write_version(spark.range(3), "demo", "versions")
    _, partial = store._next_location("demo", "versions")
    spark.range(1).write.parquet(partial)
    # Simulates a write that stopped before its commit marker was written.
    os.remove(os.path.join(partial.removeprefix("file:"), "_SUCCESS"))
    assert store.versions("demo", "versions") == [v1]
    assert store.read_version("demo", "versions").count() == 3
    with pytest.raises(FileNotFoundError):
        store.read_version("demo", "versions", "v0")


def test_two_writers_leave_the_rows_of_one(spark, store):
    with ThreadPoolExecutor(2) as pool:
        for _ in range(3):
            sizes = [1000, 2000]
            results = list(pool.map(lambda n: store.replace(spark.range(n), "writers", "both").count(), sizes))
            assert results == sizes
            assert store.table("writers", "both").count() in sizes


def test_managed_tables_keep_their_files(spark, store):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned")
    spark.range(5).write.mode("overwrite").saveAsTable("owned.libro")
    for publish in (
        lambda: store.replace(spark.range(1), "owned", "libro"),
        lambda: store.register_external("owned", "libro", f'{data_dir("sf0.001")}/libro.parquet'),
    ):
        with pytest.raises(ValueError, match="managed"):
            publish()
    assert spark.table("owned.libro").count() == 5


def test_invoices_without_customer_complete_the_statement(spark, store):
    path = data_dir("odd")
    invoices = billing.read_table(spark, path, "factura")
    rows = billing.customer_billing_statement_job(spark, path, store).agg(F.sum("n_facturas")).first()[0]
    aside = store.table("billing", "facturas_sin_cliente")
    assert rows + aside.count() == invoices.select("numfactura").distinct().count()


def test_customers_keep_their_numbers(spark, store):
    row = lambda n, rut, year: (n, year and dt.date(year, 2, 1), rut, Decimal(1), Decimal(0), Decimal(1), 1)
    made = lambda *rows: spark.createDataFrame([row(*r) for r in rows], billing.read_table(spark, data_dir("odd"), "factura").schema)
    early = made((1, "9.000-k", 2024), (2, " 10-1", 2024), (3, None, 2024), (4, " . ", 2024))
    billing.load_customer_keys(early, store, 2024, restart=True)
    both = early.union(made((5, "9000-K", 2025), (6, "1-1", 2025), (7, "8-8", None), (8, "0-0", 2024)))
    for year in (2025, 2025, None, None, 2024, 2024):  # repeated loads add nothing; a late invoice adds its customer
        got = billing.load_customer_keys(both, store, year)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "10-1", 2024), (2, "9000-K", 2024), (3, "1-1", 2025), (4, "8-8", None), (5, "0-0", 2024)]


def test_quarantine_splits_the_invoices(spark, store):
    path = data_dir("odd")
    billing.invoice_quarantine(spark, path, store)
    invoices = billing.read_table(spark, path, "factura").distinct()
    sound, held = store.table("billing", "factura_valida"), store.table("billing", "factura_observada")
    assert sound.exceptAll(invoices).count() == 0 and sound.count() + held.count() == invoices.count()
    assert held.join(sound, "numfactura").count() == 0


@pytest.mark.parametrize("odd", ["id_profesional", "sueldo"])
def test_one_bad_file_of_a_folder_is_refused(spark, tmp_path, odd):
    rows = billing.read_table(spark, data_dir("odd"), "profesional").limit(20)
    path = f"{tmp_path}/profesional.parquet"
    rows.repartition(5).write.parquet(path)
    assert billing.read_table(spark, str(tmp_path), "profesional").count() == 20
    bad = rows.drop(odd) if odd == "sueldo" else rows.withColumn(odd, F.col(odd).cast("string"))
    bad.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=odd):
        billing.read_table(spark, str(tmp_path), "profesional")


def test_jobs_name_the_same_things_at_once(spark, store):
    store.replace(spark.range(3), "billing", "shared")
    with ThreadPoolExecutor(4) as pool:
        for k in range(8):
            names = list(pool.map(lambda _: store.alias(f"syn_shared_{k}", "billing.shared"), range(4)))
            assert {spark.table(n).count() for n in names} == {3}
