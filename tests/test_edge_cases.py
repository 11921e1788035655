"""Reports on small hand-made tables (made up for the tests) with boundary and NULL rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from bizreport.operators import Band
from bizreport.plans import billing, cards, library, rentals
from bizreport.sources.schemas import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def invoice(num, fecha, total, code=1, rut="1-9", neto=D(1)):
    return (num, fecha, rut, neto, D(0), total, code)


def test_invoice_categories_payment_and_year(spark):
    y = dt.date(2025, 6, 1)
    rows = [
        invoice(1, y, D(50000)), invoice(2, y, D(50001), 2), invoice(3, y, D(100001), 3),
        invoice(4, y, D(-1), 9), invoice(5, y, None, None), invoice(5, y, None, None),
        invoice(6, dt.date(2024, 12, 31), D(1)), invoice(7, None, D(1)), invoice(8, dt.date(2026, 1, 1), D(1)),
    ]
    got = {r.numfactura: (r.categoria_monto, r.forma_pago) for r in billing.invoice_analysis(table(spark, "factura", rows)).collect()}
    assert got == {
        1: ("Bajo", "EFECTIVO"), 2: ("Medio", "TARJETA DEBITO"), 3: ("Alto", "TARJETA CREDITO"),
        4: ("Alto", "CHEQUE"), 5: ("Alto", "CHEQUE"),
    }


def test_invoice_formats(spark):
    rows = [(1, dt.date(2025, 3, 5), "12345678901", D(1234567), D(-2), D(123456789), 1)]
    r = billing.invoice_analysis(table(spark, "factura", rows)).first()
    assert (r.fecha_emision, r.rut_cliente, r.monto_neto, r.monto_iva, r.total_factura) == (
        "05 de Marzo     ", "1234567890", "$1,234,567", "-$2", "############"
    )


def test_credit_status_classes(spark):
    def c(rut, saldo, credito, estado="A", mail="a@b.cl"):
        return (rut, "ana-maria o'neil", None, None, estado, saldo, credito, mail)

    rows = [
        c("1", D(49), D(100)), c("2", D(50), D(100)), c("3", D(80), D(100)), c("4", D(81), D(100)),
        c("5", None, D(100)), c("6", D(1), D(0)), c("7", D(1), D(100), " A"), c("8", D(1), D(100), "a"),
        c("9", D(10), D(100), mail="x@"),
    ]
    got = {r.rut.lstrip("*"): (r.estado_credito, r.cliente, r.telefono, r.comuna, r.dominio_correo)
           for r in billing.credit_status(table(spark, "cliente", rows)).collect()}
    assert set(got) == {"1", "2", "3", "4", "5", "9"}
    assert got["1"][0] == "Bueno ($51)"
    assert got["2"][0] == "Regular ($50)"
    assert got["3"][0] == "Regular ($80)"
    assert got["4"][0] == "Crítico" and got["5"][0] == "Crítico"
    assert got["1"][1:] == ("Ana-Maria O'Neil", "Sin teléfono", "Sin comuna", "b.cl")
    assert got["9"][4] == "Correo no registrado"


def test_stock_alert_thresholds(spark):
    def p(code, stock, usd=D("0.5"), origin="i", text="ZAPATO x"):
        return (code, text, usd, stock, D(1000), origin)

    rows = [p(1, None), p(2, 39), p(3, 40), p(4, 60), p(5, 61), p(6, 81, None), p(7, 80, origin=" i"), p(8, 1, text="zapatilla")]
    got = {r.id: (r.alerta_stock, r.precio_oferta, r.compra_usd, r.usd_convertido)
           for r in billing.stock_alerts(table(spark, "producto", rows)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert got[1][0] == "Sin datos" and got[2][0] == "¡ ALERTA stock muy bajo!"
    assert got[3][0] == got[4][0] == "¡Reabastecer pronto!" and got[5][0] == "OK"
    assert got[6][1:] == ("$900", "Sin registro", "Sin registro")
    assert got[2][1:] == ("N/A", ".50 USD", "$475 PESOS")


def test_largest_invoice_null_total_first(spark):
    rows = [
        invoice(1, None, D(900), rut="A"), invoice(2, None, D(900), rut="A"),
        invoice(3, None, D(5), rut="B"), invoice(4, None, None, rut="B"), invoice(4, None, None, rut="B"),
        invoice(5, None, D(1), rut=None),
    ]
    got = {r.rutcliente: (r.numfactura, r.total, r.n_facturas) for r in billing.largest_invoice_per_customer(table(spark, "factura", rows)).collect()}
    assert got == {"A": (2, D(900), 2), "B": (4, None, 2)}


def _prof(pid, sueldo, name=("ana", "soto", None)):
    return (pid, f"{pid}-1", name[0], name[1], name[2], sueldo, None, 1, 1, 1)


def _eng(pid, fee, end, company=1):
    return (pid, company, fee, dt.date(2025, 1, 1), end)


def test_book_stock_counts_loans_not_copies(spark):
    libro = table(spark, "libro", [(1, "A"), (2, "B"), (3, "C")])
    ejemplar = table(spark, "ejemplar", [(10, 1), (11, 1), (12, 3)])
    t = dt.datetime(2024, 3, 1, 10)
    loans = [(100, 1, 1, t, t, None), (101, 1, 1, t, t, None), (102, 1, 1, t, t, None), (102, 1, 1, t, t, None),
             (103, 2, 1, t, t, None), (104, 9, 1, t, t, None), (105, 3, 1, dt.datetime(2023, 12, 31, 23), t, None)]
    got = {r.id_libro: tuple(r)[2:] for r in library.book_stock(libro, ejemplar, table(spark, "prestamo", loans)).collect()}
    assert got == {1: (2, 3, -1, 150, "Alto"), 3: (1, 0, 1, 0, "Bajo")}


def test_fine_bands_and_lateness(spark):
    libro = table(spark, "libro", [(1, "A")])
    due = dt.datetime(2024, 5, 2, 23)
    loans = [
        (1, 1, 7, due, due, dt.datetime(2024, 5, 3, 1)),
        (2, 1, 7, due, due, due + dt.timedelta(days=5, hours=1)),
        (3, 1, 7, due, due, None),
        (4, 1, 7, due, due, due - dt.timedelta(hours=1)),
        (5, 9, 7, due, due, due + dt.timedelta(days=2)),
        (6, 1, 7, due, dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 9)),
    ]
    got = {r.prestamoid: (r.dias_atraso, r.valor_multa_base) for r in library.loan_fine_bands(libro=libro, prestamo=table(spark, "prestamo", loans)).collect()}
    assert got == {1: (0, None), 2: (5, D(4000))}
    overlapping = [Band(1, 6, D(1)), Band(5, 9, D(2))]
    with pytest.raises(Exception, match="more than one"):
        library.loan_fine_bands(table(spark, "prestamo", loans), libro, bands=overlapping).collect()


def test_branch_salaries_text_order_and_having(spark):
    emp = spark.createDataFrame(
        [(1, 1, D(950000)), (1, 2, D(1200000)), (1, 3, D(899999)), (1, 3, D(900000)), (2, 1, None)],
        "id_categoria_emp long, id_sucursal long, sueldo_emp decimal(18,0)",
    )
    cat = spark.createDataFrame([(1, "X"), (2, "Y")], "id_categoria_emp long, desc_categoria_emp string")
    suc = spark.createDataFrame([(1, "S1"), (2, "S2"), (3, "S3")], "id_sucursal long, desc_sucursal string")
    got = [(r.sucursal, r.sueldo_promedio) for r in rentals.branch_salaries(emp, cat, suc).collect()]
    assert got == [("S1", "950,000"), ("S3", "900,000"), ("S2", "1,200,000")]


def test_top_limits_empty_without_last_year(spark):
    cliente = spark.createDataFrame([(1, "1", dt.date(1960, 1, 1))], "numrun long, dvrun string, fecha_nacimiento date")
    cards_df = spark.createDataFrame([(1, D(10000), dt.date(1999, 5, 1))], "numrun long, cupo_disp_compra decimal(18,0), fecha_solic_tarjeta date")
    assert cards.top_credit_limits(cliente, cards_df, dt.date(2001, 12, 15)).count() == 0
    r = cards.top_credit_limits(cliente, cards_df, dt.date(2000, 12, 15)).first()
    assert (r.rut_cliente, r.edad, r.cupo_disponible, r.max_cupo_anio_anterior, r.anio_comparacion) == (
        "RUT:          1-1", 40, "$10,000", "$10,000", 1999
    )


def test_rent_per_area_fails_on_zero_area(spark):
    prop = spark.createDataFrame([(1, 1, D(100), D(0))], "nro_propiedad long, id_tipo_propiedad long, valor_arriendo decimal(18,0), superficie decimal(18,2)")
    tipo = spark.createDataFrame([(1, "Tipo 0")], "id_tipo_propiedad long, desc_tipo_propiedad string")
    with pytest.raises(Exception, match="mean area is 0"):
        rentals.rent_per_area(prop, tipo).collect()
