"""Payroll, cards and fines reports on small hand-worked tables (made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from bizreport.operators import Band
from bizreport.plans import cards, library, payroll, rentals
from tests.conftest import data_dir
from tests.test_edge_cases import table

AS_OF = dt.date(2026, 12, 15)
SINGLE, MARRIED = ("Soltero", None), ("Casado", None)


def worker(rut, *, name=("ana maría", "o'ryan", None), born=dt.date(1990, 1, 1), hired=dt.date(2020, 1, 1), pay=D(1000000), kind="CAJERO",
           city=1, afp=("Andes", D("5.00")), isapre=("FONASA", D("7.00")), school=("Media", 3), cargas=(), states=(SINGLE,)):
    return (rut, "K", *name, "Calle 1", born, hired, pay, kind, city, *afp, *isapre, *school, cargas if cargas is None else list(cargas), states if states is None else list(states))


def cities(spark):
    return table(spark, "comuna", [(1, "ÑUÑOA"), (2, "la reina")])


def test_cashier_sales(spark):
    workers = [worker(1), worker(2, city=2), worker(3), worker(4, kind="Cajero reemplazo"), worker(123456789), worker(6, city=None)]
    tickets = [
        (10, 1, D(30000), [D(100), D(200)]), (11, 1, D(5), []), (12, 1, D(5), None), (13, 1, None, [None]),  # two commissions, none, unknown amount
        (20, 2, D(202738055), [D(7)]), (30, 3, D(50000), [D(1)]), (40, 4, D(90000), [D(1)]), (50, 123456789, D(900000), [None]),
        (60, 6, D(90000), [D(1)]), (70, None, D(90000), [D(1)]), (80, 999, D(90000), [D(1)]),
    ]
    got = payroll.cashier_sales(table(spark, "trabajador", workers), table(spark, "tickets_concierto", tickets), cities(spark))
    assert [tuple(r) for r in got.collect()] == [
        ("123,456,789-K", "Ana María O'Ryan", 1, "$900,000", None, "CAJERO", "Ñuñoa"),
        ("          1-K", "Ana María O'Ryan", 3, "$60,000", "$300", "CAJERO", "Ñuñoa"),
        ("          2-K", "Ana María O'Ryan", 1, "$202,738,055", "$7", "CAJERO", "La Reina"),
    ]


def test_worker_benefits(spark):
    ended, later = ("Viudo", AS_OF), ("Viudo", dt.date(2026, 12, 16))
    workers = [
        worker(1, cargas=["a", "a", "b"], states=[ended, SINGLE]), worker(2, states=[ended]), worker(3, states=None), worker(4, states=[]),
        worker(5, cargas=["a"], states=[SINGLE, MARRIED]), worker(6, cargas=["a", "b"], states=[SINGLE, SINGLE]), worker(7, cargas=None, states=[later]),
        worker(8, hired=dt.date(2015, 12, 15), isapre=("Otra", None), pay=D(12345678)), worker(9, isapre=(None, None)), worker(10, afp=(None, None)),
        worker(11, states=[(None, None)]),
    ]
    got = [tuple(r) for r in payroll.worker_benefits(table(spark, "trabajador", workers), AS_OF).collect()]
    assert [(int(r[0][:11]), r[4], r[10]) for r in got] == [
        (1, 3, "Soltero"), (5, 1, "Soltero"), (5, 1, "Casado"), (6, 4, "Soltero"), (7, 0, "Viudo"), (8, 0, "Soltero"),
    ]
    assert got[0][2:4] == (2020, 6) and got[0][5:10] == ("FONASA", " 1,000,000", "10,000", "   100,000", "Andes")
    assert got[-1][3] == 11 and got[-1][6:9] == ("12,345,678", "     0", " 1,851,852")


@pytest.mark.parametrize("as_table", [False, True])
def test_bonus_rows(spark, as_table):
    workers = [
        worker(1), worker(2, born=dt.date(1976, 12, 15)), worker(3, afp=("A", D("4.00")), isapre=("B", None)), worker(4, hired=dt.date(2000, 1, 1)),
        worker(5, pay=D(333), hired=dt.date(2021, 12, 16)), worker(6),
    ]
    tickets = [(1, 1, D(100000), []), (2, 1, D(100000), None), (3, 1, D(9), None), (4, 6, D(100001), None), (5, 6, None, None), (6, 9, D(1), None)]
    bands = [Band(0, 5, D("5")), Band(6, 10, D("10"))]
    if as_table:
        bands = spark.createDataFrame([(b.low, b.high, b.value) for b in bands], "low long, high long, value decimal(18,2)")
    rows = payroll.bonus_rows(spark, table(spark, "trabajador", workers), table(spark, "tickets_concierto", tickets), cities(spark), AS_OF, tenure_bands=bands)
    assert sorted((r.num, r.rut, r.num_ticket, r.monto, r.bonif_x_ticket, r.simulacion_x_ticket, r.simulacion_antiguedad) for r in rows.collect()) == [
        (1, "1-K", "2", "100000", "5000", "1005000", "1100000"),
        (2, "5-K", "No hay info", "No hay info", "0", "333", "350"),
        (3, "6-K", "5", "No hay info", "0", "1000000", "1100000"),  # an unknown amount ranks first
    ]


def test_education_raises(spark):
    workers = [
        worker(1, school=("Superior", 12), pay=D(1005)), worker(2, kind="GUARDIA", cargas=["x"]), worker(3, kind="GUARDIA", cargas=["x"] * 3),
        worker(4, kind=None, cargas=["x", "y"], name=("b", "c", "d")), worker(5, kind="GUARDIA", cargas=None), worker(6, school=(None, None)),
    ]
    view = payroll.education_raises(table(spark, "trabajador", workers))
    assert [tuple(r) for r in payroll.education_raises_readback(view).collect()] == [
        ("2-K", "ana maría o'ryan ", "Media", "3%", "1,000,000", "30,000", "1,030,000"),
        ("4-K", "b c d", "Media", "3%", "1,000,000", "30,000", "1,030,000"),
        ("1-K", "ana maría o'ryan ", "Superior", "12%", "1,005", "121", "1,126"),
    ]


def test_recent_enrolments(spark):
    def customer(run, year, kind="trabajadores Dependientes", job="Contador"):
        return (run, "5", "björn", "ROJAS", kind, job, year and dt.date(year, 5, 1))

    rows = [customer(3, 2024), customer(2, 2023, job="VENDEDOR"), customer(4, 2022), customer(5, 2024, job="Vendedora"), customer(6, 2024, kind="Pensionados"),
            customer(7, None), customer(8, 2018), customer(9, 2024, kind=None), customer(10, 2017)]
    got = cards.recent_enrolments(table(spark, "cliente_inscrito", rows)).collect()
    assert [tuple(r) for r in got] == [
        ("          2-5", "Björn Rojas", "Vendedor", "TRABAJADORES DEPENDIENTES", "2023", " 2022"),
        ("          3-5", "Björn Rojas", "Contador", "TRABAJADORES DEPENDIENTES", "2024", " 2022"),
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_late_fines(spark, as_table):
    due = dt.datetime(2024, 5, 2, 23)
    loans = [(i, 1, s, due, due, due + dt.timedelta(days=d, hours=1)) for i, (s, d) in enumerate([(1, 0), (1, 1), (2, 5), (3, 9), (4, 9), (None, 9), (1, 30)])]
    students = [(1, "Eva", "Paz", None, "Derecho", None), (2, "Leo", "Sol", "Mar", "Arte", D("33.33")), (3, "Sin", "Carrera", None, None, D(1)), (5, "x", "y", None, "z", None)]
    bands = [Band(1, 5, D("1500.5")), Band(5, 15, D("4000"))]
    if as_table:
        bands = spark.createDataFrame([(b.low, b.high, b.value) for b in bands], "low long, high long, value decimal(18,2)")
    fines = lambda s: library.late_fines(table(spark, "prestamo", loans), table(spark, "libro", [(1, "A")]), table(spark, "alumno", s), bands=bands)
    assert sorted(tuple(r) for r in fines(students).collect()) == [
        (0, "A", "Eva Paz ", "Derecho", 0, None, None), (1, "A", "Eva Paz ", "Derecho", 1, D(1501), D(1501)),
        (2, "A", "Leo Sol Mar", "Arte", 5, D(4000), D(2667)), (6, "A", "Eva Paz ", "Derecho", 30, None, None),
    ]
    with pytest.raises(Exception, match="more than one student"):
        fines([*students, students[0]]).collect()


def test_worker_roster(spark):
    workers = [worker(1, pay=D(650000)), worker(2, pay=D(649999)), worker(3, pay=D(3000000), city=2, kind=None), worker(4, pay=D(3000001)), worker(5, city=9), worker(6, pay=None)]
    assert [tuple(r) for r in payroll.worker_roster(table(spark, "trabajador", workers), cities(spark)).collect()] == [
        ("          1-K", "Ana María O'Ryan ", "CAJERO", "Ñuñoa", "$650,000"), ("          3-K", "Ana María O'Ryan ", None, "La Reina", "$3,000,000"),
    ]


def test_jobs_over_the_given_tables(spark):
    folder = data_dir("odd")
    for job in (payroll.worker_roster_job, payroll.cashier_sales_job, payroll.worker_benefits_job, payroll.bonus_load, cards.recent_enrolments_job):
        assert job(spark, folder).count() > 0
    published = {r.objeto: r.filas for r in payroll.payroll_publish(spark, folder).collect()}
    assert published["payroll.detalle_bonificaciones_trabajador"] == payroll.bonus_readback_job(spark, folder).count()
    assert published["payroll.syn_vista_aumentos"] == payroll.education_raises_readback_job(spark, folder).count()
    assert len(library.library_publish(spark, folder).collect()) == 4
