"""Every report over the project's own tables against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from bizreport.plans import billing, library
from tests.conftest import assert_same_bag, data_dir, duck_rows, rows_of


@pytest.mark.parametrize("busy_over", [0, 5, 15])
def test_recommendations_with_busy_students(spark, busy_over):
    """Students held as sets give the same as students whose books are paired."""
    path = data_dir("odd")
    got = library.book_recommendations(*(library.read_table(spark, path, t) for t in ("libro", "prestamo")), busy_over=busy_over)
    assert_same_bag(rows_of(got), duck_rows(path, library.BOOK_RECOMMENDATIONS_SQL))


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (library.book_stock_report, library.BOOK_STOCK_SQL, 0),
    ],
)
def test_report_order_follows_reference(spark, job, sql, key):
    """Where the stated order is a total order on the output, the sequence must match."""
    path = data_dir("odd")
    assert [r[key] for r in rows_of(job(spark, path))] == [r[key] for r in duck_rows(path, sql)]


def test_invoice_analysis_newest_first_then_largest_net(spark):
    path = data_dir("odd")
    keys = dict(duck_rows(path, "SELECT numfactura, (fecha, neto) FROM factura"))
    got = [keys[r.numfactura] for r in billing.invoice_analysis_job(spark, path).collect()]
    assert got and got == sorted(got, reverse=True)


def test_stock_alerts_newest_product_first(spark):
    got = [r[0] for r in billing.stock_alerts_job(spark, data_dir("odd")).collect()]
    assert got and got == sorted(got, reverse=True)


def test_credit_status_ordered_by_raw_name(spark):
    path = data_dir("odd")
    got = [r.rut for r in billing.credit_status_job(spark, path).collect()]
    names = dict(duck_rows(path, "SELECT lpad(rutcliente, 14, '*'), nombre FROM cliente"))
    seq = [names[r].encode() for r in got]
    assert seq == sorted(seq)


def test_book_pairs_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(library, "TASK_PAIRS", 1000, raising=False)
    path = data_dir("sf0.001")
    got = library.book_recommendations_job(spark, path)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert_same_bag(rows_of(got), duck_rows(path, library.BOOK_RECOMMENDATIONS_SQL))
