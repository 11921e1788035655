"""Monthly totals while invoice files arrive, are sent twice, come late, and after a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from bizreport.plans import sales_stream
from bizreport.sources import TableStore, stream_table
from bizreport.sources.schemas import SCHEMAS


def invoice(number, day, net, total=None):
    return (number, day, "1-9", Decimal(net), Decimal(0), None if total is None else Decimal(total), 1)


JANUARY, MARCH = dt.date(2025, 1, 31), dt.date(2025, 3, 1)
FIRST = [invoice(1, JANUARY, 10, 10), invoice(1, JANUARY, 10, 10), invoice(2, MARCH, -4, -4)]
SECOND = [invoice(1, JANUARY, 10, 10), invoice(3, JANUARY, 5), invoice(4, None, 7, 7)]


@pytest.fixture()
def place(scratch):
    return tempfile.mkdtemp(prefix="stream-", dir=scratch)


def totals(table):
    return {r.mes: (r.n_facturas, int(r.total_neto), int(r.total_facturado)) for r in table.collect()}


def test_totals_grow_and_a_restart_goes_on(spark, place):
    send = lambda rows: spark.createDataFrame(rows, SCHEMAS["factura"]).coalesce(1).write.mode("append").parquet(f"{place}/factura.parquet")
    store = TableStore(spark, f"{place}/store")

    def follow():
        query = sales_stream.follow_sales(stream_table(spark, place, "factura"), store, f"{place}/progress", until_done=True)
        query.awaitTermination()
        return sum(p["numInputRows"] for p in query.recentProgress)

    send(FIRST)
    assert follow() == 3
    assert totals(store.table("billing", "ventas_mensuales")) == {JANUARY.replace(day=1): (1, 10, 10), MARCH: (1, -4, -4)}
    send(SECOND)
    assert follow() == 3  # the first file is not read again
    want = {JANUARY.replace(day=1): (2, 15, 10), MARCH: (1, -4, -4), None: (1, 7, 7)}
    assert totals(store.table("billing", "ventas_mensuales")) == want
    # One file a batch, in a stream of its own, gives the same.
    assert totals(sales_stream.monthly_sales_job(spark, place, store, files_per_batch=1)) == want


def test_no_invoices(spark, place):
    spark.createDataFrame([], SCHEMAS["factura"]).write.parquet(f"{place}/factura.parquet")
    assert sales_stream.monthly_sales_job(spark, place, TableStore(spark, f"{place}/store")).count() == 0


def test_state_is_on_disk_and_each_part_has_a_task(spark, place):
    spark.createDataFrame(FIRST, SCHEMAS["factura"]).write.parquet(f"{place}/factura.parquet")
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup())
    query = sales_stream.follow_sales(stream_table(spark, place, "factura"), TableStore(spark, f"{place}/store"), f"{place}/progress", until_done=True)
    query.awaitTermination()
    operators = query.recentProgress[0]["stateOperators"]
    assert len(operators) == 2 and all("rocksdbPutCount" in o["customMetrics"] for o in operators)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = {*tracker.getJobIdsForGroup(query.runId), *tracker.getJobIdsForGroup()} - earlier
    stages = [tracker.getStageInfo(s) for s in {s for j in jobs for s in tracker.getJobInfo(j).stageIds}]
    # The invoice numbers seen and the sums per month are each brought up to date by as many tasks as they have parts.
    assert [s.numTasks for s in stages if s].count(operators[0]["numShufflePartitions"]) == 2
