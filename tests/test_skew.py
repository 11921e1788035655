"""One key holding a third of the rows: results stay exact and work is spread."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from bizreport.operators import number_rows, top_row_per_group
from bizreport.plans import billing
from bizreport.sources import TableStore
from bizreport.sources.schemas import SCHEMAS

HOT_DATE = dt.date(2025, 6, 1)


def hot_invoices(spark, n=3000):
    """Made-up invoices: every third one belongs to one customer on one date; 1% are loaded twice."""
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        fecha = HOT_DATE if hot else dt.date(2025, 1, 1) + dt.timedelta(days=i % 300)
        total = None if i % 97 == 0 else Decimal((i * 7919) % 100000)
        row = (i, fecha, "1-9" if hot else f"{i % 50}-k", Decimal(i), Decimal(0), total, i % 4)
        rows.append(row)
        if i % 100 == 0:
            rows.append(row)
    return rows, spark.createDataFrame(rows, SCHEMAS["factura"]).repartition(8)


def test_largest_invoice_with_hot_customer_matches_brute_force(spark):
    rows, df = hot_invoices(spark)
    got = {r.rutcliente: (r.numfactura, r.total, r.n_facturas) for r in billing.largest_invoice_per_customer(df).collect()}
    want = {}
    for num, _, rut, _, _, total, _ in set(rows):
        want.setdefault(rut, set()).add((num, total))
    expected = {}
    for rut, invoices in want.items():
        best = max(invoices, key=lambda t: (t[1] is None, t[1] if t[1] is not None else 0, t[0]))
        expected[rut] = (best[0], best[1], len(invoices))
    assert got == expected


def test_numbering_with_hot_date_is_gap_free(spark):
    rows, df = hot_invoices(spark)
    got = {r.numfactura: r.num for r in billing.invoice_numbering(df).collect()}
    order = sorted({(r[1], r[0]) for r in rows})
    assert [got[num] for _, num in order] == list(range(1, len(order) + 1))


def test_top_row_with_hot_key_matches_brute_force(spark):
    rows, df = hot_invoices(spark)
    best = top_row_per_group(df.distinct(), ["rutcliente"], [F.col("neto").desc_nulls_first(), F.col("numfactura").desc()])
    got = {r.rutcliente: r.numfactura for r in best.collect()}
    expected = {}
    for num, _, rut, neto, *_ in set(rows):
        if rut not in expected or (neto, num) > expected[rut]:
            expected[rut] = (neto, num)
    assert got == {k: v[1] for k, v in expected.items()}


def test_clustered_rewrite_spreads_hot_date(spark):
    rows, df = hot_invoices(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = store.write_clustered(df, "billing", "hot", [F.col("fecha").asc_nulls_last()], partitions=8)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.count() == len(rows)
    files_with_hot = [
        f for f in stored.inputFiles() if spark.read.parquet(f).filter(F.col("fecha") == F.lit(HOT_DATE)).count() > 0
    ]
    assert len(files_with_hot) >= 2


def test_clustered_rewrite_bounds_the_rows_of_a_task(spark, monkeypatch):
    rows, df = hot_invoices(spark)
    monkeypatch.setattr("bizreport.sources.store.TASK_ROWS", len(rows) // 4, raising=False)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR")))
    stored = store.write_clustered(df, "billing", "bounded", [F.col("fecha").asc_nulls_last()], source_bytes=1000)
    assert stored.count() == len(rows)
    assert len(stored.inputFiles()) >= 4
