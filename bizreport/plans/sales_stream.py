"""Monthly sales kept up to date while invoices arrive.

New invoice files are read as a stream.  Spark's state holds the invoice
numbers seen so far and the sums per month, so an invoice sent again counts
once however late the copy comes, and a late invoice changes its own month.
After each batch the totals replace the catalog table that readers use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizreport.sources import TableStore, stream_table
from bizreport.sources.store import ensure_checkpoint_dir

NS = "billing"
SALES_TABLE = "ventas_mensuales"

#: The state holds every invoice number, so it lies on the executors' disks, with bounded buffers, instead of in their heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _defaults(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings, where the session has none of its own, for what is started inside; a stream keeps those of its start."""
    missing = [name for name in values if spark.conf.get(name, None) is None]
    try:
        for name in missing:
            spark.conf.set(name, values[name])
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def monthly_sales(factura: DataFrame) -> DataFrame:
    """Invoices, net, tax and total per month of issue, each invoice number once; undated invoices have a NULL month.

    Takes a table or a stream.  There is no watermark: no invoice is ever too
    late, so the state keeps every invoice number.
    """
    amount = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,0)")
    once = factura.select("numfactura", F.trunc("fecha", "month").alias("mes"), "neto", "iva", "total").dropDuplicates(["numfactura"])
    return once.groupBy("mes").agg(
        F.count(F.lit(1)).alias("n_facturas"),
        amount("neto").alias("total_neto"),
        amount("iva").alias("total_iva"),
        amount("total").alias("total_facturado"),
    )


def follow_sales(invoices: DataFrame, store: TableStore, progress: str, *, table: str = SALES_TABLE, until_done: bool = False) -> StreamingQuery:
    """Start keeping ``billing.<table>`` equal to the totals of all invoices that the stream has brought.

    ``progress`` is the folder where Spark notes finished batches and its
    state; a stream started again with the same folder goes on after the last
    finished batch.  A batch that is repeated after a stop writes the same
    totals again.  ``until_done`` ends the stream once all files present at
    its start are read.  The session of ``store`` sees each batch at once;
    another that has read the table before needs ``REFRESH TABLE``.
    """

    def publish(totals: DataFrame, _batch: int) -> None:
        # Dealt anew, since coalesce(1) would have one task bring all parts of the state up to date.
        store.replace(totals.repartition(1), NS, table)

    writer = monthly_sales(invoices).writeStream.outputMode("complete").option("checkpointLocation", progress).foreachBatch(publish)
    with _defaults(store.spark, STATE_ON_DISK):
        return (writer.trigger(availableNow=True) if until_done else writer).start()


def monthly_sales_job(spark: SparkSession, folder: str, store: TableStore | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Read all invoice files as a new stream and return the totals after the last one."""
    store = store or TableStore(spark)
    invoices = stream_table(spark, folder, "factura", files_per_batch=files_per_batch)
    # Without any file no batch runs, and readers must not find the totals of an earlier stream.
    store.replace(spark.createDataFrame([], monthly_sales(invoices).schema), NS, SALES_TABLE)
    progress = f"{ensure_checkpoint_dir(spark)}/{SALES_TABLE}_{uuid.uuid4().hex}"
    follow_sales(invoices, store, progress, until_done=True).awaitTermination()
    return store.table(NS, SALES_TABLE)


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, count(*) AS n_facturas, CAST(sum(neto) AS DECIMAL(38,0)) AS total_neto,
  CAST(sum(iva) AS DECIMAL(38,0)) AS total_iva, CAST(coalesce(sum(total), 0) AS DECIMAL(38,0)) AS total_facturado
FROM (SELECT DISTINCT * FROM factura) GROUP BY 1
"""
