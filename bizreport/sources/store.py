"""Where jobs keep what they publish: report tables, versions, views, aliases.

Tables are Parquet folders under one root and are registered in the Spark
catalog as external tables in one database per business domain, so other
sessions and SQL users can read them by qualified name.  The root defaults to
the session's warehouse folder, which on a cluster is shared storage.

* ``replace``          stores a result as a table, replacing what readers see.
* ``truncate_reload``  keeps a fixed target schema, empties and reloads it.
* ``write_version``    writes an updated table as a new version folder; the
                       earlier versions stay readable and a reader only sees
                       versions whose write job committed (``_SUCCESS``).
* ``write_clustered``  rewrites a table range-partitioned and sorted on a key
                       so that range filters skip files.
* ``define_view`` / ``alias``  lazy named queries and second names.
* ``analyze``          column statistics for the cost-based planner.

Each write lands in a new version folder and the catalog table is re-pointed
afterwards, so no write deletes earlier files and no reader sees a partial
result.
"""

from __future__ import annotations

import random
import re
import time
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.sources.readers import read_table

#: Rows that one task of a clustered rewrite sorts, however well the source is compressed.
TASK_ROWS = 2_000_000

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(*names: str) -> None:
    for n in names:
        if not _NAME.match(n):
            raise ValueError(f"not a plain identifier: {n!r}")


def _beside_others(change: Callable[..., str]) -> Callable[..., str]:
    """Repeat a change of the catalog that fails because another writer has just created or dropped the same name."""

    @wraps(change)
    def run(*args, **named) -> str:
        for _ in range(9):
            try:
                return change(*args, **named)
            except AnalysisException as error:
                if error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_ALREADY_EXISTS"):
                    raise
                time.sleep(random.uniform(0, 0.1))
        return change(*args, **named)

    return run


def _quoted(location: str) -> str:
    """A location as a SQL string literal."""
    return "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"


def default_root(spark: SparkSession) -> str:
    """Folder for published tables: ``<warehouse>/bizreport``.

    On a cluster the session must name its warehouse, since the default one
    lies on a single machine.
    """
    conf = spark.sparkContext.getConf()
    if not conf.get("spark.master", "local").startswith("local") and not conf.contains("spark.sql.warehouse.dir"):
        raise ValueError("set spark.sql.warehouse.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/bizreport"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; only when
    none is set does it use ``<warehouse>/_checkpoints``, which lies on the
    same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    folder = configured or default_root(spark).removesuffix("/bizreport") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


class TableStore:
    """Published tables of one application, under ``root``.

    Every write goes to a new version folder of its own
    below ``<root>/<ns>/<name>``
    and only then is the catalog table re-pointed to it, so a reader sees the
    previous rows or the new ones, never a partial write, and nothing written
    earlier is deleted.  Pruning old versions is left to the operator.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    # -- locations and catalog -------------------------------------------
    def path(self, ns: str, name: str) -> str:
        _check_name(ns, name)
        return f"{self.root}/{ns}/{name}"

    def _fs(self, location: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _next_location(self, ns: str, name: str) -> tuple[str, str]:
        """A new version and its folder; the random part keeps simultaneous writers apart."""
        version = f"v{time.time_ns() // 1000:017d}_{uuid.uuid4().hex[:12]}"
        return version, f"{self.path(ns, name)}/{version}"

    def _refuse_managed(self, qualified: str) -> None:
        """Fail if Spark owns the files of that table, because replacing it would delete them."""
        if self.spark.catalog.tableExists(qualified) and self.spark.catalog.getTable(qualified).tableType == "MANAGED":
            raise ValueError(f"{qualified} is a managed table; publishing would delete its files")

    @_beside_others
    def _point(self, ns: str, name: str, location: str, *, keep_schema: bool = False) -> str:
        """Make catalog table ``ns.name`` read ``location``; the last of several writers wins."""
        _check_name(ns, name)
        qualified = f"{ns}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        self._refuse_managed(qualified)
        if self.spark.catalog.tableExists(qualified) and not keep_schema:
            if self.spark.table(qualified).schema != self.spark.read.parquet(location).schema:
                self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")  # external table: files stay
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION {_quoted(location)}")
        self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_quoted(location)}")
        self.spark.catalog.refreshTable(qualified)
        return qualified

    @_beside_others
    def _view(self, qualified: str, query: str) -> str:
        """Make catalog view ``qualified`` show ``query``; readers find the earlier one until then."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified} AS {query}")
        self.spark.sql(f"ALTER VIEW {qualified} AS {query}")
        return qualified

    def register_external(self, ns: str, name: str, location: str) -> DataFrame:
        """Name existing Parquet data ``ns.name`` in the catalog without copying it."""
        self._point(ns, name, location)
        return self.table(ns, name)

    def register_raw(self, folder: str, ns: str, table: str, name: str | None = None) -> str:
        """Type-check raw table ``table`` of ``folder``, name it ``ns.name`` without copying it and return that name."""
        read_table(self.spark, folder, table)
        return self._point(ns, name or table, f"{folder.rstrip('/')}/{table}.parquet")

    def table(self, ns: str, name: str) -> DataFrame:
        return self.spark.table(f"{ns}.{name}")

    def size_of(self, location: str) -> int:
        """Bytes stored under ``location`` (one metadata call, no data read)."""
        path, fs = self._fs(location)
        return int(fs.getContentSummary(path).getLength())

    # -- snapshots ---------------------------------------------------------
    def replace(self, df: DataFrame, ns: str, name: str) -> DataFrame:
        """Store ``df`` as ``ns.name``, replacing what readers see; read it back."""
        _, location = self._next_location(ns, name)
        df.write.mode("errorifexists").parquet(location)
        self._point(ns, name, location)
        return self.spark.read.parquet(location)

    def create_if_absent(self, ns: str, name: str, schema: StructType) -> str:
        """Create an empty fixed-schema table unless the catalog already has it."""
        _check_name(ns, name)
        qualified = f"{ns}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        if not self.spark.catalog.tableExists(qualified):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            _, empty = self._next_location(ns, name)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet LOCATION {_quoted(empty)}")
        return qualified

    def truncate_reload(self, df: DataFrame, ns: str, name: str) -> DataFrame:
        """Empty ``ns.name`` and load ``df`` by the target's column list.

        The target keeps its schema; ``df`` columns are matched by name and
        cast to the target types.  The rows are written to a new version and
        the table is re-pointed once the write has committed, so a rerun, or
        a rerun after a stop part-way, leaves exactly one copy of each row.
        """
        qualified = f"{ns}.{name}"
        target = self.spark.table(qualified).schema
        ordered = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields])
        _, location = self._next_location(ns, name)
        ordered.write.mode("errorifexists").parquet(location)
        self._point(ns, name, location, keep_schema=True)
        return self.spark.read.schema(target).parquet(location)

    def start_history(self, ns: str, name: str) -> str:
        """A new, empty folder for a table that grows by ``append_absent``."""
        return self._next_location(ns, name)[1]

    def append_absent(self, df: DataFrame, location: str, part: str) -> DataFrame:
        """Append the rows of ``df`` whose value of ``part`` the table at ``location`` lacks.

        Each value has a folder of its own, which appears as a whole when the
        write commits.  A repeated run adds nothing, a restarted one only what
        is missing, and stored rows are never rewritten.
        """
        path, fs = self._fs(location)
        schema = StructType([*[f for f in df.schema if f.name != part], df.schema[part]])
        if fs.exists(path):
            stored = self.spark.read.schema(schema).parquet(location).select(part).distinct()
            df = df.join(stored.withColumnRenamed(part, "_stored"), F.col(part).eqNullSafe(F.col("_stored")), "left_anti")
        # Rebalancing puts a part in few files and splits a large one.
        laid = df.hint("rebalance", part).write.partitionBy(part).mode("overwrite")
        laid.option("partitionOverwriteMode", "dynamic").parquet(location)
        return self.spark.read.schema(schema).parquet(location)

    def grow(self, df: DataFrame, ns: str, name: str, part: str, *, whole_parts: bool = True, restart: bool = False) -> DataFrame:
        """Append to table ``ns.name`` and return the table.

        With ``whole_parts`` only values of ``part`` that the table lacks are
        added (see ``append_absent``); else all rows are, so the caller leaves
        out those that are stored.

        The table is created on first use, partitioned by ``part``, and later
        runs continue it by its name.  ``restart`` begins a new, empty table
        under that name; the files of the earlier one stay.
        """
        _check_name(ns, name, part)
        qualified = f"{ns}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        self._refuse_managed(qualified)
        if restart or not self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")  # external table: files stay
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            place = _quoted(self.start_history(ns, name))
            self.spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet PARTITIONED BY ({part}) LOCATION {place}")
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")
        location = described.filter("col_name = 'Location'").first()["data_type"]
        if whole_parts:
            self.append_absent(df, location, part)
        else:
            df.write.partitionBy(part).mode("append").parquet(location)
        self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(qualified)
        return self.table(ns, name)

    # -- versions ----------------------------------------------------------
    def versions(self, ns: str, name: str) -> list[str]:
        """Committed versions of ``ns.name``, oldest first."""
        base, fs = self._fs(self.path(ns, name))
        found = fs.listStatus(base) if fs.exists(base) else []
        return sorted(s.getPath().getName() for s in found if fs.exists(s.getPath().suffix("/_SUCCESS")))

    def write_version(self, df: DataFrame, ns: str, name: str) -> str:
        """Write ``df`` as a new version of ``ns.name``, point the table at it and return the version's name.

        The version becomes visible only once Spark has committed the write;
        earlier versions are left untouched and stay readable.
        """
        version, location = self._next_location(ns, name)
        df.write.mode("errorifexists").parquet(location)
        self._point(ns, name, location)
        return version

    def read_version(self, ns: str, name: str, version: str | None = None) -> DataFrame:
        """Read one committed version (the latest when ``version`` is None)."""
        committed = self.versions(ns, name)
        if not committed:
            raise FileNotFoundError(f"no committed version of {ns}.{name}")
        v = version or committed[-1]
        if v not in committed:
            raise FileNotFoundError(f"version {v} of {ns}.{name} is not committed")
        return self.spark.read.parquet(f"{self.path(ns, name)}/{v}")

    # -- layout and statistics -------------------------------------------
    def write_clustered(
        self,
        df: DataFrame,
        ns: str,
        name: str,
        order: list[Column],
        *,
        partitions: int | None = None,
        source_bytes: int | None = None,
        target_file_bytes: int = 256 * 1024 * 1024,
        max_rows_per_file: int = 10_000_000,
        lookup_columns: tuple[str, ...] = (),
    ) -> DataFrame:
        """Rewrite ``df`` range-partitioned and sorted by ``order``.

        Each output file then covers one narrow key range, so Parquet min/max
        statistics let range filters on the leading key skip files.  A hash of
        the whole row is added as a last range key: a key value holding a large
        share of the rows is spread over several tasks instead of landing in
        one, and the files still have tight ranges on ``order``.  The number
        of range partitions is ``partitions``; else, given the stored size of
        the source (``source_bytes``), one partition per ``target_file_bytes``
        and at least one per ``TASK_ROWS`` rows, which are held in memory to be
        sorted; else the session's shuffle partitions.  Files are capped at
        ``max_rows_per_file`` rows.  ``lookup_columns`` get Parquet bloom filters,
        so a search for one value also skips files whose range holds it but
        which lack it.
        """
        if partitions is None and source_bytes is not None:
            partitions = max(1, -(-source_bytes // target_file_bytes), -(-df.count() // TASK_ROWS))
        _, location = self._next_location(ns, name)
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        keys = [*order, spread]
        laid = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
        # Parquet leaves the filter out of columns that it stores as a dictionary.
        blooms = {f"parquet.{k}#{c}": v for c in lookup_columns for k, v in (("bloom.filter.enabled", "true"), ("enable.dictionary", "false"))}
        blooms |= {"parquet.bloom.filter.adaptive.enabled": "true"} if lookup_columns else {}
        (
            laid.sortWithinPartitions(*order)
            .write.mode("errorifexists")
            .options(maxRecordsPerFile=max_rows_per_file, **blooms)
            .parquet(location)
        )
        self._point(ns, name, location)
        return self.table(ns, name)

    def analyze(self, ns: str, name: str) -> None:
        """Gather table and column statistics for the planner (reads every row)."""
        _check_name(ns, name)
        self.spark.sql(f"ANALYZE TABLE {ns}.{name} COMPUTE STATISTICS FOR ALL COLUMNS")

    # -- views and aliases -------------------------------------------------
    def define_view(self, ns: str, name: str, query: str, **values: str | int) -> str:
        """Define catalog view ``ns.name`` by SQL over catalog tables; it lasts until it is dropped.

        ``values`` fill the query's ``{placeholders}``: qualified table names
        and whole numbers.  Given to ``spark.sql`` with DataFrames instead, the
        same query runs on tables that have no name.
        """
        _check_name(ns, name)
        for value in values.values():
            if isinstance(value, str):
                _check_name(*value.split("."))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        return self._view(f"{ns}.{name}", query.format(**values))

    def publish_view(self, df: DataFrame, name: str) -> str:
        """Register ``df``, which need not have any SQL, as a lazy view until the application ends."""
        _check_name(name)
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"

    def drop_view(self, name: str) -> bool:
        """Drop a published view or alias; returns whether it existed."""
        _check_name(name)
        return self.spark.catalog.dropGlobalTempView(name)

    def alias(self, alias: str, target: str) -> str:
        """Publish ``alias`` as a second name for table or view ``target``.

        The alias is a view over the name, resolved again at every read, so
        it always shows the target's current rows.  Re-publishing an alias
        re-points it.  An alias of a table is a view in the catalog, in the
        table's database, and lasts as long as the table; an alias of a
        published view lasts as long as that view, until the application ends.
        """
        _check_name(alias)
        if not all(_NAME.match(p) for p in target.split(".")):
            raise ValueError(f"not a qualified name: {target!r}")
        ns = target.rpartition(".")[0]
        if ns == "global_temp":
            self.spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {alias} AS SELECT * FROM {target}")
            return f"{ns}.{alias}"
        return self._view(f"{ns}.{alias}", f"SELECT * FROM {target}")
