"""Library reports and jobs over books, copies and loans.

Loans (``prestamo``) are the growing fact table: about 0.5% of rows are
repeated exactly (a loan id is one loan), about 2% arrive late at the end,
and one book holds about 7% of loans.  Per-book figures are aggregated
before joining books, counting distinct loan ids so copies count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from bizreport.functions import in_year, whole_days_between
from bizreport.operators import Band, band_value, lookup_band, profile_columns
from bizreport.plans import AS_OF
from bizreport.sources import TableStore, read_table
from bizreport.sources.schemas import LIBRARY
from bizreport.sources.store import ensure_checkpoint_dir

NS = "library"
_TS = TimestampNTZType()


# ---------------------------------------------------------------------------
# Book stock (stored report) and its consumer query
# ---------------------------------------------------------------------------
def book_stock(libro: DataFrame, ejemplar: DataFrame, prestamo: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per book with at least one copy: copies, loans begun two years ago, use.

    Loans are counted, not copies on loan, so availability may be negative
    and the loan percentage may exceed 100.  Above 80% is Alto, above 50%
    Medio, otherwise Bajo.
    """
    copies = ejemplar.groupBy("libroid").agg(F.count(F.lit(1)).alias("total_ejemplares"))
    loans = (
        prestamo.filter(in_year(F.col("fecha_inicio"), as_of.year - 2, _TS))
        .groupBy("libroid")
        .agg(F.count_distinct("prestamoid").alias("_loans"))
    )
    joined = libro.join(copies, "libroid").join(loans, "libroid", "left")
    lent = F.coalesce(F.col("_loans"), F.lit(0))
    total = F.col("total_ejemplares")
    pct = F.round(lent.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")).cast("long")
    return joined.select(
        F.col("libroid").alias("id_libro"),
        "nombre_libro",
        total.cast("long").alias("total_ejemplares"),
        lent.cast("long").alias("ejemplares_prestamo"),
        (total - lent).cast("long").alias("ejemplares_disponibles"),
        pct.alias("porc_prestamo"),
        F.when(pct > 80, "Alto").when(pct > 50, "Medio").otherwise("Bajo").alias("indicador_uso"),
    )


STOCK_TABLE = "control_stock_libros"
STOCK_ALIAS = "syn_" + STOCK_TABLE


def book_stock_report(spark: SparkSession, folder: str, store: TableStore | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Store book stock, publish it under its alias for planners, read it back by ID."""
    store = store or TableStore(spark)
    report = book_stock(*(read_table(spark, folder, t) for t in ("libro", "ejemplar", "prestamo")), as_of)
    store.replace(report, NS, STOCK_TABLE)
    alias = store.alias(STOCK_ALIAS, f"{NS}.{STOCK_TABLE}")
    return spark.table(alias).orderBy(F.col("id_libro").asc_nulls_last())


BOOK_STOCK_SQL = """
WITH loans AS (
  SELECT libroid, count(DISTINCT prestamoid) AS n FROM prestamo
  WHERE fecha_inicio >= TIMESTAMP '2024-01-01' AND fecha_inicio < TIMESTAMP '2025-01-01'
  GROUP BY libroid
),
copies AS (SELECT libroid, count(*) AS c FROM ejemplar GROUP BY libroid),
s AS (
  SELECT l.libroid, l.nombre_libro, c.c, coalesce(loans.n, 0) AS n,
    CAST(round(CAST(coalesce(loans.n, 0) AS DECIMAL(20,0)) * 100 / c.c) AS BIGINT) AS pct
  FROM libro l JOIN copies c ON l.libroid = c.libroid LEFT JOIN loans ON l.libroid = loans.libroid
)
SELECT libroid AS id_libro, nombre_libro, c AS total_ejemplares, n AS ejemplares_prestamo,
  c - n AS ejemplares_disponibles, pct AS porc_prestamo,
  CASE WHEN pct > 80 THEN 'Alto' WHEN pct > 50 THEN 'Medio' ELSE 'Bajo' END AS indicador_uso
FROM s ORDER BY id_libro
"""


def high_use_books(spark: SparkSession) -> DataFrame:
    """Consumer read of the stored book-stock table (through its alias): high use only."""
    return spark.table(f"{NS}.{STOCK_ALIAS}").filter(F.col("indicador_uso") == "Alto")


def high_use_books_job(
    spark: SparkSession, folder: str, store: TableStore | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Store book stock, then read its high-use books the way consumers do."""
    book_stock_report(spark, folder, store, as_of)
    return high_use_books(spark)


HIGH_USE_BOOKS_SQL = f"SELECT * FROM ({BOOK_STOCK_SQL}) WHERE indicador_uso = 'Alto'"


# ---------------------------------------------------------------------------
# Loans open at the same time
# ---------------------------------------------------------------------------
def peak_book_loans(libro: DataFrame, ejemplar: DataFrame, prestamo: DataFrame) -> DataFrame:
    """Per book, the most loans ever open at one moment, against its copies.

    A loan is open from its start until just before its return, for ever
    without one.  The running number of open loans is built in two steps,
    within each month of a book and then over its months, so that the loans
    of a popular book are shared among tasks.
    """
    start, back = F.col("fecha_inicio"), F.col("fecha_entrega")
    loans = prestamo.select("prestamoid", "libroid", "fecha_inicio", "fecha_entrega").distinct()
    opened = loans.filter(back.isNull() | (back > start))
    changes = (
        opened.select("libroid", start.alias("t"), F.lit(1).alias("d"))
        .unionByName(opened.filter(back.isNotNull()).select("libroid", back.alias("t"), F.lit(-1).alias("d")))
        .groupBy("libroid", "t")
        .agg(F.sum("d").alias("d"))
        .withColumn("month", F.year("t") * 12 + F.month("t"))
    )
    within = Window.partitionBy("libroid", "month").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    months = (
        changes.withColumn("open", F.sum("d").over(within))
        .groupBy("libroid", "month")
        .agg(F.max("open").alias("peak"), F.sum("d").alias("net"))
    )
    earlier = Window.partitionBy("libroid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (
        months.withColumn("peak", F.col("peak") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
        .groupBy("libroid")
        .agg(F.max("peak").alias("peak"))
    )
    copies = ejemplar.groupBy("libroid").agg(F.count(F.lit(1)).alias("copies"))
    peak, owned = F.coalesce("peak", F.lit(0)), F.coalesce("copies", F.lit(0))
    return libro.join(copies, "libroid", "left").join(peaks, "libroid", "left").select(
        F.col("libroid").alias("id_libro"),
        "nombre_libro",
        owned.alias("total_ejemplares"),
        peak.alias("max_prestamos"),
        F.greatest(peak - owned, F.lit(0)).cast("long").alias("faltantes"),
    )


def peak_book_loans_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_book_loans(*(read_table(spark, folder, t) for t in ("libro", "ejemplar", "prestamo")))


PEAK_BOOK_LOANS_SQL = """
WITH p AS (
  SELECT DISTINCT prestamoid, libroid, fecha_inicio AS a, coalesce(fecha_entrega, TIMESTAMP '9999-01-01') AS b FROM prestamo
),
peak AS (
  SELECT libroid, max(n) AS n FROM (
    SELECT x.libroid, x.prestamoid, count(*) AS n
    FROM p x JOIN p y ON x.libroid = y.libroid AND y.a <= x.a AND x.a < y.b
    WHERE x.a < x.b GROUP BY ALL
  ) GROUP BY libroid
),
c AS (SELECT libroid, count(*) AS n FROM ejemplar GROUP BY libroid)
SELECT l.libroid AS id_libro, l.nombre_libro, coalesce(c.n, 0) AS total_ejemplares, coalesce(peak.n, 0) AS max_prestamos,
  greatest(coalesce(peak.n, 0) - coalesce(c.n, 0), 0) AS faltantes
FROM libro l LEFT JOIN c ON c.libroid = l.libroid LEFT JOIN peak ON peak.libroid = l.libroid
"""


# ---------------------------------------------------------------------------
# Books read by the same students
# ---------------------------------------------------------------------------
#: Pairs of books that one task counts before they are shuffled.
TASK_PAIRS = 1 << 20


def book_recommendations(libro: DataFrame, prestamo: DataFrame, k: int = 10, busy_over: int = 1000) -> DataFrame:
    """For each book the ``k`` others that its borrowers share most with it; ties go to the smaller ID.

    The similarity of two books is the number of students who borrowed both
    over the number who borrowed either.  Books of a student are paired within
    the student's own list.  A student with more than ``busy_over`` books, such
    as a shared account, would give too many pairs.  Such students are kept as
    a set beside each book instead: among books with the same set, the ones
    with the fewest borrowers are the most similar to any book that shares
    nothing else with them, so ``k`` + 1 of each set are enough.
    """
    ensure_checkpoint_dir(prestamo.sparkSession)
    known = prestamo.filter("alumnoid IS NOT NULL").select("alumnoid", "libroid").distinct().join(libro, "libroid", "left_semi")
    read = known.select("alumnoid", "libroid").checkpoint()
    busy = read.groupBy("alumnoid").count().filter(F.col("count") > busy_over).select("alumnoid")
    sets = read.join(busy, "alumnoid").groupBy("libroid").agg(F.array_sort(F.collect_list("alumnoid")).alias("busy"))
    books = (
        read.groupBy("libroid").agg(F.count(F.lit(1)).alias("n"))
        .join(sets, "libroid", "left")
        .select("libroid", "n", F.coalesce("busy", F.array().cast("array<long>")).alias("busy"))
    )
    one, other = (books.select(*[F.col(c).alias(f"{c}{i}") for c in books.columns]) for i in (1, 2))

    # A student's pairs take far more room than the list, so the lists are dealt by the number of pairs.
    others = read.join(busy, "alumnoid", "left_anti")
    made = others.groupBy("alumnoid").count().agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0] or 0
    dealt = others.repartition(made // 2 // TASK_PAIRS + 1, "alumnoid") if made > 2 * TASK_PAIRS else others
    lists = dealt.groupBy("alumnoid").agg(F.array_sort(F.collect_list("libroid")).alias("all"))
    pairs = lists.select("all", F.posexplode("all").alias("i", "libroid1")).select(
        "libroid1", F.explode(F.expr("slice(all, i + 2, size(all))")).alias("libroid2")
    )
    shared = pairs.groupBy("libroid1", "libroid2").agg(F.count(F.lit(1)).alias("both")).join(one, "libroid1").join(other, "libroid2")
    both = F.col("both") + F.size(F.array_intersect("busy1", "busy2"))
    near = shared.select(
        both.alias("both"), "n1", "n2",
        F.explode(F.array(*[F.struct(F.col(a).alias("book"), F.col(b).alias("like")) for a, b in (("libroid1", "libroid2"), ("libroid2", "libroid1"))])).alias("p"),
    ).select("p.*", "both", "n1", "n2")

    fewest = Window.partitionBy("busy2").orderBy("n2", "libroid2")
    some = other.filter("size(busy2) > 0").withColumn("r", F.row_number().over(fewest)).filter(F.col("r") <= k + 1).drop("r")
    kinds = one.filter("size(busy1) > 0").select("busy1").distinct()
    meeting = (
        kinds.withColumn("s", F.explode("busy1")).join(kinds.withColumnRenamed("busy1", "busy2").withColumn("s", F.explode("busy2")), "s")
        .groupBy("busy1", "busy2").agg(F.count(F.lit(1)).alias("both"))
    )
    far = one.join(meeting, "busy1").join(some, "busy2").filter("libroid1 != libroid2").select(
        F.col("libroid1").alias("book"), F.col("libroid2").alias("like"), "both", "n1", "n2"
    )

    order = Window.partitionBy("book").orderBy(F.desc("alike"), "like")
    best = lambda rows: rows.withColumn("puesto", F.row_number().over(order)).filter(F.col("puesto") <= k)
    alike = F.col("both") / (F.col("n1") + F.col("n2") - F.col("both"))
    found = best(near.withColumn("alike", alike)).unionByName(best(far.withColumn("alike", alike)))
    # A pair found both ways counts with all its students.
    once = found.groupBy("book", "like").agg(F.max("both").alias("both"), F.max("alike").alias("alike"))
    return best(once).select(
        F.col("book").alias("id_libro"), F.col("puesto").cast("long").alias("puesto"), F.col("like").alias("id_recomendado"),
        F.col("both").cast("long").alias("alumnos_comunes"), F.col("alike").alias("semejanza"),
    )


def book_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return book_recommendations(read_table(spark, folder, "libro"), read_table(spark, folder, "prestamo"))


BOOK_RECOMMENDATIONS_SQL = """
WITH p AS (SELECT DISTINCT alumnoid, libroid FROM prestamo WHERE alumnoid IS NOT NULL AND libroid IN (SELECT libroid FROM libro)),
n AS (SELECT libroid, count(*) AS n FROM p GROUP BY libroid),
c AS (SELECT a.libroid AS x, b.libroid AS y, count(*) AS c FROM p a JOIN p b ON a.alumnoid = b.alumnoid AND a.libroid <> b.libroid GROUP BY ALL),
s AS (SELECT x, y, c, c / (nx.n + ny.n - c) AS s FROM c JOIN n nx ON nx.libroid = x JOIN n ny ON ny.libroid = y)
SELECT x AS id_libro, row_number() OVER (PARTITION BY x ORDER BY s DESC, y) AS puesto, y AS id_recomendado, c AS alumnos_comunes, s AS semejanza
FROM s QUALIFY puesto <= 10
"""


# ---------------------------------------------------------------------------
# Late returns and fines
# ---------------------------------------------------------------------------
DEFAULT_FINE_BANDS = (
    Band(1, 5, Decimal("1500")),
    Band(5, 15, Decimal("4000")),
    Band(15, 25, Decimal("9000")),
)


def late_loans(prestamo: DataFrame, libro: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct loans due two years ago and returned after their due time, with book name.

    Unreturned loans are not late returns and are left out; loans of unknown
    books drop.  ``dias_atraso`` is whole elapsed days, truncated.
    """
    due, back = F.col("fecha_termino"), F.col("fecha_entrega")
    late = prestamo.filter(in_year(due, as_of.year - 2, _TS) & (back > due)).dropDuplicates(["prestamoid"])
    return late.join(libro.select("libroid", F.col("nombre_libro").alias("libro")), "libroid").withColumn(
        "dias_atraso", whole_days_between(due, back)
    )


def with_fine(late: DataFrame, bands: Sequence[Band] | DataFrame) -> DataFrame:
    """Add ``multa``: the value of the one half-open day band, of a list or a table, that holds the days late."""
    if isinstance(bands, DataFrame):
        return lookup_band(late, F.col("dias_atraso"), bands, "multa", what="fine band")
    return late.withColumn("multa", band_value(F.col("dias_atraso"), bands, what="fine band"))


def loan_fine_bands(
    prestamo: DataFrame, libro: DataFrame, as_of: dt.date = AS_OF, bands: Sequence[Band] | DataFrame = DEFAULT_FINE_BANDS
) -> DataFrame:
    """Days late and the flat fine of the one half-open day band holding them.

    No band gives a NULL fine; a loan inside two bands fails the job.
    """
    return with_fine(late_loans(prestamo, libro, as_of), bands).select(
        "prestamoid", "libro", "alumnoid", "dias_atraso", F.round("multa").cast("decimal(18,0)").alias("valor_multa_base")
    )


def loan_fine_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_fine_bands(read_table(spark, folder, "prestamo"), read_table(spark, folder, "libro"))


LOAN_FINE_BANDS_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM prestamo
  WHERE fecha_termino >= TIMESTAMP '2024-01-01' AND fecha_termino < TIMESTAMP '2025-01-01'
    AND fecha_entrega > fecha_termino
),
b(lo, hi, fine) AS (VALUES (1, 5, 1500), (5, 15, 4000), (15, 25, 9000)),
d AS (
  SELECT p.prestamoid, l.nombre_libro AS libro, p.alumnoid,
    (epoch_us(p.fecha_entrega) - epoch_us(p.fecha_termino)) // 86400000000 AS dias_atraso
  FROM p JOIN libro l ON p.libroid = l.libroid
)
SELECT d.*, CAST((SELECT fine FROM b WHERE d.dias_atraso >= b.lo AND d.dias_atraso < b.hi) AS DECIMAL(18,0))
  AS valor_multa_base
FROM d
"""


FINES_VIEW = "vw_detalle_multas"


FINE_BANDS = "tramos_multa"
#: The band of each number of days late and the row of each student are looked up once; two of either fail the query.
LATE_FINES = """
  WITH atrasos AS (
    SELECT p.prestamoid, l.nombre_libro, p.alumnoid, CAST(extract(DAY FROM p.fecha_entrega - p.fecha_termino) AS BIGINT) AS dias
    FROM (
      SELECT DISTINCT prestamoid, libroid, alumnoid, fecha_termino, fecha_entrega FROM {prestamo}
      WHERE fecha_termino >= make_timestamp_ntz({year}, 1, 1, 0, 0, 0) AND fecha_termino < make_timestamp_ntz({year} + 1, 1, 1, 0, 0, 0)
        AND fecha_entrega > fecha_termino AND alumnoid IS NOT NULL
    ) p JOIN {libro} l ON p.libroid = l.libroid
  ),
  multas AS (
    SELECT dias, if(count(*) > 1, raise_error('more than one fine band matches ' || dias), first(value)) AS multa
    FROM (SELECT DISTINCT dias FROM atrasos) JOIN {tramos} ON dias >= low AND dias < high GROUP BY dias
  ),
  alumnos AS (
    SELECT alumnoid, count(*) AS n, first(concat_ws('', nombre, ' ', apaterno, ' ', amaterno)) AS alumno,
      first(carrera) AS carrera, first(porc_rebaja_multa) AS rebaja
    FROM {alumno} GROUP BY alumnoid
  )
  SELECT prestamoid, nombre_libro AS libro, alumno,
    if(n > 1, raise_error('more than one student row for key ' || a.alumnoid), carrera) AS carrera,
    a.dias AS dias_atraso_devolucion,
    CAST(round(multa) AS DECIMAL(18,0)) AS valor_multa_base,
    CAST(round(multa * (1 - coalesce(rebaja / 100, 0))) AS DECIMAL(18,0)) AS multa_neta
  FROM atrasos a JOIN alumnos s ON a.alumnoid = s.alumnoid LEFT JOIN multas m ON a.dias = m.dias
  WHERE n > 1 OR carrera IS NOT NULL
"""


def _band_table(spark: SparkSession, bands: Sequence[Band]) -> DataFrame:
    return spark.createDataFrame([(b.low, b.high, b.value) for b in bands], "low long, high long, value decimal(18,2)")


def late_fines(
    prestamo: DataFrame, libro: DataFrame, alumno: DataFrame, as_of: dt.date = AS_OF, bands: Sequence[Band] | DataFrame = DEFAULT_FINE_BANDS
) -> DataFrame:
    """Late returns with student, degree, band fine and fine after the degree's rebate.

    The net fine is round(unrounded fine x (1 - rebate % / 100)); a degree
    without a rebate gets none.  The fine is flat per band, not per day.  Loans
    of students who are missing or have no degree are left out; a student
    listed twice fails the job.
    """
    spark = prestamo.sparkSession
    tramos = bands if isinstance(bands, DataFrame) else _band_table(spark, bands)
    return spark.sql(LATE_FINES, prestamo=prestamo, libro=libro, alumno=alumno, tramos=tramos, year=as_of.year - 2)


def late_fines_job(spark: SparkSession, folder: str, store: TableStore | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Store the fine bands, define the lasting late-fines view and its alias, and return it ordered by loan."""
    store = store or TableStore(spark)
    store.replace(_band_table(spark, DEFAULT_FINE_BANDS).coalesce(1), NS, FINE_BANDS)
    tables = {t: store.register_raw(folder, NS, t, f"{t}_fuente") for t in ("prestamo", "libro", "alumno")}
    view = store.define_view(NS, FINES_VIEW, LATE_FINES, tramos=f"{NS}.{FINE_BANDS}", year=as_of.year - 2, **tables)
    return spark.table(store.alias("syn_" + FINES_VIEW, view)).orderBy("prestamoid")


def payable_fines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer read of the late-fines view: fines still above zero after rebate."""
    return late_fines_job(spark, folder).filter(F.col("multa_neta") > 0)


LATE_FINES_SQL = f"""
SELECT f.prestamoid, f.libro, concat(a.nombre, ' ', a.apaterno, ' ', a.amaterno) AS alumno, a.carrera, f.dias_atraso,
  f.valor_multa_base,
  CAST(round(f.valor_multa_base * (100 - coalesce(a.porc_rebaja_multa, 0)) / 100) AS DECIMAL(18,0)) AS multa_neta
FROM ({LOAN_FINE_BANDS_SQL}) f JOIN alumno a ON f.alumnoid = a.alumnoid
WHERE a.carrera IS NOT NULL
"""

PAYABLE_FINES_SQL = f"SELECT * FROM ({LATE_FINES_SQL}) WHERE multa_neta > 0"


def library_publish(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The whole library job, owner to consumer.

    Publishes table aliases, stores book stock (with its alias), defines the
    late-fines view, clusters and profiles the loans, then runs the two
    consumer reads.  Returns one row per published object with its row count.
    """
    store = store or TableStore(spark)
    library_aliases(spark, folder, store)
    book_stock_report(spark, folder, store)
    fines = late_fines_job(spark, folder, store)
    clustered = loan_date_clustering(spark, folder, store)
    profile = loan_table_profile(spark, folder, store)
    reads = {
        f"{NS}.{STOCK_ALIAS}": ("tabla (consulta Alto)", high_use_books(spark)),
        f"{NS}.syn_{FINES_VIEW}": ("vista (consulta multa > 0)", fines.filter(F.col("multa_neta") > 0)),
        f"{NS}.prestamo_por_fechas": ("tabla agrupada", clustered),
        f"{NS}.prestamo_fuente": ("perfil de columnas", profile),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(n).alias("objeto"), F.lit(k).alias("tipo"), "filas")
        for n, (k, df) in reads.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Loan table layout, profile, aliases and loading
# ---------------------------------------------------------------------------
def loan_date_clustering(
    spark: SparkSession, folder: str, store: TableStore | None = None, target_file_bytes: int = 256 * 1024 * 1024
) -> DataFrame:
    """Rewrite all loans clustered by due then return time (NULL last); return the stored copy."""
    store = store or TableStore(spark)
    prestamo = read_table(spark, folder, "prestamo")
    order = [F.col("fecha_termino").asc_nulls_last(), F.col("fecha_entrega").asc_nulls_last()]
    size = store.size_of(f"{folder.rstrip('/')}/prestamo.parquet")
    return store.write_clustered(
        prestamo, NS, "prestamo_por_fechas", order, source_bytes=size, target_file_bytes=target_file_bytes
    )


LOAN_DATE_CLUSTERING_SQL = "SELECT * FROM prestamo"


def loan_table_profile(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Profile every column of the loan table over all rows.

    The raw loans are named in the catalog (no copy), column statistics are
    gathered for the cost-based planner, and the exact profile is returned:
    rows, nulls, distinct values, minimum and maximum per column.
    """
    store = store or TableStore(spark)
    read_table(spark, folder, "prestamo")  # type check of the raw file
    loans = store.register_external(NS, "prestamo_fuente", f"{folder.rstrip('/')}/prestamo.parquet")
    store.analyze(NS, "prestamo_fuente")
    return profile_columns(loans)


def _profile_sql() -> str:
    parts = []
    for c, kind in [("prestamoid", "n"), ("libroid", "n"), ("alumnoid", "n"),
                    ("fecha_inicio", "t"), ("fecha_termino", "t"), ("fecha_entrega", "t")]:
        def txt(x: str) -> str:
            if kind == "n":
                return f"CAST({x} AS VARCHAR)"
            return (f"strftime({x}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({x}) % 1000000 <> 0 "
                    f"THEN '.' || lpad(CAST(microsecond({x}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")
        parts.append(
            f"SELECT '{c}' AS columna, count(*) AS n_filas, count(*) - count({c}) AS n_nulos, "
            f"count(DISTINCT {c}) AS n_distintos, {txt(f'min({c})')} AS minimo, {txt(f'max({c})')} AS maximo FROM prestamo"
        )
    return "\nUNION ALL\n".join(parts)


LOAN_TABLE_PROFILE_SQL = _profile_sql()

LIBRARY_ALIASES = {"s_libro": "libro", "s_ejemplar": "ejemplar", "s_prestamo": "prestamo"}


def library_aliases(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Name the three library tables in the catalog and publish ``s_*`` aliases.

    Consumers read ``library.s_libro`` etc. without knowing where the
    owner keeps the tables; an alias always shows the table's current rows.
    Returns the rows read through ``s_libro``.
    """
    store = store or TableStore(spark)
    for alias, table in LIBRARY_ALIASES.items():
        read_table(spark, folder, table)  # type check of the raw file
        store.register_external(NS, f"{table}_fuente", f"{folder.rstrip('/')}/{table}.parquet")
        store.alias(alias, f"{NS}.{table}_fuente")
    return spark.table(f"{NS}.s_libro")


LIBRARY_ALIASES_SQL = "SELECT * FROM libro"


def load_library_tables(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Load books, copies and loans with declared types; each loan is kept once.

    Timestamps are read without time zone and unchanged.  Tables are
    replaced, so reruns leave the same rows.  Returns the stored loans.
    """
    store = store or TableStore(spark)
    for name in LIBRARY:
        if name != "prestamo":
            store.replace(read_table(spark, folder, name), NS, name)
    return store.replace(read_table(spark, folder, "prestamo").distinct(), NS, "prestamo")


LOAD_LIBRARY_TABLES_SQL = "SELECT DISTINCT * FROM prestamo"
