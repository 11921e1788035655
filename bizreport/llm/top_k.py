"""Exact top-k search by inner product: columnar branch and bound.

Candidates and queries are dealt into cells of bounded size.  In a cell the
candidates lie column by column.  For each query the products are summed over
one block of dimensions after another.  What the remaining dimensions can still
add is bounded by the lengths of the remaining parts of both vectors; candidates
that cannot reach the k-th best any more are dropped and the others moved
together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizreport.sources import read_table

SCALE = 1024
BLOCK_DIMENSIONS = 16
CELL_CANDIDATES = 4096
CELL_QUERIES = 1024


def with_integers(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(id, v): components as ``floor(scale * x)``.  Rows without a key, and vectors that are null or hold null or non-finite components, are left out."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    return rows.select(F.col(key).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best_in_cell(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of the k best candidates of each query, its own id left out; equal scores go to smaller ids."""
    width = vectors.shape[1]
    largest = [int(np.abs(m.astype(object)).max()) if m.size else 0 for m in (queries, vectors)]
    if largest[0] * largest[1] * width >= 1 << 52:  # sums may exceed what a double holds exactly
        scores = queries.astype(object) @ vectors.astype(object).T if width else np.zeros((len(queries), len(ids)), object)
        found = []
        for q, row in zip(query_ids.tolist(), scores):
            ranked = sorted((-min(max(s, -(1 << 63)), (1 << 63) - 1), i) for s, i in zip(row, ids.tolist()) if i != q)
            found += [(q, i, -s) for s, i in ranked[:k]]
        return found
    columns = np.ascontiguousarray(vectors.T.astype(np.float64))
    cuts = [*range(0, width, BLOCK_DIMENSIONS), width]
    left = np.stack([np.sqrt((columns[c:] ** 2).sum(0)) for c in cuts])
    found = []
    for q, query in zip(query_ids.tolist(), queries.astype(np.float64)):
        alive = np.flatnonzero(ids != q)
        score = np.zeros(len(alive))
        for a, b, rest in zip(cuts, cuts[1:], left[1:]):
            score += query[a:b] @ (columns[a:b] if len(alive) == len(ids) else columns[a:b, alive])
            if b < width and len(alive) > k:
                reach = rest[alive] * (np.sqrt((query[b:] ** 2).sum()) * (1 + 1e-9)) + 1e-6
                floor = np.partition(score - reach, -k)[-k]
                keep = score + reach >= floor
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        found += [(q, int(i), int(s)) for i, s in zip(ids[alive[best]], score[best])]
    return found


def search(
    vectors: DataFrame, queries: DataFrame, k: int, *, cell_candidates: int = CELL_CANDIDATES, cell_queries: int = CELL_QUERIES
) -> DataFrame:
    """The ``k`` candidates of ``vectors`` with the highest inner product for each of ``queries``, both (id, v).

    Returns query_id, rank, vec_id and score.  A row is no candidate for
    queries of its own id.  Shorter vectors count as if they ended in zeros,
    queries that share an id as the greatest of them, and scores beyond 64 bits
    as the nearest long.
    """
    queries = queries.groupBy("id").agg(F.max("v").alias("v"))
    shards = max(1, math.ceil(vectors.count() / cell_candidates))
    blocks = max(1, math.ceil(queries.count() / cell_queries))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    here = vectors.select(number(shards).alias("shard"), every(blocks).alias("block"), "id", "v")
    asked = queries.select(every(shards).alias("shard"), number(blocks).alias("block"), "id", "v")

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        tables = [t.combine_chunks() for t in (candidates, wanted)]
        lists = [pa.concat_arrays(t["v"].chunks) if t.num_rows else t.schema.field("v").type for t in tables]
        found = []
        if candidates.num_rows and wanted.num_rows:
            width = max(int(x.value_lengths().to_numpy().max()) for x in lists)
            found = best_in_cell(_matrix(lists[1], width), tables[1]["id"].to_numpy(), _matrix(lists[0], width), tables[0]["id"].to_numpy(), k)
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    near = here.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = with_integers(read_table(spark, folder, "embeddings"))
    return search(vectors, vectors.filter("id % 100 = 0"), 10)
