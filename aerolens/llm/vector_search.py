"""Exact top-k search by inner product, with branch and bound over dimensions.

Vectors are quantised to integers, so scores are exact.  Candidates are laid out
vertically: one row per dimension.  Scores are accumulated a block of dimensions at
a time, those with most of the queries' mass first.  After each block the mass left
in query and candidate bounds what the rest can still add or take away (by the
Cauchy-Schwarz inequality); candidates that cannot reach the k-th best any more are
dropped and the survivors compacted.

Queries and candidates are dealt into blocks of bounded size, and every pair of a
query block and a candidate block is one unit of work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.sources.tables import table_path

#: Queries are the vectors whose id is divisible by this.
QUERY_STEP = 100
SCALE = 1024
DIMENSIONS_AT_ONCE = 16
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
LEAST_CANDIDATE_BLOCKS = 32


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component as integers; null if any is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def top_candidates(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of every query: positions of queries, positions of candidates, scores.

    Equal scores go to the smaller id.  A candidate with the query's own id takes no part.
    """
    # Doubles hold these sums exactly up to 2^53; larger components need integers.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    order = np.argsort(-np.square(queries.astype(np.float64)).sum(0), kind="stable")
    columns = np.ascontiguousarray(vectors[:, order].T.astype(kind))
    queries = queries[:, order].astype(kind)
    cuts = list(range(0, queries.shape[1], DIMENSIONS_AT_ONCE)) + [queries.shape[1]]

    def mass_left(rows: np.ndarray) -> np.ndarray:
        """Norm of what lies beyond each cut, a row per cut."""
        squares = np.square(rows.astype(np.float64))
        return np.sqrt(np.stack([squares[cut:].sum(0) for cut in cuts[1:]]))

    query_rest, rest = mass_left(queries.T), mass_left(columns)
    opening = queries[:, : cuts[1]] @ columns[: cuts[1]]
    found = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        partial = opening[q, alive]
        for step, cut in enumerate(cuts[1:]):
            if step:
                partial = partial + query[cuts[step] : cut] @ columns[cuts[step] : cut, alive]
            if len(alive) > k:
                # A little slack keeps rounding from dropping a candidate on the bound.
                bound = query_rest[step, q] * rest[step, alive] * (1 + 1e-9) + 1e-6
                worst_best = np.partition(partial - bound, -k)[-k]
                stays = partial + bound >= worst_best
                alive, partial = alive[stays], partial[stays]
        best = np.lexsort((ids[alive], -partial))[:k]
        found.append((np.full(len(best), q), alive[best], partial[best].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table as rows; shorter vectors are filled up with zeros."""
    codes = table.column("codes").combine_chunks()
    lengths = np.diff(codes.offsets.to_numpy())
    values = codes.flatten().to_numpy()
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def search(vectors: DataFrame, k: int = 10, query_step: int = QUERY_STEP) -> DataFrame:
    """The k nearest other vectors of every query, by inner product of quantised vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are null, empty or hold null or non-finite components take no part, neither
    do null ids.  Repeated rows are candidates once each, but one query.  If a query's id
    has different vectors, a candidate's score is the best it reaches with any of them.
    With fewer than k candidates all are returned; without any, no row.
    """
    codes = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("codes"))
    codes = codes.where("vec_id is not null and codes is not null")
    is_query = F.col("vec_id") % query_step == 0
    n, n_queries = codes.agg(F.count("*"), F.count_distinct(F.when(is_query, F.xxhash64("vec_id", "codes")))).first()
    query_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    candidate_blocks = max(LEAST_CANDIDATE_BLOCKS, -(-n // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Deal rows into blocks and hand each block to all blocks of the other side."""
        # All columns take part in the hash, so that repeated ids spread too.
        block = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)).cast("int")
        return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    pair = ["query_block", "candidate_block"]
    queries = dealt(codes.where(is_query).distinct(), *pair[:1], query_blocks, *pair[1:], candidate_blocks)
    candidates = dealt(codes.withColumn("row", F.monotonically_increasing_id()), *pair[1:], candidate_blocks, *pair[:1], query_blocks)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "row", "vec_id", "score")})
        a, b = _matrix(left), _matrix(right)
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
        query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        q, at, scores = top_candidates(a, query_ids, b, ids, k)
        return pa.table({"query_id": query_ids[q], "row": right.column("row").to_numpy()[at], "vec_id": ids[at], "score": scores})

    partial = (
        queries.groupBy(*pair)
        .cogroup(candidates.groupBy(*pair))
        .applyInArrow(run, "query_id long, row long, vec_id long, score long")
        .groupBy("query_id", "row", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, against all embeddings."""
    return search(spark.read.parquet(table_path(data_dir, "embeddings")))
