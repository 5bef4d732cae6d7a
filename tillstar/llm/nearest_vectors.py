"""Exact nearest neighbours by cosine, with most of the work on 8-bit integers.

Vectors are scaled to length 1 and rounded to 8-bit integers. The product of a
block of queries and a block of candidates gives all cosines of the tile up to
an error that is bounded by the lengths of what rounding took away. Only pairs
that may still be among a query's nearest are computed again from the original
vectors in double precision, and a heap for each query keeps the best.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.session import new_run_id, shared_path

BLOCK_ROWS = 8192
_BLOCK = "block bigint, ids array<bigint>, vectors binary"


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector (doubles) of the rows whose vector has a direction."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _blocks(batches):
    """Rows packed into blocks, each with a number of its own."""
    task, n, ids, rows = TaskContext.get().partitionId(), 0, [], []

    def block():
        return pa.record_batch({"block": [(task << 32) + n], "ids": pa.array([np.concatenate(ids)], pa.list_(pa.int64())),
                                "vectors": pa.array([np.concatenate(rows).tobytes()], pa.binary())})

    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(k, BLOCK_ROWS)
            ids.append(part.column(0).to_numpy())
            rows.append(np.asarray(part.column(1).flatten(), dtype=np.float64))
            if sum(map(len, ids)) >= BLOCK_ROWS:
                yield block()
                n, ids, rows = n + 1, [], []
    if ids:
        yield block()


class Tile:
    """A block of vectors with their 8-bit forms."""

    def __init__(self, ids: np.ndarray, data: bytes):
        self.ids = ids
        self.vectors = np.frombuffer(data, np.float64).reshape(len(ids), -1)
        largest = np.abs(self.vectors).max(1, keepdims=True)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors / largest, self.vectors / largest))
        self.largest = largest[:, 0]
        unit = self.vectors / largest / self.lengths[:, None]
        self.steps = np.abs(unit).max(1) / 127
        self.bytes = np.rint(unit / self.steps[:, None]).astype(np.int8)
        rounded = self.bytes * self.steps[:, None]
        self.lost, self.kept = np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)

    def bounds(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines with another block, and by how much they may be off."""
        # Sums of products of 8-bit integers are exact in single precision up to 1,040 dimensions, and nearly so beyond.
        product = self.bytes.astype(np.float32) @ other.bytes.T.astype(np.float32)
        error = self.lost[:, None] + self.kept[:, None] * other.lost + 1e-5
        return product * self.steps[:, None] * other.steps, error

    def cosines(self, row: int, other: Tile, rows: np.ndarray) -> np.ndarray:
        """Cosines of one vector with some of another block, in double precision."""
        a, b = self.vectors[row] / self.largest[row], other.vectors[rows] / other.largest[rows, None]
        return np.einsum("j,ij->i", a, b) / (self.lengths[row] * other.lengths[rows])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` vectors of the largest cosine for each row of ``queries``.

    queries has the columns of vectors, and is taken from them: a vector with
    the query's own id is no neighbour of it. Ties go to the smaller id.
    Vectors that are null, zero or have a null or non-finite component take no
    part, and neither do other columns. All vectors must have one length.
    Queries and vectors meet block by block; no side is held whole anywhere.
    """
    spark = vectors.sparkSession
    folder = shared_path(spark, "nearest-vectors", new_run_id())
    # Of equal vectors only the smallest k + 1 ids can be among anyone's nearest k.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = _usable(vectors, id_column, vector_column).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    for name, rows in (("candidates", candidates.select("id", "vector")), ("queries", _usable(queries, id_column, vector_column))):
        rows.mapInArrow(_blocks, _BLOCK).write.parquet(f"{folder}/{name}")
    sides = [spark.read.schema(_BLOCK).parquet(f"{folder}/{name}").select(*(F.col(c).alias(f"{name[0]}_{c}") for c in ("block", "ids", "vectors")))
             for name in ("queries", "candidates")]

    def search(batches):
        best: dict[int, list] = {}
        last = None
        for batch in batches:
            for row in range(batch.num_rows):
                q_block, q_ids, q_vectors, _, c_ids, c_vectors = (batch.column(c)[row] for c in range(6))
                if last is None or last[0] != q_block.as_py():
                    last = q_block.as_py(), Tile(q_ids.values.to_numpy(), q_vectors.as_py())
                _search_tile(last[1], Tile(c_ids.values.to_numpy(), c_vectors.as_py()), best, k)
        rows = [(query, other, score) for query, heap in best.items() for score, other in heap]
        query, other, score = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array([-o for o in other], pa.int64()), "score": pa.array(score, pa.float64())})

    found = sides[0].crossJoin(sides[1]).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_tile(queries: Tile, others: Tile, best: dict[int, list], k: int) -> None:
    """Update each query's heap of (score, -id) with a block of candidates."""
    estimate, error = queries.bounds(others)
    low, high = estimate - error, estimate + error
    enough = min(k + 1, low.shape[1])  # one of them may be the query itself
    floor = np.partition(low, low.shape[1] - enough, axis=1)[:, -enough] if low.shape[1] > k else np.full(len(low), -np.inf)
    for row, query in enumerate(queries.ids.tolist()):
        heap = best.setdefault(query, [])
        least = max(floor[row], heap[0][0] if len(heap) == k else -np.inf)
        rows = np.flatnonzero(high[row] >= least)
        rows = rows[others.ids[rows] != query]
        for score, other in zip(queries.cosines(row, others, rows).tolist(), (-others.ids[rows]).tolist()):
            if len(heap) < k:
                if (score, other) not in heap:
                    heappush(heap, (score, other))
            elif (score, other) > heap[0] and (score, other) not in heap:
                heappushpop(heap, (score, other))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest ``embeddings`` of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
