"""Exact search for the vectors with the highest inner products, by vector-approximation files.

Each block of vectors keeps, beside the exact components, the small cell of every component. Cells
bound a score from above. A search scans the cells, then reads exact vectors in the order of their
bounds and stops when no bound reaches the kth best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = 255
_EXACT = 2**53  # whole numbers below it are exact as doubles


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 1024) -> DataFrame:
    """vec_id and components floor(scale * x); rows without an id, and vectors that are null or hold
    null or non-finite components or components beyond a long, take no part."""
    x = table[vector_column]
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < 2.0**62 / scale))
    rows = table.where(x.isNotNull() & table[id_column].isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return rows.select(table[id_column].cast("long").alias("vec_id"), whole.alias("vector"))


def blocks(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """Vectors gathered, within each task, into blocks: size of a vector, ids and components."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = waiting.pop(size)
            data = [np.array(ids, "<i8").tobytes()], [np.array(vectors, "<i8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *map(pa.array, data)], names=["size", "ids", "vectors"])

        for batch in batches:
            for key, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                ids, held = waiting.setdefault(len(vector), ([], []))
                ids.append(key)
                held.append(vector)
                if len(ids) == rows_per_block:
                    yield block(len(vector))
        for size in list(waiting):
            yield block(size)

    return vectors.mapInArrow(gather, "size int, ids binary, vectors binary")


class ApproximationFile:
    """A block of integer vectors with cells of equal width for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = self.vectors.min(axis=0)
        self.width = (self.vectors.max(axis=0) - self.low) // _LEVELS + 1
        self.cells = ((self.vectors - self.low) // self.width).astype(np.uint8)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query, (positions, scores) of its k best, ties to smaller ids, never its own id.

        A cell's bound is the score of its lower corner plus what its width can add.
        """
        least = self.low + self.cells * self.width
        biggest = int(np.abs(queries).max(initial=0)) * (int(np.abs(self.vectors).max(initial=0)) + int(self.width.max(initial=1)))
        kind = np.float64 if biggest * max(1, queries.shape[1]) < _EXACT else object
        least, exact = least.astype(kind), self.vectors.astype(kind)
        slack = np.maximum(queries, 0).astype(kind) @ (self.width - 1).astype(kind)
        bounds = queries.astype(kind) @ least.T + slack[:, None]
        spread = np.abs(queries).astype(kind) @ (self.width - 1).astype(kind)
        for query, own, bound, reach in zip(queries.astype(kind), query_ids, bounds, spread):
            count = min(k + 1, len(bound))  # one more: the query itself may be here
            # the best bounds, less what a cell can hide, are scores that are surely reached
            sure = np.partition(bound, len(bound) - count)[len(bound) - count] - reach
            near = np.flatnonzero(bound >= sure)
            near = near[self.ids[near] != own]
            near = near[np.argsort(-bound[near], kind="stable")]
            places, scores = near[:0], np.empty(0, kind)
            for start in range(0, len(near), 4 * k):
                part = near[start : start + 4 * k]
                if len(scores) == k and bound[part[0]] < scores[-1]:
                    break
                places, scores = np.concatenate([places, part]), np.concatenate([scores, exact[part] @ query])
                best = np.lexsort((self.ids[places], -scores))[:k]
                places, scores = places[best], scores[best]
            yield places, scores


def search(queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = 256, block: int = 2048) -> DataFrame:
    """The k best candidates of each query: query_id, rank, vec_id and score.

    Both inputs have vec_id and integer `vector`. Scores are inner products, ties go to the smaller
    vec_id, and a query never finds its own id. Only vectors of equal length are compared. Every
    block of queries meets every block of candidates, and each meeting leaves k rows a query at most.
    """
    # every block of candidates goes to one of `groups` groups, and the queries to all of them
    groups = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = blocks(candidates, block).withColumn("group", F.monotonically_increasing_id() % groups)
    asked = blocks(queries, query_block).toDF("size", "query_ids", "queries")
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    pairs = stored.join(asked, ["size", "group"]).drop("group")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, vectors, query_ids, queries = (batch.column(i)[row].as_py() for i in range(5))
                if (ids, size) != last:
                    last, held = (ids, size), ApproximationFile(np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<i8").reshape(-1, size))
                asking = np.frombuffer(query_ids, "<i8")
                found = list(held.search(np.frombuffer(queries, "<i8").reshape(-1, size), asking, k))
                columns = (
                    np.repeat(asking, [len(places) for places, _ in found]),
                    np.concatenate([held.ids[places] for places, _ in found]),
                    np.concatenate([scores for _, scores in found]).astype(np.int64),
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
