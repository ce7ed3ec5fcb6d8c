"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import checkpointed


class Connected:
    """What the edges seen so far connect."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def least(self, node: int) -> int:
        while (next_up := self.above.setdefault(node, node)) != node:
            self.above[node] = node = self.above[next_up]
        return node

    def connect(self, a: int, b: int) -> bool:
        """Whether the edge connects what was apart."""
        low, high = sorted((self.least(a), self.least(b)))
        self.above[high] = low
        return low != high


def new_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges (a, b) of one task without those whose ends its earlier ones connect."""
    known = Connected()
    for batch in batches:
        yield batch.filter(pa.array([known.connect(a, b) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())], pa.bool_()))


def connecting_edges(edges: DataFrame, edges_a_task: int = 200_000) -> DataFrame:
    """Edges (a, b) that connect the same nodes as the given ones, without most that close a circle.

    Each task leaves out what its earlier edges connect. Many tasks would keep an edge a node each, so
    the edges left meet in fewer tasks, until that no longer halves them.
    """
    edges = checkpointed(edges)
    count = edges.count()
    while True:
        before, tasks = count, 1 + count // edges_a_task
        edges = checkpointed(edges.coalesce(tasks).mapInArrow(new_edges, "a long, b long"))
        count = edges.count()
        if tasks == 1 or 2 * count > before:
            return edges


def tied_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges (a, b) of one task replaced by one from each node to the least that they connect it to."""
    known = Connected()
    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            known.connect(a, b)
    edges = [(node, root) for node in list(known.above) if (root := known.least(node)) != node]
    yield pa.RecordBatch.from_arrays([pa.array([edge[i] for edge in edges], pa.int64()) for i in (0, 1)], names=["a", "b"])


def connected_components(edges: DataFrame, edges_a_task: int = 100_000) -> DataFrame:
    """(node, root) for every node of the edges (a, b), whole numbers; the root is the component's least node.

    In every round each task first ties together what its own edges connect, which is all if there is
    one task. Then the larger neighbours of a node are tied to its least neighbour, and a node's
    smaller neighbours to the least of them, until each component is a star around its root. A task
    reads at least `edges_a_task` edges, if there are as many, so that a small graph needs few tasks.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    stars = checkpointed(edges.where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        tasks = 1 + found[0] // edges_a_task
        stars = stars.coalesce(tasks).mapInArrow(tied_edges, "a long, b long")
        if tasks == 1:
            stars = checkpointed(stars)
            break
        stars = stars.distinct()
        both = stars.unionAll(stars.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(lowest, "a").where(b > a).select(b.alias("a"), least.alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        tied = small.where(b > least).select(b.alias("a"), least.alias("b")).unionAll(lowest.select("a", least.alias("b")))
        stars = checkpointed(tied.distinct())
    return stars.select(a.alias("node"), b.alias("root")).unionAll(stars.select(b.alias("node"), b.alias("root")).distinct())
