"""Compressing vectors into a few bytes by product quantization.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of that
part's codebook. The nearest entry is found by Orchard's search: every entry has a list of the others,
sorted by distance from it. A search walks the list of the best entry so far, jumps to the list of a
better one at once, skips entries already seen, and stops beyond twice the current distance, where
the triangle inequality leaves nothing better. All arithmetic is in whole numbers, so results do not
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import row_groups, with_columns

_LARGEST = 2**27  # squared distances of up to 512 such components fit into 64 bits
_ROWS = 4096


class Codebook:
    """The entries of one part, each with the others in order of their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.others = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.others, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector, the number of the nearest entry, ties to the lower one, and the squared distance."""
        size = len(self.entries)
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.entries[0]) ** 2).sum(axis=1)
        place = np.zeros(len(vectors), np.int64)
        seen = np.zeros((len(vectors), size), bool)
        seen[:, 0] = True
        searching = np.arange(len(vectors))
        while len(searching):
            at, current = place[searching], best[searching]
            # squares: four times the squared distance is twice the distance
            goes_on = (at < size) & (self.apart[current, np.minimum(at, size - 1)] <= 4 * distance[searching])
            searching = searching[goes_on]
            other = self.others[current[goes_on], at[goes_on]]
            place[searching] += 1
            new = ~seen[searching, other]
            asking, other = searching[new], other[new]
            seen[asking, other] = True
            found = ((vectors[asking] - self.entries[other]) ** 2).sum(axis=1)
            better = (found < distance[asking]) | ((found == distance[asking]) & (other < best[asking]))
            asking = asking[better]
            best[asking], distance[asking], place[asking] = other[better], found[better], 0
        return best, distance


def usable_vectors(table: DataFrame, vector_column: str, scale: int, width: int | None = None) -> DataFrame:
    """The rows whose vector has only finite components, floor(scale * x) at most 2**27 in size each,
    and `width` of them if given."""
    x = table[vector_column]
    usable = x.isNotNull() & F.coalesce(F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < _LARGEST / scale)), F.lit(False))
    return table.where(usable if width is None else usable & (F.size(x) == width))


def _whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype(np.int64).reshape(-1, width)


def fit_codebooks(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> np.ndarray:
    """Codebooks as whole numbers, indexed by part, entry and component.

    They start as the vectors with the smallest ids. Each round assigns every part to its nearest
    entry and replaces the entries by the means of their parts, rounded down; an entry without parts
    stays. Tasks add up their own vectors, so only sums are moved. The vector with the smallest id
    fixes the length, a multiple of `parts`; others take no part. Without vectors there are no entries.
    """
    first = usable_vectors(table, vector_column, scale).orderBy(F.asc_nulls_last(table[id_column]))
    width = next((len(row[0]) for row in first.select(vector_column).limit(1).collect()), 0)
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    vectors = usable_vectors(table, vector_column, scale, width)
    start = vectors.orderBy(F.asc_nulls_last(table[id_column])).select(vector_column).limit(entries).collect()
    books = np.floor(np.array([row[0] for row in start], float).reshape(len(start), parts, width // parts) * scale)
    books = books.astype(np.int64).transpose(1, 0, 2).copy()
    for _ in range(rounds if books.size else 0):
        found = vectors.select(vector_column).mapInArrow(_adder(books, scale), "cell long, total long, count long")
        for cell, total, count in found.groupBy("cell").agg(F.sum("total"), F.sum("count")).collect():
            books.reshape(-1)[cell] = total // count
    return books


def _adder(books: np.ndarray, scale: int):
    """A task's sum and count for every component of every entry."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        codebooks = [Codebook(book) for book in books]
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for rows in row_groups(batches, _ROWS):
            vectors = _whole(rows.column(0), parts * width, scale)
            for part, codebook in enumerate(codebooks):
                own = vectors[:, part * width : (part + 1) * width]
                codes, _ = codebook.nearest(own)
                np.add.at(totals[part], codes, own)
                counts[part] += np.bincount(codes, minlength=entries)
        cells = np.flatnonzero(np.repeat(counts.ravel(), width))
        columns = [cells, totals.ravel()[cells], np.repeat(counts.ravel(), width)[cells]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["cell", "total", "count"])

    return add


def encode_vectors(table: DataFrame, codebooks: np.ndarray, vector_column: str = "embedding", scale: int = 4096) -> DataFrame:
    """The rows with a usable vector, the vector replaced by `code`, one byte a part, and `error`, the
    sum of the parts' squared distances from their entries. Columns with these names are replaced."""
    parts, _, width = codebooks.shape
    vectors = usable_vectors(table, vector_column, scale, parts * width)
    keep = [name for name in table.columns if name not in (vector_column, "code", "error")]
    vectors = vectors.select(*keep, vector_column)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        for rows in row_groups(batches, _ROWS):
            whole = _whole(rows.column(len(keep)), parts * width, scale)
            found = [book.nearest(whole[:, i * width : (i + 1) * width]) for i, book in enumerate(books)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield with_columns(rows, keep, code=pa.array([code.tobytes() for code in codes], pa.binary()), error=pa.array(error))

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in vectors.schema[: len(keep)])
    return vectors.mapInArrow(encode, f"{fields}{', ' * bool(keep)}code binary, error long")
