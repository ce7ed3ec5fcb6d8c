"""Finding passages that repeat themselves over and over, and collapsing them.

A run is a stretch of consecutive words in which words `period` apart are equal. Generated or broken
pages hold many: a menu repeated, a sentence stuck in a loop. A run of at least four periods contains a
pair of places i and i + period with i a multiple of three periods, so a harmonic grid of such pairs
meets every run. How far the two places agree, onward and backward, tells where the run ends.

That length comes from a difference cover: only the suffixes at positions whose remainder is in the
cover are sorted. Any two places reach a pair of sorted ones within a few words, which are compared
one by one; the rest is a minimum over the common lengths of neighbours in the sorted order, looked up
in a sparse table.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.common import document_columns, row_groups, words

#: Every remainder modulo 13 is a difference of two of these.
_COVER, _MODULUS = np.array([0, 1, 3, 9]), 13


def _shifts() -> np.ndarray:
    """Steps from positions i and i + d to a pair of sampled ones, by the remainders of i and d."""
    inside = np.isin(np.arange(2 * _MODULUS) % _MODULUS, _COVER)
    table = np.empty((_MODULUS, _MODULUS), np.int64)
    for i in range(_MODULUS):
        for d in range(_MODULUS):
            table[i, d] = next(s for s in range(_MODULUS) if inside[(i + s) % _MODULUS] and inside[(i + d + s) % _MODULUS])
    return table


_SHIFTS = _shifts()


class CommonPrefixes:
    """How many numbers two suffixes of a sequence have in common, for many pairs at once.

    The last number must occur nowhere else, so that no common part reaches beyond the end.
    """

    def __init__(self, numbers: np.ndarray):
        self.size = len(numbers)
        self.padded = np.concatenate([numbers, np.full(2 * _MODULUS, -1, numbers.dtype)])

    @functools.cached_property
    def sampled(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The place of each sampled suffix in their sorted order, and the sparse table of minima
        over the common lengths of neighbours in that order."""
        blocks = self.size // _MODULUS + 1
        at = (np.arange(blocks)[:, None] * _MODULUS + _COVER).ravel()
        at = np.minimum(at, self.size)
        columns = [self.padded[at + k] for k in range(_MODULUS - 1, -1, -1)]
        order = np.lexsort(columns)
        ranks, levels, step = self._ranks(order, columns), [], 1
        while True:
            levels.append((step, ranks))
            if ranks[order[-1]] == len(ranks) - 1 or step >= blocks:
                break
            # a suffix and the one `step` blocks on, both ranked, are ranked together
            later = np.full_like(ranks, -1)
            later[: -step * len(_COVER)] = ranks[step * len(_COVER) :]
            order = np.lexsort([later, ranks])
            ranks, step = self._ranks(order, [later, ranks]), 2 * step
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return places, self._minima(self._neighbours(at, order, levels))

    @staticmethod
    def _ranks(order: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Numbers that rise along `order`, equal where all columns are."""
        rises = np.zeros(len(order), np.int64)
        for column in columns:
            rises[1:] |= np.diff(column[order]) != 0
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(rises)
        return ranks

    def _neighbours(self, at: np.ndarray, order: np.ndarray, levels: list) -> np.ndarray:
        """Common length of each sampled suffix with the one before it in the sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for step, ranks in reversed(levels):
            equal = (ranks[np.minimum(a, len(ranks) - 1)] == ranks[np.minimum(b, len(ranks) - 1)]) & (np.maximum(a, b) < len(ranks))
            common += equal * step * _MODULUS
            a += equal * step * len(_COVER)
            b += equal * step * len(_COVER)
        left, right = at[order[:-1]] + common, at[order[1:]] + common
        alive = np.maximum(left, right) < self.size
        for k in range(_MODULUS):
            alive &= self.padded[np.minimum(left + k, self.size)] == self.padded[np.minimum(right + k, self.size)]
            common += alive
        return common

    @staticmethod
    def _minima(lengths: np.ndarray) -> list[np.ndarray]:
        table, width = [lengths], 1
        while 2 * width <= len(lengths):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length of the suffixes at `a` and at `b`, which differ pair by pair."""
        steps = _SHIFTS[a % _MODULUS, (b - a) % _MODULUS]
        common, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(_MODULUS):
            compared = steps[open_] > k
            equal = self.padded[a[open_] + k] == self.padded[b[open_] + k]
            common[open_[compared & equal]] += 1
            open_ = open_[~compared | equal]
            if not len(open_):
                return common
        places, table = self.sampled
        left, right = (places[self._number(x[open_] + steps[open_])] for x in (a, b))
        low, high = np.minimum(left, right), np.maximum(left, right)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            common[open_[here]] += np.minimum(table[k][low[here]], table[k][high[here] - 2**k])
        return common

    @staticmethod
    def _number(at: np.ndarray) -> np.ndarray:
        return at // _MODULUS * len(_COVER) + np.searchsorted(_COVER, at % _MODULUS)


def _grid(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Places i, multiples of three periods, with their periods up to `longest`; i + period < size."""
    split = min(longest, math.isqrt(size // 3) + 1)
    for period in range(1, split + 1):
        yield np.arange(0, size - period, 3 * period), period
    periods = np.arange(split + 1, longest + 1)
    while len(periods):
        for multiple in range(0, size // (3 * (split + 1)) + 1):
            inside = periods[: np.searchsorted((3 * multiple + 1) * periods, size)]
            yield 3 * multiple * inside, inside
        break


def runs(numbers: np.ndarray, longest: int, periods: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least `periods` periods and `least` numbers.

    Each stretch has its smallest period. Periods go up to `longest`. `periods` is 4 or more. The
    last number must occur nowhere else.
    """
    places, steps = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at, period in _grid(len(numbers), longest):
        met = np.flatnonzero(numbers[at] == numbers[at + period])
        places.append(at[met])
        steps.append(np.broadcast_to(period, at.shape)[met])
    at, period = np.concatenate(places), np.concatenate(steps)
    # three periods or more agree, so the pairs beside this one do on one side or both
    around = np.concatenate([[-1, -2], numbers, [-3, -4, -5]])
    same = [around[at + 2 + k] == around[np.minimum(at + 2 + k + period, len(around) - 1)] for k in (-2, -1, 1, 2)]
    near = (same[1] & (same[0] | same[2])) | (same[2] & same[3])
    at, period = at[near], period[near]
    if not len(at):
        return np.empty((0, 3), np.int64)
    onward = CommonPrefixes(numbers).between(at, at + period)
    backward = CommonPrefixes(np.append(numbers[::-1], -1)).between(len(numbers) - at, len(numbers) - at - period)
    length = backward + period + onward
    long = length >= np.maximum(least, periods * period)
    found = np.stack([at - backward, length, period], axis=1)[long]
    found = found[np.lexsort(found.T[::-1])]
    first = np.ones(len(found), bool)
    first[1:] = (np.diff(found[:, :2], axis=0) != 0).any(axis=1)
    return found[first]


def find_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its id, the runs in its whole text and the text with each run collapsed.

    Column runs is an array of (start, length, period) in words numbered from 0, in that order: every
    stretch of at least six words and four times its smallest period that cannot be extended.
    Column collapsed has the words, joined by one space, that are in no run or, in each run that has
    them, among its first `period` words. A null text has no words.
    """
    narrow = document_columns(docs, id_column, "text").toDF("doc_id", "text")
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            texts = [words(text) for text in rows.column("text").to_pylist()]
            found = _runs_of_texts(texts)
            collapsed = [b" ".join(_without_repeats(text, mine)).decode() for text, mine in zip(texts, found)]
            together = np.concatenate(found)
            offsets = np.concatenate([[0], np.cumsum(list(map(len, found)))])
            values = pa.StructArray.from_arrays([pa.array(column) for column in together.T], fields=list(item))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, pa.array(collapsed)], names=["doc_id", "runs", "collapsed"])

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    runs_type = "array<struct<start: long, length: long, period: long>>"
    return narrow.mapInArrow(search, f"doc_id {id_type}, runs {runs_type}, collapsed string")


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text. Texts of similar length are searched end to end, each closed by a
    number of its own, which no run crosses."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    numbers: dict[bytes, int] = {}
    by_length: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        if len(text) >= 6:
            by_length.setdefault(len(text).bit_length(), []).append(i)
    for members in by_length.values():
        joined: list[int] = []
        starts = []
        for i in members:
            starts.append(len(joined))
            joined += [numbers.setdefault(word, len(numbers)) for word in texts[i]]
            joined.append(-10 - i)
        all_runs = runs(np.array(joined, np.int64), max(len(texts[i]) for i in members) // 4)
        owner = np.searchsorted(starts, all_runs[:, 0], side="right") - 1
        for place in np.unique(owner):
            found[members[place]] = all_runs[owner == place] - [starts[place], 0, 0]
    return found


def _without_repeats(text: list[bytes], found: np.ndarray) -> list[bytes]:
    if not len(found):
        return text
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return [text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
