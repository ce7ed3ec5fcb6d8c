"""Judging the quality of whole texts by rules, the most useful rule first.

Every text is measured once. Then rules follow each other until one rejects the text. Their order is
learnt from a sample: what a rule costs and how many texts it rejects there decide its place, so most
bad texts fall early and the slow rules see few. The verdict is the same in any order.
"""

from __future__ import annotations

import re
import time
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.common import document_columns, filter_texts, row_groups, with_columns

_SYMBOL = re.compile(r"[#*$%&|<>]")
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class Measured:
    """A text with its words and counts."""

    text: str
    words: list[str]
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def measure(text: str | None) -> Measured:
    """Count what the rules need: n_dup_lines are lines with a word that equal an earlier line;
    n_repeat_words are the words in three-word windows that occur at least twice in the text."""
    text = text or ""
    words = [word.decode("utf-8", "surrogatepass") for word in text.encode("utf-8", "surrogatepass").split()]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    chars = sum(map(len, words))
    return Measured(text, words, len(words), chars, len(_SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[str], window: int = 3) -> int:
    """The number of words covered by windows that occur more than once."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    windows = ids[:count]
    for shift in range(1, window):
        # distinct windows are numbered anew before each step, which keeps the products exact
        windows = windows * len(numbers) + ids[shift : shift + count]
        _, windows, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(times[windows] > 1)
    for shift in range(window):
        covered[starts + shift] = True
    return int(covered.sum())


def too_short_or_repetitive(m: Measured) -> bool:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words


def _letters(m: Measured) -> float:
    return sum(any(map(str.isalpha, word)) for word in m.words) / m.n_words


#: What rejects a text that has at least 50 words.
RULES: dict[str, Callable[[Measured], bool]] = {
    "symbols: over one per ten words": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated lines: over half": lambda m: 2 * m.n_dup_lines > m.text.count("\n") + 1,
    "word length: mean under 3 or over 12": lambda m: not 3 * m.n_words <= m.word_chars <= 12 * m.n_words,
    "letters: in under 80 % of the words": lambda m: _letters(m) < 0.8,
    "capitals: over half of the words": lambda m: 2 * sum(map(str.isupper, m.words)) > m.n_words,
    "compression: to under a tenth": lambda m: 10 * len(zlib.compress(m.text.encode("utf-8", "surrogatepass"), 1)) < len(m.text),
}


def order_rules(texts: list[str], rules: dict[str, Callable[[Measured], bool]]) -> list[str]:
    """Names of the rules, by rejected texts per second on the given texts, the best first."""
    measured = [m for m in map(measure, texts) if not too_short_or_repetitive(m)]
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sum(map(rejects, measured))
        worth[name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda name: -worth[name])


def judge_quality(
    docs: DataFrame,
    rules: dict[str, Callable[[Measured], bool]] | None = None,
    sample_texts: int = 500,
    id_column: str = "doc_id",
) -> DataFrame:
    """Per row of `docs`: its id, the counts of its whole text, base_failed and kept.

    base_failed says that the text is too short or repetitive; kept, that neither this nor a rule
    rejects it. A null text has no words and fails. `sample_texts` bounds the texts on which the
    order of the rules is estimated; it changes the time taken, never a verdict.
    """
    narrow = document_columns(docs, id_column, "text").toDF("doc_id", "text")
    cascade = _cascade(narrow, rules, sample_texts)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            measured = [measure(text) for text in rows.column("text").to_pylist()]
            failed = [too_short_or_repetitive(m) for m in measured]
            kept = [not bad and _passes(m, cascade) for m, bad in zip(measured, failed)]
            counts = {name: pa.array([getattr(m, name) for m in measured], pa.int64()) for name in _MEASURES}
            yield with_columns(rows, ["doc_id"], **counts, base_failed=pa.array(failed), kept=pa.array(kept))

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _MEASURES)
    return narrow.mapInArrow(judge, f"doc_id {id_type}, {counts}, base_failed boolean, kept boolean")


def drop_poor(docs: DataFrame, rules: dict[str, Callable[[Measured], bool]] | None = None, sample_texts: int = 500) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text the rules keep."""
    cascade = _cascade(docs, rules, sample_texts)

    def keep(texts: list[str | None]) -> list[bool]:
        return [not too_short_or_repetitive(m) and _passes(m, cascade) for m in map(measure, texts)]

    return filter_texts(docs, keep)


def _cascade(docs: DataFrame, rules: dict[str, Callable[[Measured], bool]] | None, sample_texts: int) -> list:
    rules = RULES if rules is None else rules
    texts = docs.select("text").where("text is not null")
    share = min(1.0, 4 * sample_texts / max(1, docs.count()))
    sample = [row["text"] for row in texts.sample(share, seed=1).limit(sample_texts).collect()]
    return [rules[name] for name in order_rules(sample, rules)]


def _passes(m: Measured, cascade: list) -> bool:
    return not any(rejects(m) for rejects in cascade)
