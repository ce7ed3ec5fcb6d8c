"""Scoring texts for toxicity by a learnt lexicon, misspelled terms included.

Labelled texts give the lexicon: beginnings of words, or whole words, that mark toxic texts. Its trie
is intersected with Levenshtein automata, so one walk over a word finds the terms within an edit or
two. What stands around a term then tells abuse from quotation.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import Remembered, checkpointed, document_columns, filter_texts, row_groups, with_columns

_END = "$"  # closes a word; a term that ends with it is a whole word, any other a beginning
_NOT_LETTER = re.compile(r"[\W\d_]+")
_LOOKALIKES = str.maketrans("013457@", "oieasta")
_QUOTES = "\"'“”„«»‘’‹›"
#: Words that report what others said, and words that address the reader.
_REPORTING = set("said says wrote called quote quoted word term insult slur sagte wort beleidigung dit mot insulte dijo palabra insulto".split())
_ADDRESS = set("you your you're youre u du dich dein ihr tu toi ton vous te tú usted".split())
_WINDOW = 5


class LexiconAutomaton:
    """Finds the lexicon term nearest to a word's beginning.

    Terms of at least 5 letters allow one edit, of at least 10 two. States are sets of trie nodes with
    the edits used; each is computed when first reached and kept, so common beginnings cost a lookup.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, str] = {}
        self.reach = [0]  # most edits that a term below the node allows
        for term in sorted(terms):
            letters = len(term.rstrip(_END))
            edits = (letters >= 5) + (letters >= 10)
            node = 0
            self.reach[0] = max(self.reach[0], edits)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][char]
                self.reach[node] = max(self.reach[node], edits)
            self.term_at[node] = term
        self._forget()

    def _forget(self) -> None:
        self.steps: dict[tuple[int, str], int] = {}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.hits: list[tuple[int, str] | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and edits, and with those that skipping letters
        of a term reaches."""
        queue = list(nodes.items())
        while queue:
            node, edits = queue.pop()
            for child in self.children[node].values():
                if edits < self.reach[child] and nodes.get(child, 9) > edits + 1:
                    nodes[child] = edits + 1
                    queue.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.hits.append(min(((e, self.term_at[n]) for n, e in nodes.items() if n in self.term_at), default=None))
        return self.numbers[key]

    def _step(self, state: int, char: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            moves = [(child, edits + (c != char)) for c, child in self.children[node].items()]
            if node:  # no letters may precede a term, so that the search stays at the word's beginning
                moves.append((node, edits + 1))
            for reached, used in moves:
                if used <= self.reach[reached] and used < after.get(reached, 9):
                    after[reached] = used
        return self._state(after)

    def find(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the nearest term, or None."""
        if len(self.steps) > 2_000_000:
            self._forget()
        state, best = self.start, None
        for char in word + _END:
            if (after := self.steps.get((state, char))) is None:
                after = self.steps[state, char] = self._step(state, char)
            state = after
            hit = self.hits[state]
            if hit and (best is None or hit < best):
                best = hit
            if not self.states[state] or best and not best[0]:
                break
        return best


@dataclass
class ToxicityModel:
    """Log-odds of each (edits, term), and the line that turns a text's evidence into a score."""

    weights: dict[tuple[int, str], float] = field(default_factory=dict)
    offset: float = -2.0
    slope: float = 1.0

    @functools.cached_property
    def scorer(self) -> Scorer:
        """Made on first use and then kept, so once for each worker process that holds the model."""
        return Scorer(self)


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = LexiconAutomaton({term for _, term in model.weights})
        self.found = Remembered(lambda tokens: map(self._find, tokens), entries=100_000)

    def _find(self, token: str) -> tuple[int, str] | None:
        word = plain_word(token)
        return self.automaton.find(word) if word else None

    def hits(self, texts: list[str]) -> list[dict[tuple[int, str], float]]:
        """Per text, each found (edits, term) with the strength that its context leaves it."""
        tokens = [text.lower().split() for text in texts]
        out = []
        for row, values in zip(tokens, self.found.values(tokens)):
            hits: dict[tuple[int, str], float] = {}
            for place, hit in enumerate(values):
                if hit:
                    hits[hit] = max(hits.get(hit, 0.0), context_strength(row, place))
            out.append(hits)
        return out

    def evidence(self, hits: dict[tuple[int, str], float]) -> float:
        return sum(self.model.weights.get(hit, 0.0) * strength for hit, strength in hits.items())

    def scores(self, texts: list[str]) -> list[float]:
        line = (self.model.offset + self.model.slope * self.evidence(hits) for hits in self.hits(texts))
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in line]


def plain_word(token: str) -> str:
    """A lower-case token as its letters alone, digits in it read as the letters they resemble."""
    if token.isalpha():
        return token
    core = token.strip(".,;:!?()[]{}*#%&|<>$" + _QUOTES)
    return _NOT_LETTER.sub("", core.translate(_LOOKALIKES)) if any(map(str.isalpha, core)) else ""


def context_strength(tokens: list[str], place: int) -> float:
    """1 for a bare term, more beside words that address somebody, less if quoted or reported."""
    around = tokens[max(0, place - _WINDOW) : place + _WINDOW + 1]
    strength = 1.0
    if tokens[place][0] in _QUOTES and tokens[place].rstrip(".,;:!?")[-1:] in _QUOTES:
        strength *= 0.5
    if not _REPORTING.isdisjoint(around):
        strength *= 0.6
    if not _ADDRESS.isdisjoint(around):
        strength *= 1.3
    return strength


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", texts_per_label: int = 2000, stretches: int = 10, chars: int = 2000
) -> ToxicityModel:
    """Fit a model to the texts of `docs` that `labels` (id, toxic) marks with 0 or 1.

    Per label, the `texts_per_label` ids with the lowest hashes are the sample, so memory is bounded
    and reruns agree. Only these texts are read; terms are counted and found in Spark, so that no text
    reaches the driver. Equal texts count once. A text longer
    than `stretches` times `chars` characters is represented by so many stretches of that length,
    spread evenly from its beginning to its end. Null texts and other labels take no part. With one
    label only, every text scores the same, under 0.5.
    """
    marked = labels.select(labels[id_column].alias("id"), labels["toxic"].cast("int").alias("toxic")).where("id is not null")
    first = [marked.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(texts_per_label) for label in (0, 1)]
    narrow = document_columns(docs, id_column, "text").toDF("id", "text").where("text is not null")
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(stretches - 1)),
        lambda i: F.substring("text", (1 + i * (F.length("text") - chars) / (stretches - 1)).cast("int"), F.lit(chars)),
    )
    part = F.when(F.length("text") <= stretches * chars, F.col("text")).otherwise(F.array_join(spread, "\n"))
    chosen = narrow.join(F.broadcast(first[0].unionAll(first[1])), "id").select(part.alias("text"), "toxic")
    sample = checkpointed(chosen.distinct())
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    terms = _choose_terms(sample)
    scorer = Scorer(ToxicityModel({(0, term): 1.0 for term in terms}))
    hits, labels = _find_terms(sample, terms)
    toxic, clean = (Counter(hit for found, y in zip(hits, labels) if y == label for hit in found) for label in (1, 0))
    for edits, term in {*toxic, *clean, *scorer.model.weights, *((e, t) for t in terms for e in (1, 2))}:
        # an unseen misspelling counts half as much for each edit as the term itself
        prior = 2.0 / 2**edits
        odds = (toxic[edits, term] + prior) / (sum(labels == 1) + 2) / ((clean[edits, term] + 0.5) / (sum(labels == 0) + 2))
        scorer.model.weights[edits, term] = max(0.0, math.log(odds))
    evidence = np.array([scorer.evidence(found) for found in hits])
    scorer.model.offset, scorer.model.slope = _fit_line(evidence, labels)
    return scorer.model


def _find_terms(sample: DataFrame, terms: list[str]) -> tuple[list[dict[tuple[int, str], float]], np.ndarray]:
    """What `Scorer.hits` finds in each text of the sample, and the labels, in order of the texts."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(ToxicityModel({(0, term): 1.0 for term in terms}))
        for rows in row_groups(batches):
            hits = scorer.hits(rows.column("text").to_pylist())
            found = [[{"edits": e, "term": term, "strength": s} for (e, term), s in row.items()] for row in hits]
            yield with_columns(rows, ["text", "toxic"], hits=pa.array(found, hit_type))

    hit_type = pa.list_(pa.struct([("edits", pa.int32()), ("term", pa.string()), ("strength", pa.float64())]))
    found = sample.mapInArrow(find, "text string, toxic int, hits array<struct<edits: int, term: string, strength: double>>")
    rows = found.orderBy("text", "toxic").select("toxic", "hits").collect()
    return [{(edits, term): strength for edits, term, strength in row["hits"]} for row in rows], np.array([row["toxic"] for row in rows])


def _word_pairs(sample: DataFrame) -> DataFrame:
    """(toxic, before, word): each word with the one before it, once for each label."""

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, 64):
            pairs = set()
            for text, label in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()):
                found = [plain_word(token) + _END for token in text.lower().split()]
                pairs.update(zip([label] * len(found), ["", *found], found))
            columns = list(zip(*pairs)) or [[], [], []]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, (pa.int32(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["toxic", "before", "word"])

    return sample.mapInArrow(pair, "toxic int, before string, word string").distinct()


def _choose_terms(sample: DataFrame, least_gain: float = 20.0, least_ratio: float = 8.0, most: int = 2000) -> list[str]:
    """Beginnings of words, and whole words, that occur far more often in toxic texts.

    The measure is the log-likelihood ratio of how often a term follows another word each time, so
    that copied texts and passages count once. Of terms that begin alike, the one with the most
    evidence stands for the others; among equals the longest, which errs least.
    """
    pairs = _word_pairs(sample).groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    pairs = checkpointed(pairs)
    totals = [total or 0 for total in pairs.agg(F.sum("clean"), F.sum("toxic")).first()]
    ends = F.sequence(F.lit(4), F.least(F.length("word"), F.lit(12)))
    beginnings = pairs.where(F.length("word") >= 4).withColumn("term", F.explode(F.transform(ends, lambda end: F.substring("word", F.lit(1), end))))
    counts = beginnings.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = (F.col("toxic") + 0.5) / (totals[1] + 1) / ((F.col("clean") + 0.5) / (totals[0] + 1))
    gains = {}
    for term, clean, toxic in counts.where((F.col("toxic") >= 4) & (ratio >= least_ratio)).collect():
        expected = (toxic + clean) * totals[1] / sum(totals)
        other = clean * math.log(clean / (toxic + clean - expected)) if clean else 0.0
        gain = 2 * (toxic * math.log(toxic / expected) + other)
        if gain >= least_gain:
            gains[term] = gain
    chosen: list[str] = []
    for term in sorted(gains, key=lambda t: (-gains[t], -len(t), t)):
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            chosen.append(term)
        if len(chosen) == most:
            break
    return chosen


def _fit_line(evidence: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> tuple[float, float]:
    """Offset and slope of a logistic regression on one value, by Newton's method."""
    x = np.stack([np.ones(len(evidence)), evidence], axis=1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -50, 50)))
        slope = x.T @ (labels - p) - penalty * theta
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(2)
        theta = theta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(theta[0]), max(0.0, float(theta[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its id and the score of its whole text, 0 to 1, higher if likelier toxic.

    A null or empty text scores as one without any term.
    """
    narrow = document_columns(docs, id_column, "text").toDF("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer
        for rows in row_groups(batches):
            scores = scorer.scores([text or "" for text in rows.column("text").to_pylist()])
            yield with_columns(rows, ["doc_id"], score=pa.array(scores, pa.float64()))

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(score, f"doc_id {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text scores under `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: [score < least for score in shared.value.scorer.scores([t or "" for t in texts])])
