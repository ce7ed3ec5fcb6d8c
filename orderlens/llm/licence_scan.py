"""Finding licence texts and notices in documents.

Lines and paragraphs are normalised and compared with licence templates by the Dice
coefficient over word bigrams. Two texts can only be alike if their sizes are, so most templates are
ruled out by length before any bigram is looked at. A notice within a longer text is found by
windows of its template's length, laid where the two share a pair of words.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.licence_texts import LICENCE_TEXTS, NAMING_PAIRS


def normalised_words(text: Column) -> Column:
    """Lower-case words and numbers; everything else separates them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda a, b: F.concat(a, F.lit(" "), b))


def bigrams(words: Column) -> Column:
    """The different pairs of neighbouring words."""
    return F.array_distinct(_pairs(words))


def licence_templates(docs: DataFrame, texts: dict[str, list[str]], least: float) -> DataFrame:
    """(size, licence, template): the bigrams of each template, once for every size that a text may
    have to be alike. As many rows as the templates have words, so they can be broadcast."""
    rows = [(licence, text) for licence, variants in texts.items() for text in variants]
    plain = docs.sparkSession.createDataFrame(rows, "licence string, text string").select("licence", normalised_words(F.col("text")).alias("words"))
    found = plain.select("licence", bigrams(F.col("words")).alias("template"))
    bound = least / (2 - least)  # the smaller of two alike sets has at least this share of the larger
    own = F.size("template")
    sizes = F.sequence(F.ceil(own * bound).cast("int"), F.floor(own / bound).cast("int"))
    return found.select(F.explode(sizes).alias("size"), "licence", "template")


def _alike(grams: Column, template: Column, score: Column, least: float) -> Column:
    """Whether the score suffices and the text has all pairs that name the template's licence."""
    naming = F.filter(template, lambda pair: pair.rlike(NAMING_PAIRS))
    return (score >= least) & (F.size(F.array_except(naming, grams)) == 0)


def template_anchors(texts: dict[str, list[str]], least: float) -> list[tuple[str, int, int, str, list[str]]]:
    """(anchor, place, length, licence, template): pairs of words that lead to each template.

    A window that is alike lacks at most a share 1 - `least` of the template's pairs, so it holds one
    of any larger number of them. The longest pairs are taken, as they are rarest in other texts.
    """
    rows = []
    for licence, variants in texts.items():
        for text in variants:
            words = re.sub(r"[\W_]+", " ", text.lower()).split()
            places = {f"{a} {b}": i for i, (a, b) in reversed([*enumerate(zip(words, words[1:]))])}
            anchors = sorted(places, key=lambda pair: (-len(pair), pair))[: math.floor((1 - least) * len(places) + 1e-9) + 1]
            rows += [(anchor, places[anchor], len(words), licence, [*places]) for anchor in anchors]
    return rows


def notices_within(docs: DataFrame, texts: dict[str, list[str]], least: float) -> DataFrame:
    """Per document and licence: doc_id, licence, score and places, of windows over all words.

    Of windows that overlap, the one most like its template counts, and of equals the longest.
    """
    rows = template_anchors(texts, least)
    anchors = docs.sparkSession.createDataFrame(rows, "anchor string, place int, length int, licence string, template array<string>")
    worded = docs.where("text is not null").select("doc_id", normalised_words(F.col("text")).alias("words"))
    known = F.array(*map(F.lit, sorted({row[0] for row in rows})))
    # few texts hold any anchor, and only their words become rows
    near = worded.where(F.arrays_overlap(_pairs(F.col("words")), known)).withColumn("row", F.monotonically_increasing_id())
    found = near.select("doc_id", "row", "words", F.posexplode(_pairs(F.col("words"))).alias("at", "anchor"))
    reach = max(row[2] for row in rows)
    around = F.greatest(F.col("at") - reach, F.lit(0)).alias("first")
    found = found.where(F.col("anchor").isin([row[0] for row in rows])).select("doc_id", "row", "at", "anchor", "words", around)
    found = found.withColumn("words", F.slice("words", F.col("first") + 1, F.lit(2 * reach)))
    met = found.join(F.broadcast(anchors), "anchor").withColumn("start", F.greatest(F.col("at") - F.col("place"), F.lit(0)))
    window = F.slice("words", F.col("start") - F.col("first") + 1, F.col("length"))
    laid = met.withColumn("grams", bigrams(window)).drop("words")
    score = 2 * F.size(F.array_intersect("grams", "template")) / (F.size("grams") + F.size("template"))
    alike = laid.where(_alike(F.col("grams"), F.col("template"), score, least)).withColumn("score", score).withColumn("end", F.col("start") + F.col("length"))
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = alike.withColumn("opens", F.when(F.col("start") < reached, 0).otherwise(1))
    spots = opens.withColumn("spot", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.max(F.struct("score", "length", "licence", F.xxhash64("grams").alias("unit"))).alias("best")
    nearest = spots.groupBy("doc_id", "row", "spot").agg(best)
    return nearest.groupBy("doc_id", "best.licence").agg(F.max("best.score").alias("score"), F.countDistinct("best.unit").alias("places"))


def scan_licences(docs: DataFrame, least: float = 0.8, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Per document and licence found: doc_id, licence, score (the best Dice coefficient) and places,
    the number of different units, or of different windows within the text, that reach `least`.

    A unit is a line or a paragraph between empty lines, at least half as long as the shortest
    template and at most twice as long as the longest. It counts for the licence it resembles most, of those whose name and
    version it gives if the template does. A document without a licence, and one whose text is null, has no row.
    Rows with equal doc_id count as one document.
    """
    texts = LICENCE_TEXTS if texts is None else texts
    templates = licence_templates(docs, texts, least)
    lengths = [len(text) for variants in texts.values() for text in variants]
    units = F.array_distinct(F.concat(F.split("text", r"\n"), F.split("text", r"\n\s*\n")))
    fitting = F.filter(units, lambda unit: F.length(unit).between(min(lengths) // 2, 2 * max(lengths)))
    lines = docs.where("text is not null").select("doc_id", F.explode(fitting).alias("unit"))
    worded = lines.select("doc_id", normalised_words(F.col("unit")).alias("words"))
    grams = worded.select("doc_id", bigrams(F.col("words")).alias("grams"))
    grams = grams.withColumn("size", F.coalesce(F.size("grams"), F.lit(0)))
    score = 2 * F.size(F.array_intersect("grams", "template")) / (F.col("size") + F.size("template"))
    alike = grams.join(F.broadcast(templates), "size").where(_alike(F.col("grams"), F.col("template"), score, least))
    scored = alike.select("doc_id", F.xxhash64("grams").alias("unit"), "licence", score.alias("score"))
    nearest = scored.groupBy("doc_id", "unit").agg(F.max(F.struct("score", "licence")).alias("best"))
    whole = nearest.groupBy("doc_id", "best.licence").agg(F.max("best.score").alias("score"), F.count("*").alias("places"))
    both = whole.unionByName(notices_within(docs, texts, least))
    return both.groupBy("doc_id", "licence").agg(F.max("score").alias("score"), F.max("places").alias("places"))
