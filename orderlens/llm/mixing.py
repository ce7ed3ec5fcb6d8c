"""Mixing sources of text to target weights.

The words of each source, its documents laid end to end, form blocks of a fixed length. A source gets
as many slots of the mix as its target holds blocks, each in a shard drawn at random, so the sources
of a shard follow a multinomial distribution. Slots pass through a pseudorandom permutation of the
block numbers, a new one for every pass over the source, and meet the blocks by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, checkpointed

_BUCKETS = 4096  # parts of a source whose words are summed side by side
_CHUNK = 100_000  # slots made from one row
#: Multipliers of the permutations; no number under 10^18 is a multiple of all of them.
_PRIMES = (1_000_000_007, 1_000_000_009, 1_000_000_021)


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size and target, in words.

    Sources in order of their names, null last, weigh `weights`, repeating. They share `share` of all
    words by weight; a target stops at `most` times its source, and the others share the excess.
    `share` may not exceed `most`.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    named = named.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # the sources that reach their limits are those with the smallest limit for their weight
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    all_rows = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(all_rows)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = named.withColumn("total", total).withColumn("full", F.col("limit") <= level * F.col("weight"))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(all_rows), F.lit(0.0))
    target = F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / free)
    return full.select("source", "source_size", target.alias("target"))


def draw_slots(targets: DataFrame, block_words: int, shards: int, seed: int = 0) -> DataFrame:
    """The mix as slots: source, shard, slot and the number of the block that fills it."""
    size, target = F.col("source_size"), F.col("target")
    planned = targets.where("source_size > 0").withColumn("blocks", F.ceil(size / block_words))
    passes = F.floor(target / size)
    rest = F.round((target / size - passes) * F.col("blocks")).cast("long")
    planned = planned.withColumn("slots", passes * F.col("blocks") + rest).where("slots > 0")
    chunks = planned.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_CHUNK).cast("long"))))
    # many slots may come from one source, so its chunks are dealt out before they unfold; with a
    # number given, Spark does not put the few short rows back into one task
    last = F.least(F.col("first") + _CHUNK, F.col("slots")) - 1
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "source", "first").withColumn("slot", F.explode(F.sequence("first", last)))
    drawn = F.floor(F.col("slot") / F.col("blocks"))
    shard = F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards))
    return slots.select("source", shard.alias("shard"), "slot", _permuted(F.pmod("slot", "blocks"), F.col("blocks"), drawn, seed).alias("block"))


def _permuted(index: Column, count: Column, drawn: Column, seed: int) -> Column:
    """Where the permutation of 0 .. count - 1 for this source and pass sends an index."""
    prime = F.element_at(F.filter(F.array(*map(F.lit, _PRIMES)), lambda p: count % p != 0), 1)
    shift = F.pmod(F.xxhash64(F.lit(seed), F.col("source"), drawn), count)
    return ((index.cast("decimal(19,0)") * (prime % count).cast("decimal(18,0)") + shift) % count).cast("long")


def mix_documents(
    docs: DataFrame,
    block_words: int = 64,
    shards: int = 1024,
    seed: int = 0,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """Per row of `docs` (doc_id, text, source): its doc_id, source, size in words, source_size,
    target, and taken, the words that the mix takes from it, repeats counted.

    A null text has no words. Reruns over the same rows agree. Blocks cross documents, so a document
    may be taken in part; none is taken more often than `most` says.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS))
    sizes = docs.select("doc_id", "source", words.alias("size")).withColumn("bucket", bucket)
    sizes = checkpointed(sizes.withColumn("row", F.monotonically_increasing_id()))
    targets = source_targets(sizes, weights, share, most)

    in_bucket = Window.partitionBy("source", "bucket").orderBy("doc_id", "size", "row")
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    buckets = buckets.select("source", "bucket", (F.sum("words").over(by_bucket) - F.col("words")).alias("offset"))
    placed = sizes.withColumn("end", F.sum("size").over(in_bucket)).alias("d")
    same = F.expr("d.source <=> b.source and d.bucket = b.bucket")
    placed = placed.join(buckets.alias("b"), same).selectExpr("row", "d.source", "size", "offset + end - size as start")

    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin, stop = F.col("block") * block_words, (F.col("block") + 1) * block_words
    overlap = F.least(F.col("start") + F.col("size"), stop) - F.greatest(F.col("start"), begin)
    parts = parts.select("row", "source", "block", overlap.alias("words")).alias("p")
    drawn = draw_slots(targets, block_words, shards, seed).groupBy("source", "block").agg(F.count("*").alias("times"))
    # Spark takes unfolded rows for as few as they came from, and would send all blocks to every executor
    met = parts.join(drawn.alias("m").hint("merge"), F.expr("p.source <=> m.source and p.block = m.block"))
    taken = met.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))

    full = sizes.join(taken, "row", "left").alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
    return full.selectExpr("doc_id", "d.source", "size", "source_size", "target", "coalesce(taken, 0L) as taken")


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs`, all columns as they are, as often as the mix takes them.

    A row appears once for each time that all its words are taken; what is left over of them is the
    chance, fixed by the doc_id, of one appearance more. Rows that share a doc_id fare alike.
    """
    taken = mix_documents(docs, **options).groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("share"))
    chance = F.pmod(F.xxhash64(F.lit("appearance"), "doc_id"), F.lit(2**20)) / 2**20
    times = taken.select(F.col("doc_id").alias("key"), F.floor(F.col("share") + chance).cast("int").alias("times")).where("times > 0")
    mixed = docs.join(times, F.col("doc_id").eqNullSafe(F.col("key")))
    return mixed.withColumn("appearance", F.explode(F.sequence(F.lit(1), "times"))).select(*(docs[name] for name in docs.columns))
