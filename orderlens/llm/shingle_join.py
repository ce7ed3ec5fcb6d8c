"""Linking documents whose sets of word shingles have a high Jaccard similarity.

The join is exact. Two sets of similar size and high similarity differ in few shingles. If hashing
deals the shingles out to more segments than that, some segment holds the same subset in both sets,
so equal subsets are candidates. How many segments there are depends on the band of sizes.

What a segment is worth depends on its content. Shingles that many documents share would make
candidates of them all, so they are left out of the segments. A document that then has too few
segments with content also indexes each subset less one shingle, which finds segments that differ
by one; if that is not enough either, it indexes single shingles, the rarest first.

Documents with equal sets are one node, and only one document of each node is indexed and compared.

Documents already known to be connected need no comparing. So each set that documents share is first
compared with one of its documents, a document with one other a turn. What remains apart is compared in
full, first keeping only pairs that connect something new, then, once these are checked, all that are
left. A comparison first looks at small bit maps of the sets or, where many meet many, at two bytes of
each shingle. Both can only overstate a similarity, and whole shingles decide.
Only the sets of pairs that pass are made again from their texts and moved.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import broadcast_if_small, checkpointed, document_columns, row_groups, rows_with, with_columns, words
from orderlens.llm.graph import Connected, connected_components, connecting_edges, new_edges

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_LAST = np.uint64(1)  # this bit of a signature marks single shingles, which many documents may share
_FEW = 8  # so many nodes in a bucket are compared pair by pair


def _mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that scatters them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Per text, its different shingles of `width` words as sorted 64-bit hashes, A-Z lower-cased.

    Fewer words are one shingle together; no words, none.
    """
    sets = []
    for text in texts:
        hashes = list(map(xxhash.xxh3_64_intdigest, words(text, lower=True)))
        found = np.array(hashes, np.uint64)
        count = max(1, len(found) - width + 1) if len(found) else 0
        shingles = np.full(count, min(len(found), width), np.uint64)
        for shift in range(min(len(found), width)):
            shingles = shingles * _MULTIPLIER + found[shift : shift + count]
        sets.append(np.unique(_mixed(shingles)))
    return sets


def signatures(shingles: np.ndarray, common: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """What to index a set under, so that sets with a similarity of `percent` or more meet.

    `common` holds the shingles that many documents share, sorted by hash, and `frequency` how many
    those are. Sizes form bands that double; a set near the end of its band also joins the next one.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    largest_partner = 100 * size // percent
    at = np.searchsorted(common, shingles)
    is_common = (common[np.minimum(at, len(common) - 1)] == shingles) if len(common) else np.zeros(size, bool)
    rare, shared = shingles[~is_common], shingles[is_common]
    shared = shared[np.argsort(frequency[at[is_common]], kind="stable")]
    out, singles = [], []
    for band in {size.bit_length(), largest_partner.bit_length()}:
        partner = min(largest_partner, 2**band - 1)
        needed = (100 - percent) * (size + partner) // (100 + percent) + 1
        segments = max(1, 2 * 2**band // 5)
        salt = _mixed(np.array([band], np.uint64))
        segment = ((rare >> _HALF) * np.uint64(segments)) >> _HALF
        starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
        subsets = np.add.reduceat(rare, starts) if len(starts) else rare
        places = _mixed(segment[starts] + salt)
        out.append(_mixed(subsets[:needed] + places[:needed]))
        if len(starts) >= needed:
            continue
        counts = np.diff(starts, append=len(rare))
        several = np.repeat(counts > 1, counts)
        out.append(_mixed((np.repeat(subsets + places, counts) - rare)[several]))
        if len(starts) + np.count_nonzero(counts > 1) < needed:
            rarest = np.concatenate([rare, shared])[:needed]
            singles.append(_mixed(rarest ^ _mixed(salt)))
    return np.unique(np.concatenate([np.concatenate(out) & ~_LAST, *(found | _LAST for found in singles)]))


def common_shingles(docs: DataFrame, sample_texts: int = 8192, least: int = 2, most: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found in at least `least` texts of a random sample, sorted by hash, and in how many.

    They only steer what documents are indexed under. Any list gives the same links, at another cost.
    """
    share = min(1.0, sample_texts / max(1, docs.count()))

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            found = np.concatenate(shingle_sets(rows.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    counted = docs.select("text").sample(share, seed=1).mapInArrow(shingle, "shingle long").groupBy("shingle").count()
    rows = counted.where(F.col("count") >= least).orderBy(F.desc("count"), "shingle").limit(most).toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["count"].to_numpy(np.int64)[order]


def link_documents(docs: DataFrame, percent: int = 75, star_rounds: int = 2) -> DataFrame:
    """Per row of `docs` (doc_id, a whole number, and text): doc_id, n_shingles and component_id.

    Documents link if their sets have a Jaccard similarity of `percent` or more; component_id is the
    smallest doc_id that links reach. Equal sets are one node of the graph, so copies cost nothing
    more. Documents without words link with nothing, and neither do rows without a doc_id, whose
    component_id is null.
    """
    docs = document_columns(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            sets = shingle_sets(rows.column("text").to_pylist())
            added = {"node": _nodes(sets), "n_shingles": np.array(list(map(len, sets)), np.int64), "bits": [bit_map(short_form(found)) for found in sets]}
            yield with_columns(rows, ["doc_id"], **{name: pa.array(values) for name, values in added.items()})

    signed = checkpointed(docs.mapInArrow(describe, "doc_id long, node long, n_shingles long, bits binary"))
    members = signed.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = checkpointed(members)
    buckets = _buckets(rows_with(docs, members, "doc_id"), percent)
    compared = checkpointed(buckets.select("node").distinct().join(members, "node"))
    maps = checkpointed(rows_with(signed, compared, "doc_id").select("node", F.struct("n_shingles", "bits").alias("map")))
    crowded = buckets.groupBy("low", "high").agg(F.count("*").alias("n")).where(F.col("n") > _FEW)
    crowded = buckets.join(crowded, ["low", "high"]).select("node").distinct()
    forms = checkpointed(_sets_of(crowded, docs, compared, short_form).toDF("node", "short"))

    def near(roots: DataFrame, turn: int) -> DataFrame:
        apart = buckets.join(roots, "node")
        if turn < star_rounds:
            return _near_stars(apart, maps, percent, turn)
        return _near_in_buckets(apart, maps, forms, percent, every=turn > star_rounds)

    def joined(groups: DataFrame, turn: int) -> DataFrame:
        # what a step has shuffled can go once no name holds its rows, so each turn is a call of its own
        roots = broadcast_if_small(groups)
        links = _linked(checkpointed(near(roots, turn)), docs, compared, percent)
        ends = links.join(roots.withColumnsRenamed({"node": "a", "root": "a_root"}), "a")
        ends = ends.join(roots.withColumnsRenamed({"node": "b", "root": "b_root"}), "b")
        merged = connected_components(ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))).toDF("root", "to")
        return checkpointed(groups.join(merged, "root", "left").select("node", F.coalesce("to", "root").alias("root")))

    groups = checkpointed(buckets.select("node").distinct().withColumn("root", F.col("node")))
    for turn in range(star_rounds + 2):
        groups = joined(groups, turn)

    rooted = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(least, "root").select("node", "component_id")
    linked = signed.where("n_shingles > 0").join(components, "node", "left")
    linked = linked.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    return linked.unionAll(signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """A number that stands for the whole set."""
    return np.array([xxhash.xxh3_64_intdigest(found.tobytes()) for found in sets], np.uint64).view(np.int64)


def _buckets(docs: DataFrame, percent: int, salts: int = 1024, passes: int = 2) -> DataFrame:
    """(low, high, node): the nodes that share a signature.

    Signatures whose nodes have the same least and greatest member are one bucket, named for these.
    All signatures take more room than anything else here, and most occur once. So they are shuffled in
    `passes` parts, each made from the texts anew and gone from the disks before the next.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    single = "signature & 1 = 1"
    # the parts are not given names, which would keep their shuffle files
    met = [checkpointed(_met_signatures(docs, common, percent, salts, part, passes)) for part in range(passes)]
    met = functools.reduce(DataFrame.unionAll, met)
    singles = met.where(single)
    ends = singles.groupBy("signature").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    shared = met.where(f"not ({single})").unionByName(singles.select("signature", "node").join(ends, "signature"))
    return checkpointed(shared.select("low", "high", "node").distinct())


def _met_signatures(docs: DataFrame, common: Broadcast, percent: int, salts: int, part: int, passes: int) -> DataFrame:
    """(signature, node, low, high): of one part of all signatures those that several nodes may share,
    with the least and greatest node found so far."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            sets = shingle_sets(rows.column("text").to_pylist())
            found = [signatures(shingles, *common.value, percent) for shingles in sets]
            found = [values[(values >> _LAST) % np.uint64(passes) == part] for values in found]
            nodes = np.repeat(_nodes(sets), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(nodes)], names=["signature", "node"])

    entries = docs.select("text").mapInArrow(index, "signature long, node long")
    # few nodes share a subset of rare shingles, so these meet in one task; those of a single shingle
    # may be many and are first dealt out
    single = "signature & 1 = 1"
    together = Window.partitionBy("signature", F.expr(f"if({single}, pmod(node, {salts}), 0)"))
    ends = entries.withColumns({"low": F.min("node").over(together), "high": F.max("node").over(together)})
    return ends.where(f"low < high or {single}")


def _near_stars(apart: DataFrame, maps: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (a, b) of a node and one that a bucket of it has chosen, others each turn.

    Nodes that are connected already form no pair. Of the chosen nodes to which a link is possible, each
    node gets one, so that the pairs are no more than the nodes, however many buckets they share.
    """
    order = F.struct(F.xxhash64(F.lit(turn), "node"), "node", "root")
    chosen = apart.groupBy("low", "high").agg(F.min(order).alias("chosen"))
    pairs = apart.join(chosen, ["low", "high"]).where("root <> chosen.root").select(F.col("node").alias("a"), F.col("chosen.node").alias("b"))
    near = _near_pairs(pairs.distinct(), maps, percent)
    return near.groupBy("a").agg(F.min_by("b", F.struct(F.xxhash64(F.lit(turn), "b"), "b")).alias("b"))


def _near_pairs(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bit maps leave a link possible."""
    met = pairs.join(maps.toDF("b", "b_map"), "b").join(maps.toDF("a", "a_map"), "a")

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            ends = [[_unpacked(found) for found in rows.column(name).to_pylist()] for name in ("a_map", "b_map")]
            yield rows.select(["a", "b"]).filter(pa.array([perhaps_similar(*a, *b, percent) for a, b in zip(*ends)], pa.bool_()))

    return met.select("a", "b", "a_map", "b_map").mapInArrow(choose, "a long, b long")


def _near_in_buckets(apart: DataFrame, maps: DataFrame, forms: DataFrame, percent: int, every: bool, block: int = 64) -> DataFrame:
    """Pairs of nodes in a bucket that are not connected and that may be linked.

    Without `every`, pairs are left out that others would connect if all were links. So a large group of
    near copies gives few pairs for each node, and hardly any are left afterwards.
    Where few nodes share a bucket, their pairs are formed and their bit maps compared. The nodes of
    other buckets form blocks with their short forms, and blocks of a bucket meet, so that no task holds
    a whole bucket and no row stands for a single pair. Most nodes of a large bucket are connected by
    now; these have blocks of their own, which only meet those of the other nodes.
    """
    roots = apart.groupBy("low", "high", "root").agg(F.count("*").alias("n"))
    several = roots.groupBy("low", "high").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main"))
    nodes = apart.join(several.where("most < n"), ["low", "high"])
    few = nodes.where(F.col("n") <= _FEW).select("low", "high", "node", "root")
    pairs = few.toDF("low", "high", "a", "a_root").join(few.toDF("low", "high", "b", "b_root"), ["low", "high"])
    pairs = _near_pairs(pairs.where("a > b and a_root <> b_root").select("a", "b").distinct(), maps, percent)
    pairs = pairs if every else pairs.mapInArrow(new_edges, "a long, b long")

    # part 0 and above: nodes outside the bucket's largest connected group; below: that group
    part = F.expr(f"if(root = main, -1 - pmod(xxhash64(node), 1 + most div {block}), pmod(xxhash64(node), 1 + (n - most) div {block}))")
    nodes = nodes.where(F.col("n") > _FEW).join(forms, "node").withColumn("part", part)
    blocks = nodes.groupBy("low", "high", "part").agg(F.collect_list(F.struct("node", "root", "short")).alias("nodes"))
    some = blocks.where("part >= 0").toDF("low", "high", "a", "some")
    met = some.join(blocks.toDF("low", "high", "b", "others"), ["low", "high"]).where("a >= b")
    met = met.select("some", F.when(F.col("a") > F.col("b"), F.col("others")))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Connected()
        for rows in row_groups(batches, 16):
            pairs = set()
            for some, others in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                second = others or some
                nodes, roots = (np.array([n[name] for n in second], np.int64) for name in ("node", "root"))
                forms = [np.frombuffer(n["short"], np.uint16) for n in second]
                for n in some:
                    met = may_share(np.frombuffer(n["short"], np.uint16), forms, percent) & (roots != n["root"])
                    found = nodes[met if others else met & (nodes < n["node"])].tolist()
                    pairs.update((max(n["node"], other), min(n["node"], other)) for other in found if every or known.connect(n["node"], other))
            columns = [pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    pairs = pairs.unionAll(met.mapInArrow(choose, "a long, b long")).distinct()
    return pairs if every else connecting_edges(pairs)


def _sets_of(nodes: DataFrame, docs: DataFrame, members: DataFrame, form: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(node, shingles): a form of the sets of some nodes, made again from the texts; `members` has the
    doc_id of one document per node."""
    texts = rows_with(docs, checkpointed(rows_with(members, nodes, "node")), "doc_id")

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            sets = shingle_sets(rows.column("text").to_pylist())
            formed = pa.array([form(found).tobytes() for found in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(_nodes(sets)), formed], names=["node", "shingles"])

    return texts.select("text").mapInArrow(gather, "node long, shingles binary")


def _linked(pairs: DataFrame, docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar; `members` has the doc_id of one document per node."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = checkpointed(_sets_of(nodes, docs, members, np.asarray))
    met = pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            whole_sets = [[np.frombuffer(found, np.uint64) for found in rows.column(name).to_pylist()] for name in ("a_set", "b_set")]
            yield rows.select(["a", "b"]).filter(pa.array([similar(a, b, percent) for a, b in zip(*whole_sets)], pa.bool_()))

    return met.select("a", "b", "a_set", "b_set").mapInArrow(choose, "a long, b long")


def short_form(shingles: np.ndarray) -> np.ndarray:
    """The first two bytes of each shingle."""
    return (shingles >> np.uint64(48)).astype(np.uint16)


def may_share(form: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the other short forms, False only if the sets cannot have a similarity of `percent`."""
    marks = np.zeros(2**16, bool)
    marks[form] = True
    sizes = np.array(list(map(len, others)))
    shared = np.add.reduceat(marks[np.concatenate(others)], np.cumsum(sizes) - sizes, dtype=np.int64)
    shared = np.minimum(shared, len(form))
    return 100 * shared >= percent * (len(form) + sizes - shared)


def bit_map(form: np.ndarray) -> bytes:
    """The last bits of a short form as marks, three to six times as many as there are shingles, if
    the form has as many values."""
    marks = np.zeros(min(2**16, max(8, 1 << (3 * len(form)).bit_length())), bool)
    marks[form & (len(marks) - 1)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def _unpacked(row: dict) -> tuple[int, np.ndarray]:
    return row["n_shingles"], np.frombuffer(row["bits"], np.uint8)


def perhaps_similar(size: int, bits: np.ndarray, other_size: int, other_bits: np.ndarray, percent: int) -> bool:
    """False only if two sets cannot have a similarity of `percent`, given their sizes and bit maps.

    A larger map folds onto a smaller one. Shared members have shared marks, but for those that fall on
    the mark of another, of which neither set has more than members without a mark of their own.
    """
    if 100 * min(size, other_size) < percent * max(size, other_size):
        return False
    while len(bits) > len(other_bits):
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    while len(other_bits) > len(bits):
        other_bits = other_bits[: len(other_bits) // 2] | other_bits[len(other_bits) // 2 :]
    marks, other_marks, both = (int(np.bitwise_count(found).sum()) for found in (bits, other_bits, bits & other_bits))
    shared = both + min(size - marks, other_size - other_marks)
    return 100 * shared >= percent * (size + other_size - shared)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of `percent` or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of `docs` without those that link to a document with a smaller doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    linked = link_documents(docs, percent)
    copies = checkpointed(linked.where("component_id < doc_id").select("doc_id"))
    return rows_with(docs, copies, "doc_id", "left_anti")
