"""Joins, packing, mixing and search against brute force over small rows."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import packed_sequences
from orderlens.llm.common import document_columns
from orderlens.llm.graph import connected_components
from orderlens.llm.mixing import mix_documents, repeat_documents
from orderlens.llm.packing import best_fit, chunk_ids, encode_texts, pack, token_pieces
from orderlens.llm.shingle_join import _met_signatures, _mixed, _near_in_buckets, _near_stars, bit_map, keep_one_of_each, link_documents, may_share, perhaps_similar, short_form, signatures, similar
from orderlens.llm.vector_search import integer_vectors, search


def _components(edges, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "ONE", "one two", "one two three four five six"]
    for size in (9, 40, 150):
        for _ in range(4):
            base = [f"w{rng.randrange(900)}" for _ in range(size)]
            texts += [" ".join(w if rng.random() > rate else "new" for w in base) for rate in (0, 0, 0.01, 0.02, 0.04, 0.1)]
    shared = " ".join(f"common{i}" for i in range(60))
    texts += [f"{shared} " + " ".join(f"w{rng.randrange(900)}" for _ in range(n)) for n in range(0, 90, 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, 10)], "doc_id long, text string, node string")
    sets = {i: _shingles(t) for i, t in enumerate(texts, 10)}
    edges = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(edges, sets)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert kept == {i for i in sets if expected[i] == i}


def test_links_of_odd_rows(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "A B C")]
    found = link_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (3, 3), (5, 3)]
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_signature_whatever_is_common():
    rng = np.random.default_rng(1)
    tried = 0
    for _ in range(3000):
        a = np.unique(rng.integers(0, 2**64, rng.integers(1, 200), dtype=np.uint64))
        kept = a[: rng.integers(int(0.7 * len(a)), len(a) + 1)]
        b = np.union1d(kept, rng.integers(0, 2**64, rng.integers(0, len(a) // 4 + 1), dtype=np.uint64))
        common = np.unique(rng.choice(np.union1d(a, b), rng.integers(0, len(a) + 1)))
        if len(b) and similar(a, b, 75):
            tried += 1
            forms = [short_form(a), short_form(b)]
            maps = [np.frombuffer(bit_map(form), np.uint8) for form in forms]
            unlike = np.arange(4 * len(a), dtype=np.uint16) | np.uint16(1)
            assert perhaps_similar(len(a), maps[0], len(b), maps[1], 75)
            assert may_share(forms[1], [unlike, forms[0], unlike, forms[1]], 75).tolist() == [False, True, False, True]
            frequency = common.view(np.int64) % 5
            assert len(np.intersect1d(signatures(a, common, frequency, 75), signatures(b, common, frequency, 75)))
    assert tried > 500


def test_bit_maps_tell_half_similar_sets_apart():
    values = np.unique(np.random.default_rng(2).integers(0, 2**64, 625, dtype=np.uint64))
    sets = [values[:500], values[125:]]
    maps = [np.frombuffer(bit_map(short_form(found)), np.uint8) for found in sets]
    assert not perhaps_similar(500, maps[0], 500, maps[1], 75)


def test_each_node_is_compared_with_one_other_a_turn(spark):
    """Near copies share many buckets, each with another choice."""
    form = np.arange(100, dtype=np.uint16)
    maps = spark.createDataFrame([(node, (100, bit_map(form))) for node in range(40)], "node long, map struct<n_shingles: int, bits: binary>")
    rows = [(low, low + 1, node, node) for low in range(30) for node in range(40) if (node * 7 + low * 11) % 3]
    pairs = _near_stars(spark.createDataFrame(rows, "low long, high long, node long, root long"), maps, 75, 0).collect()
    assert len({pair.a for pair in pairs}) == len(pairs) >= 37


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (41, 50), (60, 60)] + [(100, i) for i in range(101, 140)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in _components(edges, {n for e in edges for n in e}).items() if n in nodes}
    assert len(found) == len(nodes)


def test_chunks_are_not_kept_from_one_task_to_the_next():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = chunk_ids(path)
    encode_texts(["some words to remember"], first)
    assert first.known and not chunk_ids(path).known


def test_packing_round_trip(spark):
    """Ids read back from the sequences are the tokenizer's."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "a  b \n c", "x " * 400, "it's <|endoftext|> fine", "Größe  und　中文 ", *(f"text number {i}" for i in range(60))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    places = pack(token_pieces(docs, path, capacity=64), capacity=64, block=10).collect()
    ids, rooms = defaultdict(list), defaultdict(list)
    for r in sorted(places, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) // 4
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        rooms[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for room in rooms.values():
        ends = np.cumsum([0] + [length for _, length in sorted(room)])
        assert [offset for offset, _ in sorted(room)] == ends[:-1].tolist() and ends[-1] <= 64
    total = sum(map(len, ids.values()))
    assert len(rooms) <= 1.1 * total / 64 + 2


def test_packed_sequences_hold_the_tokens(spark):
    """The last stage of the pipeline keeps all that is needed to read the texts again."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "A short text.", 2: "many words " * 3000}
    packed = packed_sequences(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    ids = {key: [i for r in sorted(packed, key=lambda r: r.start) if r.doc_id == key for i in np.frombuffer(r.ids, "<u4")] for key in texts}
    assert {key: tokenizer.decode(found[:-1]) for key, found in ids.items()} == texts


def test_best_fit_bounds():
    assert sorted(map(sorted, best_fit([6, 4, 5, 5], 10))) == [[0, 1], [2, 3]]
    with pytest.raises(ValueError):
        best_fit([11], 10)


def test_mixing_meets_targets(spark):
    sizes = {"a": [500, 300, 0], "b": [4000] * 5, "c": [900] * 20, None: [700] * 10}
    rows = [(f"{s}{i}" if i else None, "w " * n if n else None, s) for s, all_sizes in sizes.items() for i, n in enumerate(all_sizes)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    found = mix_documents(docs, block_words=10).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    own = {s: sum(n) for s, n in sizes.items()}
    full: set = set()
    while True:
        left = 1.5 * total - sum(2 * own[s] for s in full)
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in own if s not in full and level * weights[s] > 2 * own[s]}
        if not over:
            break
        full |= over
    for s in own:
        target = 2 * own[s] if s in full else level * weights[s]
        mine = [r for r in found if r.source == s]
        assert {round(r.target, 3) for r in mine} == {round(target, 3)} and {r.source_size for r in mine} == {own[s]}
        assert abs(sum(r.taken for r in mine) - target) <= 10
    again = mix_documents(docs.repartition(5), block_words=10).collect()
    assert sorted((str(r.doc_id), r.taken) for r in found if r.doc_id) == sorted((str(r.doc_id), r.taken) for r in again if r.doc_id)
    assert repeat_documents(docs).columns == docs.columns
    assert mix_documents(docs.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # ties
    odd = [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8), (1004, [9.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    vectors = integer_vectors(table, "vec_id", "embedding")
    found = search(vectors.where("vec_id % 50 = 0"), vectors, k=10, query_block=3, block=32).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found if r.query_id < 1000) == sorted(expected)


def test_mixing_sends_no_blocks_to_every_executor(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "repeat('word ', 50) as text", "'web' as source")
    mixed = mix_documents(docs, block_words=10)
    mixed.collect()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "block" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_near_copies_in_a_bucket_give_a_pair_each(spark):
    """However many tasks compare them, a large group gives no more pairs than it has nodes."""
    form = short_form(_mixed(np.arange(200, dtype=np.uint64))).tobytes()
    nodes = [(1, 300, n, 1 if n <= 100 else n) for n in range(1, 301)]
    apart = spark.createDataFrame(nodes, "low long, high long, node long, root long")
    forms = spark.createDataFrame([(n, form) for _, _, n, _ in nodes], "node long, short binary")
    maps = spark.createDataFrame([], "node long, map struct<n_shingles: long, bits: binary>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        some = _near_in_buckets(apart, maps, forms, 75, every=False, block=8).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(some) <= 299
    links = some + [(n, 1) for n in range(2, 101)]
    assert {root for _, root in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == {1}
    every = {tuple(pair) for pair in _near_in_buckets(apart, maps, forms, 75, every=True, block=8).collect()}
    assert every == {(a, b) for a in range(101, 301) for b in range(1, a)}


def test_signatures_are_shuffled_in_parts_of_similar_size(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}-{j}" for j in range(300)) + f" {copy}",) for i in range(20) for copy in "ab"], "text string")
    common = spark.sparkContext.broadcast((np.empty(0, np.uint64), np.empty(0, np.int64)))
    whole, *parts = [{tuple(r) for r in _met_signatures(docs, common, 75, 8, part, passes).collect()} for part, passes in [(0, 1), (0, 2), (1, 2)]]
    assert whole == parts[0] | parts[1] and not parts[0] & parts[1]
    assert max(map(len, parts)) < 0.6 * len(whole)


def test_workers_get_few_texts_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, 10_000)
        docs = document_columns(spark.range(3000).selectExpr("id as doc_id", "'a b' as text").coalesce(1), "text")
        sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n long")
        assert [r.n for r in sizes.collect()] == [1000, 1000, 1000]
    finally:
        spark.conf.set(key, before)
