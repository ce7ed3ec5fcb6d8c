"""Periodic runs, vector codes and web archives against brute force and round trips."""

import hashlib
import io
import random
import zipfile

import numpy as np
import pytest

from orderlens.llm.periodic_runs import CommonPrefixes, find_runs
from orderlens.llm.queries import repeated_passages
from orderlens.llm.vector_codes import Codebook, encode_vectors, fit_codebooks
from orderlens.llm.web_archives import members, read_archives, write_archives


def _plain_runs(words):
    """(start, length, period) by trying every period from every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((*place, period) for place, period in found.items())


def _looping_texts(rng, count):
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x y " * 4, "x y z " * 900 + "end", "é ́ 中 " * 5]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            passage = [f"w{rng.randrange(rng.choice([2, 9, 99]))}" for _ in range(rng.randrange(1, 30))]
            words += passage * rng.choice([1, 1, 5]) + passage[: rng.randrange(len(passage))]
        texts.append(rng.choice([" ", "\t \n"]).join(words))
    return texts + texts[-3:]


def test_runs_equal_brute_force(spark):
    texts = _looping_texts(random.Random(2), 120)
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id or 0: r for r in find_runs(docs.repartition(4)).collect()}
    assert len(found) == len(texts) and sum(bool(r.runs) for r in found.values()) > 40
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = _plain_runs(words)
        assert [tuple(run) for run in found[i].runs] == expected, text
        repeats = {w for start, length, period in expected for w in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(word for w, word in enumerate(words) if w not in repeats)
    assert find_runs(docs.limit(0)).count() == 0


def test_longest_run_and_checksums(spark):
    text = "a b a b a b a b and c d c d c d c d e e e e e e"
    row = repeated_passages(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    lines = "0,8,2\n9,8,2\n17,6,1\n"
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(row[0]) == (1, 3, 0, 8, 2, 4000, digest(lines), digest("a b and c d e"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_common_prefixes_of_all_pairs():
    rng = np.random.default_rng(4)
    for size in (1, 5, 40, 90):
        numbers = np.append(np.resize(rng.integers(0, 2, 17), size), 9)
        a, b = (x[~np.eye(size, dtype=bool)] for x in np.mgrid[:size, :size])
        plain = [next(k for k in range(size + 1) if numbers[max(i, j) + k] == 9 or numbers[i + k] != numbers[j + k]) for i, j in zip(a, b)]
        assert CommonPrefixes(numbers).between(a, b).tolist() == plain


def test_nearest_entries_with_ties_and_repeats():
    rng = np.random.default_rng(5)
    for size in (1, 2, 16, 40):
        entries = rng.integers(-4, 5, (size, 3))
        vectors = rng.integers(-6, 7, (500, 3))
        apart = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        codes, distance = Codebook(entries).nearest(vectors)
        assert codes.tolist() == apart.argmin(axis=1).tolist() and distance.tolist() == apart.min(axis=1).tolist()


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)).round(1)
    odd = [None, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), 1)] + [(-9 + i, v, 1) for i, v in enumerate(odd[:4])] + [(999, odd[4], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int").repartition(5)
    books = fit_codebooks(table, parts=4, entries=5, rounds=3)
    whole = np.floor(np.vstack([vectors, vectors[7:8]]) * 4096).astype(int)
    codes, errors = [], 0
    for part in range(4):
        own = whole[:, 2 * part : 2 * part + 2]
        book = own[:5].copy()
        for _ in range(3):
            nearest = ((own[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest.tolist()):
                book[entry] = own[nearest == entry].sum(axis=0) // np.count_nonzero(nearest == entry)
        assert books[part].tolist() == book.tolist()
        apart = ((own[:, None] - book[None]) ** 2).sum(axis=2)
        codes.append(apart.argmin(axis=1))
        errors = errors + apart.min(axis=1)
    found = encode_vectors(table, books).collect()
    expected = [(i if i < 400 else 7, bytes(code), e) for i, (code, e) in enumerate(zip(np.array(codes).T.tolist(), errors.tolist()))]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found) == sorted(expected)
    empty = fit_codebooks(table.limit(0))
    assert encode_vectors(table.limit(0), empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "Größe 中文 " * 200
    rows = [
        (1, "http://a.example/x y\n", long, "t"),
        (2, None, long, "t"),
        (3, "http://b.example/é", "short", None),
        (4, "http://b.example/", "short", None),
        (5, "u", None, "t"),
        (6, "u", "\r\n\r\n" * 300, "t"),
        (12, "u", long, "t"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    packages = write_archives(pages, tmp_path.as_uri())
    assert sum(r.records for r in packages.collect()) == len(rows)
    found = {r.record_id: r for r in read_archives(packages, range_bytes=100).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        record, content = found[f"urn:page:{page_id}"], (html or "").encode()
        revisits = html == long and page_id != 12
        assert (record.record_type, record.refers_to) == (("revisit", "urn:page:12") if revisits else ("response", None))
        assert record.payload == (None if revisits else content) and record.payload_bytes == len(content)
        assert record.payload_digest == "sha1:" + hashlib.sha1(content).hexdigest()
    assert found["urn:page:1"].url == "http://a.example/x%20y%0A" and found["urn:page:2"].url == "-"
    assert read_archives(write_archives(pages.limit(0), tmp_path.as_uri())).count() == 0


def test_archive_without_an_index(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string").coalesce(1)
    path = write_archives(pages, tmp_path.as_uri()).first().path
    with zipfile.ZipFile(path.removeprefix("file://")) as old, zipfile.ZipFile(tmp_path / "bare.wacz", "w") as new:
        new.writestr("archive/data.warc.gz", old.read("archive/data.warc.gz"))
    bare = spark.createDataFrame([((tmp_path / "bare.wacz").as_uri(),)], "path string")
    assert {bytes(r.payload) for r in read_archives(bare).collect()} == {f"page {i}".encode() for i in range(50)}


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directories_of_small_and_zip64_packages(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for i in range(5):
            package.writestr(f"archive/{i}", b"content %d" % i * 9, zipfile.ZIP_STORED if i % 2 else zipfile.ZIP_DEFLATED)
        package.comment = b"PK and more"
    found = members(file, len(file.getvalue()))
    with zipfile.ZipFile(file) as package:
        assert [(m.name, m.method, m.size, m.header) for m in found] == [(i.filename, i.compress_type, i.compress_size, i.header_offset) for i in package.infolist()]
    file.seek(found[1].data_at(file))
    assert file.read(found[1].size) == b"content 1" * 9
    with pytest.raises(ValueError):
        members(io.BytesIO(b"no package"), 10)
