"""Text operators on small rows, odd ones included, against plain counts or known answers."""

import os
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from orderlens.llm.html_text import extract_main_text, main_text
from orderlens.llm.language_id import UNDETERMINED, identify_language, language_dictionaries
from orderlens.llm.licence_scan import scan_licences
from orderlens.llm.quality_rules import RULES, drop_poor, judge_quality, measure, order_rules, repeated_words
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.toxicity import LexiconAutomaton, ToxicityModel, context_strength, drop_toxic, learn_toxicity, score_toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b\t\tc ", "é ́x İstanbul ΑΣ", "x\x1cy\x85z", "word " * 3000, "<|endoftext|> it's 1234"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and repeated ids, odd texts, and columns named like results."""
    rows = [(i if i else None, text, 1, "x") for i, text in enumerate(ODD_TEXTS)] + [(3, "a", 1, "x"), (3, "a", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, node string")


def test_counts_equal_the_tokenizers(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(
        (len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect()
    )
    found = count_tokens(odd_docs, path)
    assert sorted((r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    assert count_tokens(odd_docs.limit(0), path).count() == 0


def test_measures_by_plain_counting():
    text = "one two three one two three four\n\nfour\n four\nfour # $\n"
    m = measure(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert (m.n_words, m.word_chars) == (len(words), sum(map(len, words)))
    assert (m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (2, 0, len(covered))
    assert measure("a b\na b\n\n\na b").n_dup_lines == 2
    assert repeated_words(["a"] * 5) == 5 and repeated_words(["a", "b", "c"]) == 0


def test_quality_verdict_does_not_depend_on_the_order(spark, odd_docs):
    prose = " ".join(f"Sentence{chr(97 + i % 26)}{chr(97 + i // 26)} flows." for i in range(60))
    docs = spark.createDataFrame([(1, prose), (2, prose.replace(".", ".###")), (3, "short"), (4, None)], "doc_id long, text string")
    for rules in (RULES, dict(reversed(RULES.items()))):
        assert {r.doc_id: r.kept for r in judge_quality(docs, rules).collect()} == {1: True, 2: False, 3: False, 4: False}
    assert [r.doc_id for r in drop_poor(docs).collect()] == [1]
    assert judge_quality(odd_docs).count() == odd_docs.count()
    assert judge_quality(odd_docs.limit(0)).count() == 0
    cheap_first = order_rules([prose.replace(".", ".#")] * 20, {"never": lambda m: False, "always": lambda m: True})
    assert cheap_first == ["always", "never"]


def test_language_by_compression(spark, odd_docs):
    samples = {
        "en": "the weather in the north is cold and the people there like to stay at home when it rains ",
        "de": "das wetter im norden ist kalt und die leute dort bleiben gern zu hause wenn es regnet ",
    }
    rows = [(i, lang, text * 3) for i, (lang, text) in enumerate(samples.items())] + [(9, None, "x"), (10, "fr", None)]
    dictionaries = language_dictionaries(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert list(dictionaries) == ["de", "en"]
    texts = [(1, "The people in the north stay at home"), (2, "Die Leute im Norden bleiben zu Hause"), (3, "123 ..."), (4, None)]
    found = identify_language(spark.createDataFrame(texts, "doc_id long, text string"), dictionaries).collect()
    assert [r.lang_pred for r in sorted(found)] == ["en", "de", UNDETERMINED, UNDETERMINED]
    assert all(0 <= r.score <= 1 for r in found)
    assert identify_language(odd_docs, dictionaries).count() == odd_docs.count()
    assert {r.lang_pred for r in identify_language(odd_docs, {}).collect()} == {UNDETERMINED}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = _next_row(row, i, x, b)
    return row[-1]


def _next_row(row: list[int], i: int, x: str, b: str) -> list[int]:
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
    return new


def test_automaton_agrees_with_edit_distance():
    """Whole-word terms, over words one to three edits away."""
    automaton = LexiconAutomaton(["rotten$", "stink$"])
    words = ["rotten", "roten", "rottten", "rotteu", "rottn", "stink", "stnk", "stinky", "sting", "stinger", "garden", "rot"]
    for word in words:
        near = min((_edits(word, term), term + "$") for term in ("rotten", "stink"))
        assert automaton.find(word) == (near if near[0] <= 1 else None), word
    assert LexiconAutomaton(["stin"]).find("stinger") == (0, "stin")


def test_toxicity_learns_terms_and_reads_context(spark, odd_docs):
    """The insults are made up for the test."""
    places = [a + b for a in ("north", "south", "upper", "lower", "inner") for b in ("field", "wood", "brook", "stone", "bridge", "hill")]
    neutral = [f"from {place} he goes home with a hat" for place in places]
    rude = [text.replace(" he", " grobnik he") for text in neutral]
    marked = [(t, 0) for t in neutral] + [(t, 1) for t in rude] + [(None, 1), ("x", None)]
    texts = spark.createDataFrame([(i, t, 1) for i, (t, _) in enumerate(marked)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(marked)] + [(None, 1), (-1, 0)], "doc_id long, toxic int")
    model = learn_toxicity(texts, labels)
    assert learn_toxicity(texts.unionAll(texts).repartition(3), labels) == model
    docs = spark.createDataFrame(
        [(1, "you are a grobnik"), (2, "you are a gr0bnik!"), (3, "you are a grobnk"), (4, "a red fox"), (5, None)], "doc_id long, text string"
    )
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5 and scores[1] >= scores[3] > scores[4] == scores[5]
    assert scores[4] < 0.5
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect() if scores[r.doc_id] < 0.5) == sorted(k for k, v in scores.items() if v < 0.5)
    bare = context_strength("what a grobnik he is".split(), 2)
    assert context_strength('he said "grobnik" once'.split(), 2) < bare < context_strength("you are a grobnik".split(), 3)
    assert score_toxicity(odd_docs, model).count() == odd_docs.count()
    assert learn_toxicity(texts, labels.limit(0)) == learn_toxicity(texts.limit(0), labels) == ToxicityModel()


def test_toxicity_learns_without_the_texts_in_the_session(spark):
    """The insult is made up for the test."""
    text = "repeat(concat('road', id, if(id % 2 = 1, ' grobnik goes on to the ', ' goes on to the '), 'mill', id, ' '), 600) as text"
    texts = spark.range(300).selectExpr("id as doc_id", text)
    tracemalloc.start()
    model = learn_toxicity(texts, texts.selectExpr("doc_id", "doc_id % 2 as toxic"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert any(term.startswith("grob") for _, term in model.weights)
    assert peak < 3_000_000  # the texts have 5,000,000 characters


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    """The insult is made up for the test."""
    places = [a + b for a in ("north", "south", "upper", "lower", "inner") for b in ("field", "wood", "brook", "stone", "bridge", "hill")]
    filler = " ".join(f"from {place} the road goes on to the mill" for place in places) * 30
    rude = " ".join(f"{place} grobnik" for place in places) + " "
    texts = spark.createDataFrame([(i, f"{i} {filler} " + 10 * rude * (i % 2)) for i in range(40)], "doc_id long, text string")
    model = learn_toxicity(texts, texts.selectExpr("doc_id", "doc_id % 2 as toxic"))
    assert [r.score > 0.5 for r in score_toxicity(texts.where("doc_id < 2"), model).orderBy("doc_id").collect()] == [False, True]


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy!</div>"
        "<article><header><h1>Title &amp; more</h1></header><p>First <b>bold</b>\n part.<p>Second &lt;tag&gt;.<script>x='</p>'</script>"
        "<div class='comment-list'><p>Nice!</p></div></article><footer>&copy; us</footer>"
    )
    assert main_text(page) == "Title & more\nFirst bold part.\nSecond <tag>."
    long = "A paragraph of the article with enough words in it to be seen as text. "
    plain = f"<ul><li><a>One</a></li><li><a>Two</a></li></ul><p>{long}</p><p>Short.</p><p>{long}</p>" + "<div><a>x</a></div>" * 3 + "<div>(c) us</div>"
    assert main_text(plain) == f"{long.strip()}\nShort.\n{long.strip()}"
    assert [main_text(x) for x in (None, "", "<p>", "just text", "<p>a<br>b")] == ["", "", "", "just text", "a b"]
    pages = spark.createDataFrame([(1, "u", page, "t"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", main_text(page)]


def test_main_text_beside_a_teaser_in_an_article_element():
    long = "A paragraph of the article with enough words in it to be seen as text."
    teaser = "<article><h3><a href='/b'>Another story</a></h3><p>Read it too.</p></article>"
    plain = f"<div><h1>Title</h1><div>{long}</div><div>{long}</div></div>"
    for page in (plain + teaser, teaser * 9 + plain):
        assert f"Title\n{long}\n{long}" in main_text(page)
    assert main_text(f"<article><h1><a href='/a'>Title</a></h1><p>{long}</p></article><div>Some words below.</div>") == f"Title\n{long}"


def test_main_text_within_misleading_markup():
    long = "A paragraph of the article with enough words in it to be seen as text."
    text, kept = f"<p>{long}</p><p>{long}</p>", f"{long}\n{long}"
    comments = "<div class='comments'>" + f"<div class='comment'><p>{long}</p></div>" * 5 + "</div>"
    assert main_text(f"<article class='post category-social'>{text}</article>{comments}") == kept
    assert main_text(f"<div class='layout has-sidebar'><div>{text}</div><div class='sidebar'>{long}</div></div><footer>(c) us</footer>") == kept
    assert main_text(f"<body><form id='aspnetForm'><nav>Menu</nav><div>{text}</div><div class='ad'>Buy!</div></form>") == kept
    widgets = "".join(f"<div class='x-widget x-{i}'><p>{long}</p></div>" for i in range(3))
    assert main_text(widgets) == f"{kept}\n{long}"
    assert main_text(f"<html><head><title>T</title><meta charset='utf-8'><body>{text}") == kept
    assert main_text(f"<p>{long}</p><svg class='icon' /><p>{long}</p><svg><text>Seen by nobody</text></svg>") == kept


def test_licences(spark):
    rows = [
        (1, "Some prose here.\nReleased under the MIT License.\nMore prose."),
        (2, "Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0."),
        (3, "Nothing of the kind is said in this line."),
        (4, None),
        (5, ""),
        (6, "Copyright 2020 Jane Doe. Licensed under the MIT License. See the LICENSE file for details."),
        (7, "word " * 500 + "and this project is licensed under\nthe MIT License and may be changed " + "word " * 500),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licence", F.lit("clash"))
    assert {r.places for r in scan_licences(docs.where("doc_id <> 2")).collect()} == {1}
    found = sorted((r.doc_id, r.licence, r.score) for r in scan_licences(docs).collect())
    assert found == [(1, "MIT", 1.0), (2, "CC-BY-4.0", 1.0), (2, "CC-BY-NC-4.0", 1.0), (6, "MIT", 1.0), (7, "MIT", 1.0)]


def test_licence_versions_are_told_apart(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
        "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    )
    expected = {
        "GPL-2.0": header.format("program", "General Public License", "2"),
        "GPL-3.0": header.format("program", "General Public License", "3"),
        "LGPL-2.1": header.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": header.format("library", "Lesser General Public License", "3"),
        "AGPL-3.0": header.format("program", "Affero General Public License", "3"),
        "Apache-2.0": "                Apache License\n          Version 2.0, January 2004\n\n   TERMS AND CONDITIONS",
    }
    docs = spark.createDataFrame(list(expected.items()), "doc_id string, text string")
    assert sorted((r.doc_id, r.licence) for r in scan_licences(docs).collect()) == [(name, name) for name in sorted(expected)]
