"""Corpus operators on small documents, also odd ones, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pairscore.llm import decontamination, html, language, language_model, licenses, mixing, near_duplicates, passages, quality, repeats, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n string, window string"
ITEM = "How many apples does Anna have after buying 12 boxes of 30 apples and giving 5 apples to her brother Tom today"


def _texts() -> list[str | None]:
    """Texts made up for these tests: copies, near copies, shared passages, odd ones."""
    draws = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(draws.choices(words, k=120)) for _ in range(6)]
    shared = " ".join(draws.choices(words, k=60))
    near = base[0].split()
    near[40] = "changed"
    return [
        *base, base[1], " ".join(near), f"{base[2][:200]} {shared} {base[3][:150]}", f"{base[4][:150]}\n{shared}\tend",
        f"{shared} {shared}", None, "", " \n ", "one", "one", "two words", "- " * 300, "é" * 90, "x" * 5000, "### $$$ " * 80,
        f"Intro text here. {ITEM.replace('12', '14').replace('30', '25')} and more", "Released under the MIT License.", "same line\n" * 40,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", None, "fr"]
    rows = [(k, t, langs[k % 3], [None, "a", "b"][k % 3 - 1], 1, "x", None, "y") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = {}
    for k, text in enumerate(_texts()):
        words = (text or "").lower().encode().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {k: k for k in sets}
    for _ in sets:  # spread the smallest number along links until nothing changes
        for x in sets:
            for y in sets:
                if sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
                    smallest[x] = min(smallest[x], smallest[y])
    found = _by_id(near_duplicates.classes(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(s), smallest[k]) for k, s in sets.items()}
    assert near_duplicates.classes(nothing).count() == 0
    kept = near_duplicates.first_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k in smallest if smallest[k] == k}


def test_repeated_passages_match_all_windows(docs, nothing):
    seen, expected = set(), {}
    for k, text in enumerate(_texts()):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[k] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    found = _by_id(passages.report(docs))
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in found.items()} == expected
    assert passages.report(nothing).count() == 0
    assert passages.without_repeated_passages(docs).columns == docs.columns


def test_repeated_substrings_match_all_windows(docs, nothing):
    seen, expected = set(), {}
    for k, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        expected[k] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    found = _by_id(substrings.report(docs))
    assert {k: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for k, r in found.items()} == expected
    assert substrings.report(nothing).count() == 0


def test_repeats_are_merged_and_joined_by_shuffling(spark, docs):
    rows = spark.createDataFrame([(1, 5, 1), (1, 4, 1), (1, 6, 3), (1, 20, 2), (1, 7, 1), (2, 0, 1)], "doc_id long, start long, n long")
    spans = repeats._spans(rows)
    assert {r.of_doc: (r.starts, r.ns) for r in spans.collect()} == {1: ([4, 20], [5, 2]), 2: ([0], [1])}
    for report in (substrings.report, passages.report, passages.without_repeated_passages):
        plan = report(docs)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_quality_counts_and_junk(docs, nothing):
    found = _by_id(quality.judge(docs))
    assert found[0].kept and not found[11].kept and not found[14].kept and not found[20].kept
    assert (found[23].n_dup_lines, found[23].n_repeat_words, found[20].n_symbols, found[11].n_words) == (39, 80, 480, 0)
    assert quality.keep_good(docs).columns == docs.columns and quality.judge(nothing).count() == 0


def test_mix_follows_targets(docs, nothing):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(_texts()) and all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) <= 3
    assert sorted(rows) == sorted(mixing.mix_report(docs).collect())
    assert mixing.mix_report(nothing).count() == 0
    mixed = mixing.mixed_documents(docs).collect()
    assert all(len(r.text.split()) == r.n_words for r in mixed)


def test_changed_question_is_a_leak(spark, docs, nothing):
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()] == [(21, 7)]
    assert decontamination.without_leaks(docs, items).count() == len(_texts()) - 1
    assert decontamination.leaks(nothing, items).count() == 0


def test_short_items_and_long_quotes_are_leaks(spark):
    # Questions and documents made up for this test.
    words = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(59)]
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, " ".join(words)), (3, "?!"), (4, "Paris")], "item_id long, text string")
    rows = [
        (1, "They asked: who wrote Hamlet, and when"), (2, "They asked who wrote Emma"), (3, f"Before it {' '.join(words[10:43])} and after"),
        (4, " ".join(words[:15])), (5, None), (6, ""), (7, "paris"), (8, " ".join(words)),
    ]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(1, 1, 1.0), (3, 2, 24 / 50), (7, 4, 1.0), (8, 2, 1.0)]


def test_license_notice_is_found(docs, nothing):
    assert [(r.doc_id, r.license) for r in licenses.find(docs).collect()] == [(22, "MIT")]
    assert licenses.find(nothing).count() == 0


def test_languages_of_mixed_text(spark, nothing):
    english = "the house and the garden with those who think that this is right"
    french = "une maison dans les rues pour vous avec des fleurs qui sont belles"
    training = spark.createDataFrame([(1, f"{english} " * 5, "en"), (2, f"{french} " * 5, "fr")], "doc_id long, text string, lang string")
    rows = [(1, english), (2, french), (3, None), (4, "12 34"), (5, f"{english} {english} {french}")]
    found = _by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string"), language.learn(training)))
    assert [found[k].lang_pred for k in range(1, 6)] == ["en", "fr", "und", "und", "en"]
    assert found[5].languages == ["en", "fr"] and 0.5 < found[5].score < 0.8
    assert language.learn(nothing) == {} and _by_id(language.identify(training, {}))[1].lang_pred == "und"


def test_model_scores(docs, nothing):
    found = _by_id(language_model.score(docs))
    assert found[0].n_tokens == 121 and found[11].n_tokens == 1 and all(r.score < 0 for r in found.values())
    assert language_model.score(nothing).count() == 0


def test_every_training_document_trains_the_model(spark):
    rows = spark.range(40).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 20) AS text", "crc32(CAST(CAST(id AS string) AS binary)) AS checksum")
    encoded = rows.coalesce(1).mapInArrow(language_model._encode, language_model._ENCODED)
    row = encoded.first()
    words, counts = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["counts"], "<i8")
    start = language_model.Model(len(words))
    trained = language_model.train(encoded, start, words, np.arange(len(words)))
    # Each document has a word of its own, whose weights change only by reading it.
    changed = (trained.weights["read"] != start.weights["read"]).any(axis=1)[: len(words)]
    text = words != language_model.END
    assert (changed == (counts > 0))[text].all() and 0 < changed.sum() < 40


def test_training_shares_the_workers_of_the_other_steps(docs, monkeypatch):
    def pickled(_):
        raise AssertionError("rows of an RDD need a second set of Python workers in every executor")

    monkeypatch.setattr(type(docs), "rdd", property(pickled))
    assert language_model.score(docs).count() == docs.count()


def test_page_text(spark):
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>Some\n <b>bold</b> text<p>More</article><footer>(c)</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in html.extract(rows).orderBy("page_id").collect()] == [("A & B\nSome bold text\nMore", 25), ("", 0), ("", 0)]


def test_components_match_merging_edge_by_edge(spark):
    from pairscore.llm.components import components

    chain, star = [(i, i + 1) for i in range(20)], [(30, i) for i in range(31, 40)]
    for edges in ([], [(1, 1)], chain + star + [(39, 50), (60, 50)]):
        smallest = {x: x for edge in edges for x in edge}
        for a, b in edges:
            low, high = sorted((smallest[a], smallest[b]))
            smallest = {x: low if s == high else s for x, s in smallest.items()}
        found = components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert {r["node"]: r["component"] for r in found} == {x: s for x, s in smallest.items() if x != s}


def test_a_texts_neighbours_do_not_change_its_language(spark):
    training = spark.createDataFrame(
        [(1, "the quick house and this queen is quite right " * 5, "en"), (2, "les maisons et les rues que vous avez vues " * 5, "fr")],
        "doc_id long, text string, lang string",
    )
    model = language.learn(training)
    texts = ["es", "q", "les q", "es", "the ", "es", "", "es", None, "es"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    together = _by_id(language.identify(rows.coalesce(1), model))
    apart = _by_id(language.identify(rows.orderBy("text").repartition(10), model))
    assert together == apart and len({(r.lang_pred, r.score) for k, r in together.items() if texts[k] == "es"}) == 1


@pytest.mark.parametrize(
    "text,found",
    [
        ("This is licensed under the GNU General Public License version 2.", ["GPL-2.0"]),
        ("This is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Covered by the GNU Lesser General Public License version 3", ["LGPL-3.0"]),
        ("Apache License version 1.1 applies, licensed under the Apache License, version 1.1", []),
        ("Licensed under the MIT license", ["MIT"]),
        (f"{licenses.TEMPLATES['Apache-2.0 notice']} http", ["Apache-2.0"]),
        ("Released under the MIT license. Docs are licensed under CC BY 4.0.", ["CC-BY-4.0", "MIT"]),
    ],
)
def test_licenses_are_told_apart(spark, text, found):
    rows = spark.createDataFrame([(1, f"Some words before. {text} And after it more.")], "doc_id long, text string")
    assert sorted(r.license for r in licenses.find(rows).collect()) == found


def test_article_text_stays_whatever_its_names(spark):
    # Pages made up for this test.
    body = "<p>A first paragraph with quite a few words in it.</p>"
    cases = {
        f'<main class="with-sidebar"><h1>Title</h1>{body}</main>': "Title\nA first paragraph with quite a few words in it.",
        f'<article><div class="article-header"><h1>Title</h1></div>{body}</article>': "Title\nA first paragraph with quite a few words in it.",
        f'<article>{body}<section id="search"><p>How search works.</p></section></article>': "A first paragraph with quite a few words in it.\nHow search works.",
        f"<article>{body}<p><a href=x>Read the whole report here</a></p>{body}</article>": "A first paragraph with quite a few words in it.\nRead the whole report here\nA first paragraph with quite a few words in it.",
        f'<article>{body}</article><div class="comment-list"><p>I do not agree with any of this at all.</p></div>': "A first paragraph with quite a few words in it.",
        f'<article>{body}<div class="ad">Buy this</div></article><div class="sidebar"><p>Some other text</p></div>': "A first paragraph with quite a few words in it.",
    }
    rows = spark.createDataFrame([(k, None, page) for k, page in enumerate(cases)], "page_id long, url string, html string")
    assert [r.text for r in html.extract(rows).orderBy("page_id").collect()] == list(cases.values())


def test_numbers_and_short_items_are_no_leaks(spark):
    # Questions and documents made up for this test.
    asked = "Sort the numbers 12 7 9 31 4 18 22 5 in ascending order please"
    items = spark.createDataFrame([(1, asked), (2, "yes"), (3, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    numbers = " ".join(str(k % 97) for k in range(100_000))
    rows = [(1, numbers), (2, f"He said: {asked.replace('31', '40')}, and so on"), (3, "Oh yes, it is"), (4, "so 1 2 3 4 5 6 7 8 9 10 11 12 go")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()}
    assert found == {(2, 1), (3, 2)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [1, 3, 4]


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_base_scores_match_counting_words(docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "VOCABULARY", min(frequent, 2016))
    tokens = {k: [*(text or "").lower().encode().split(), None] for k, text in enumerate(_texts())}
    training = {k for k in tokens if zlib.crc32(str(k).encode()) % 5 != 1}
    counts = Counter(token for k in training for token in tokens[k])
    total = sum(counts.values())
    for k, r in _by_id(language_model.score(docs)).items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[k])
        known = sum(counts[t] > 0 for t in tokens[k])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k not in training, len(tokens[k]), known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
