"""Quality measures against a plain version, and limits that follow a group's size."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from pairscore.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts made up for this test.
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a", "# $5 é|ü <x>\n# $5 é|ü <x>\n\n \nlast", "same line\n" * 30,
    " ".join(f"w{k % 41}" for k in range(300)), "a a a a", "x\x0by\x0cz\r\nx\x0by\x0cz",
]


def _plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + shift for k, window in enumerate(windows) if times[window] > 1 for shift in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_version(spark):
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.measures(docs).collect()}
    assert found == {k: _plain(t) for k, t in enumerate(TEXTS)}


def test_limits_move_steadily_from_the_language_to_the_group(spark):
    """All words of the large source have 4 letters, those of the small ones 10."""
    columns = "lang string, source string, symbol_share double, dup_line_share double, repeat_share double, word_length double"
    rows = [("en", "large", 0.0, 0.0, 0.0, 4.0)] * 3000
    for n in (1, 199, 200, 201):
        rows += [("en", f"small {n}", 0.0, 0.0, 0.0, 10.0)] * n
    found = {r.for_source: r.high_word_length for r in quality.thresholds(spark.createDataFrame(rows, columns)).collect()}
    # Both quartiles of the language are 4, and a range of 0 counts as 1.
    assert found == {"large": pytest.approx(7.0), **{f"small {n}": pytest.approx((10 * n + 4 * 200) / (n + 200) + 3) for n in (1, 199, 200, 201)}}
