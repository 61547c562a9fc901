"""Parsing of raw corpus records and cleaning of stop lists."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pairscore.operators import records as P
from pairscore.sources.stopwords import stopword_table
from pairscore.sources.tables import NGRAM_RECORDS

T = "\t"

# Made-up corpus records covering each parsing rule: (key, value, expected
# (w1, w2, year, match_count) when the key is read first, or None if dropped).
CASES = [
    (7, f"strong tea{T}1994{T}12{T}10{T}8", ("strong", "tea", 1994, 12)),
    (1500, f"strong tea{T}1994{T}12{T}10{T}8", ("strong", "tea", 1500, 1994)),
    (7, f"chapter 12{T}1994{T}5{T}4{T}3", None),
    (7, f"very strong tea{T}1994{T}5", ("very", "strong", 1994, 5)),
    (7, f"strong tea{T}1994{T}0{T}4{T}3", ("strong", "tea", 1994, 4)),
    (7, f"strong tea{T}1399{T}5{T}4{T}3", None),
    (7, f"strong tea{T}1399{T}1500{T}4{T}3", ("strong", "tea", 1500, 4)),
    (7, f"strong tea{T}1400{T}5", ("strong", "tea", 1400, 5)),
    (7, f"strong tea{T}2099{T}5", ("strong", "tea", 2099, 5)),
    (7, f"strong tea{T}2100{T}5", None),
    (7, f"pi 3.14{T}1994{T}5", ("pi", "3.14", 1994, 5)),
    (7, f"big 99999999999999999999{T}1994{T}5", ("big", "99999999999999999999", 1994, 5)),
    (7, f"strong tea{T}1994", None),
    (7, f"strong tea{T}+1994{T}-3{T}+5", ("strong", "tea", 1994, 5)),
    (7, "", None),
    (7, f"  strong   tea {T}1994{T}5 ", ("strong", "tea", 1994, 5)),
    (7, f'" שלום{T}1994{T}5', ('"', "שלום", 1994, 5)),
    (7, f"strong\x0btea\x0c1994\r5", ("strong", "tea", 1994, 5)),
    (7, f"\x01strong tea{T}1994{T}5\x02", ("strong", "tea", 1994, 5)),
    (7, f"a\x01b tea{T}1994{T}5", ("a\x01b", "tea", 1994, 5)),
    (7, f"strong tea{T}1994{T}5{T}x", ("strong", "tea", 1994, 5)),
    (7, f"strong{T}1994{T}5", None),
    (7, f"Strong TEA{T}2000{T}9223372036854775807", ("Strong", "TEA", 2000, 9223372036854775807)),
    (7, f"strong tea{T}2000{T}9223372036854775808{T}3", ("strong", "tea", 2000, 3)),
]


def _records(spark, cases):
    return spark.createDataFrame([("en", k, v) for k, v, _ in cases], NGRAM_RECORDS)


def test_parse_records_keyed_follows_the_rules(spark):
    records = _records(spark, CASES).withColumn("i", F.monotonically_increasing_id())
    out = P.with_parsed(records, keyed=True).orderBy("i").collect()
    got = [None if r["parsed"] is None else tuple(r["parsed"]) for r in out]
    assert got == [expected for _, _, expected in CASES]


def test_value_only_parse_ignores_the_key(spark):
    records = _records(spark, CASES).withColumn("i", F.monotonically_increasing_id())
    out = P.with_parsed(records).orderBy("i").collect()
    got = [None if r["parsed"] is None else tuple(r["parsed"]) for r in out]
    expected = [e for _, _, e in CASES]
    expected[1] = ("strong", "tea", 1994, 12)
    assert got == expected


def test_rejected_and_parsed_partition_the_input(spark):
    records = _records(spark, CASES + CASES)
    parsed = P.parse_records(records).count()
    rejected = P.rejected_records(records)
    assert parsed + rejected.count() == 2 * len(CASES)
    assert set(rejected.columns) == {"lang", "key", "value"}


def _fold_only(records):
    """Parse every record through the general fold, bypassing the fast path."""
    tokens = P.whitespace_tokens(F.col("value"))
    return records.select("key", "value", P._parse_fold(tokens).alias("parsed"))


def test_fast_path_agrees_with_the_general_parser(spark):
    # Made-up values mixing well-formed records with near misses of the fast pattern.
    rng = random.Random(7)
    pieces = ["tea", "Tea", "+5", "-3", "0", "1994", "2099", "2100", "1399", "12", "3.14", "x1", "1x", "'", '"', "שלום", "99999999999999999999"]
    seps = [" ", "\t", "  ", "\x0b"]
    values = []
    for _ in range(3000):
        n = rng.randint(0, 7)
        toks = [rng.choice(pieces) for _ in range(n)]
        values.append("".join(t + rng.choice(seps) for t in toks).rstrip(rng.choice(["", " "])))
    for y in (1400, 1994, 2099):
        values.append(f"strong tea\t{y}\t5\t4\t3")
    records = spark.createDataFrame([("en", i, v) for i, v in enumerate(values)], NGRAM_RECORDS)
    fast = P.with_parsed(records).select("key", F.col("parsed").alias("a"))
    slow = _fold_only(records).select("key", F.col("parsed").alias("b"))
    diff = fast.join(slow, "key").filter(~F.col("a").eqNullSafe(F.col("b")))
    assert diff.count() == 0


def test_stopword_table_cleans_lines(spark):
    # Made-up stop-list lines: comments, blanks, padding, repeats and a quote.
    lines = ["# comment", "the", "", "  of\t", "the", " #x", '"']
    df = spark.createDataFrame([("en", i + 1, line) for i, line in enumerate(lines)], "lang string, line_no int, line string")
    words = sorted(r["word"] for r in stopword_table(df).collect())
    assert words == ['"', "of", "the"]


def test_stopword_filter_is_exact_and_per_language(spark):
    rows = spark.createDataFrame(
        [("en", 1, "the", "tea", 1990, 1), ("en", 2, "The", "tea", 1990, 1), ("he", 3, "the", "tea", 1990, 1), ("en", 4, "tea", '"', 1990, 1)],
        "lang string, key long, w1 string, w2 string, year int, match_count long",
    )
    stop = spark.createDataFrame([("en", "the"), ("en", '"')], "lang string, word string")
    kept = sorted(r["key"] for r in P.stopword_filter(rows, stop).collect())
    assert kept == [2, 3]


def test_valid_records_keeps_values_unchanged(spark):
    rows = spark.createDataFrame(
        [
            ("en", " tea", "cup", 1990, 3, None),
            ("en", "tea", "", 1990, 3, 1),
            ("en", None, "cup", 1990, 3, 1),
            ("en", "tea", "cup", 1399, 3, 1),
            ("en", "tea", "cup", 2099, 0, 1),
            ("en", "12", "34", 2099, 1, 1),
        ],
        "lang string, w1 string, w2 string, year int, match_count long, volume_count long",
    )
    kept = [(r["w1"], r["w2"]) for r in P.valid_records(rows).collect()]
    assert sorted(kept) == [(" tea", "cup"), ("12", "34")]


def test_text_to_bigrams_pairs_neighbours(spark):
    # Made-up documents, one of them empty and one without text.
    docs = spark.createDataFrame(
        [(31, "a b\tc\n\nd", "en", "s", 7), (2, "solo", "fr", "s", 4), (3, None, "en", "s", 0), (4, "x y", None, "s", 3)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    rows = [tuple(r) for r in P.text_to_bigrams(docs).orderBy("doc_id", "position").collect()]
    assert rows == [(31, 1, "en", "a", "b", 1981, 1), (31, 2, "en", "b", "c", 1981, 1), (31, 3, "en", "c", "d", 1981, 1)]
