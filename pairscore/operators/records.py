"""From raw records to kept, dated word-pair rows.

Parsing rules for a corpus record (its value, or its key and value):

1. Strip U+0000..U+0020 from both ends and split on runs of white space.
2. A token is a number when it is an optionally signed run of ASCII digits
   that fits a signed 64-bit integer; every other token is a word.
3. Keep the record only with at least two words and two numbers, a number in
   1400..2099 (the year) and a positive number after it (the count).
4. ``year`` is the first number in range, ``match_count`` the first positive
   number after it, ``w1`` and ``w2`` the first two words. Other tokens are
   ignored, so a longer n-gram is cut to its first two words.

Words are never changed: case, accents, Unicode form and punctuation matter.
The parser is a chain of built-in array expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.rows import rows_where
from pairscore.functions.text import SIGNED_INTEGER, text_tokens, whitespace_tokens

FIRST_YEAR = 1400
LAST_YEAR = 2099
DECADE = 10

PARSED_COLUMNS = ["lang", "key", "w1", "w2", "year", "match_count"]


def _number_or_null(token: Column) -> Column:
    return F.when(token.rlike(SIGNED_INTEGER), token.try_cast("bigint"))


def _parse_fold(tokens: Column) -> Column:
    """One left fold over the tokens that yields the ``parsed`` struct.

    The state holds the first two words, the numbers of words and numbers
    seen, the year (first number in range) and the count (first positive
    number after the year). A single pass keeps the cost linear in the
    tokens even when the optimizer copies the expression into a filter.
    """
    classified = F.transform(tokens, lambda t: F.struct(t.alias("s"), _number_or_null(t).alias("n")))
    init = F.struct(
        F.lit(None).cast("string").alias("w1"),
        F.lit(None).cast("string").alias("w2"),
        F.lit(0).alias("words"),
        F.lit(0).alias("numbers"),
        F.lit(None).cast("bigint").alias("year"),
        F.lit(None).cast("bigint").alias("count"),
    )

    def step(acc: Column, tok: Column) -> Column:
        n = tok["n"]
        is_word = n.isNull()
        words = F.when(is_word, acc["words"] + 1).otherwise(acc["words"])
        year_here = n.isNotNull() & acc["year"].isNull() & (n >= FIRST_YEAR) & (n <= LAST_YEAR)
        count_here = n.isNotNull() & acc["year"].isNotNull() & acc["count"].isNull() & (n > 0)
        return F.struct(
            F.when(is_word & (acc["words"] == 0), tok["s"]).otherwise(acc["w1"]).alias("w1"),
            F.when(is_word & (acc["words"] == 1), tok["s"]).otherwise(acc["w2"]).alias("w2"),
            words.alias("words"),
            F.when(is_word, acc["numbers"]).otherwise(acc["numbers"] + 1).alias("numbers"),
            F.when(year_here, n).otherwise(acc["year"]).alias("year"),
            F.when(count_here, n).otherwise(acc["count"]).alias("count"),
        )

    def finish(acc: Column) -> Column:
        ok = (acc["words"] >= 2) & (acc["numbers"] >= 2) & acc["year"].isNotNull() & acc["count"].isNotNull()
        return F.when(
            ok,
            F.struct(
                acc["w1"].alias("w1"),
                acc["w2"].alias("w2"),
                acc["year"].cast("int").alias("year"),
                acc["count"].alias("match_count"),
            ),
        )

    return F.aggregate(classified, init, step, finish)


# A value in the common well-formed shape ``w1 w2⇥year⇥count``:
# two tokens that cannot be numbers (their first character is not a digit or
# sign), a year in 1400..2099 and a positive count that fits 64 bits. For
# such a value the general rules give exactly its first four fields.
WELL_FORMED_VALUE = (
    r"^[^\x00-\x20+0-9-]\S* [^\x00-\x20+0-9-]\S*"
    r"\t(1[4-9][0-9][0-9]|20[0-9][0-9])\t[1-9][0-9]{0,17}(?=[ \t]|\z)"
)


def _fast_parse(value: Column) -> Column:
    parts = F.split(value, "[ \t]", 5)
    return F.struct(
        F.get(parts, 0).alias("w1"),
        F.get(parts, 1).alias("w2"),
        F.get(parts, 2).cast("int").alias("year"),
        F.get(parts, 3).cast("bigint").alias("match_count"),
    )


def with_parsed(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Add a ``parsed`` struct (w1, w2, year, match_count) to each record; it is
    null for a record that cannot be read. The record's own columns stay.

    Well-formed values take a fast path of one pattern match and one split,
    both compiled into the stage's generated code; every other value goes
    through the general fold. Both give the same result on well-formed values.
    In keyed mode a key in the year range changes the meaning of the value,
    so only other keys take the fast path.
    """
    value = F.col("value")
    tokens = whitespace_tokens(value)
    fast = value.rlike(WELL_FORMED_VALUE)
    if keyed:
        tokens = F.concat(F.array(F.col("key").cast("string")), tokens)
        fast = fast & ~F.col("key").between(FIRST_YEAR, LAST_YEAR)
    parsed = F.when(fast, _fast_parse(value)).otherwise(_parse_fold(tokens))
    return records.select(*records.columns, parsed.alias("parsed"))


def parse_records(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Typed word-pair rows ``(lang, key, w1, w2, year, match_count)`` of the
    records that can be read. Repeated records stay repeated.

    With ``keyed=True`` the record key, in decimal, is the first token before
    those of the value, for corpora whose keys carry data: a key in 1400..2099
    then becomes the year and shifts the other numbers.
    """
    parsed = with_parsed(records, keyed)
    return parsed.select("lang", "key", rows_where(F.col("parsed"), lambda r: r.isNotNull()))


def rejected_records(records: DataFrame, keyed: bool = False) -> DataFrame:
    """The input records that :func:`parse_records` does not keep, unchanged."""
    parsed = with_parsed(records, keyed)
    row = F.struct(*[F.col(c) for c in records.columns], F.col("parsed").isNull().alias("_rejected"))
    return parsed.select(rows_where(row, lambda r: r["_rejected"])).drop("_rejected")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per distinct ``(lang, key, value)``, compared exactly.

    Map-side partial aggregation collapses a block delivered twice before the
    shuffle, so even a hot record costs one row per task.
    """
    return records.select("lang", "key", "value").distinct()


def is_valid() -> Column:
    """Whether a typed row has a language, two non-empty words, a year in
    1400..2099 and a positive count; null counts as no."""
    return (
        F.col("lang").isNotNull()
        & (F.col("w1") != "")
        & (F.col("w2") != "")
        & F.col("year").between(FIRST_YEAR, LAST_YEAR)
        & (F.col("match_count") > 0)
    )


def valid_records(bigrams: DataFrame) -> DataFrame:
    """Typed yearly pair counts that are usable (see :func:`is_valid`). Values
    pass unchanged (no trimming or case change)."""
    return bigrams.filter(is_valid())


def stopword_filter(rows: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose ``w1`` or ``w2`` is a stop word of the row's language.

    Matching is exact and case-sensitive. A stop table without a ``lang``
    column is one list for every language. The planner broadcasts a stop table
    as small as any real list, so the corpus isn't shuffled for the anti joins.
    """
    on = ["lang"] if "lang" in stopwords.columns else []
    stop = stopwords.select(*on, "word")
    first = stop.select(*on, F.col("word").alias("w1"))
    second = stop.select(*on, F.col("word").alias("w2"))
    kept = rows.join(first, [*on, "w1"], "left_anti").join(second, [*on, "w2"], "left_anti")
    return kept.select(*rows.columns)


def stopword_flags(rows: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add ``kept``: true when neither word is a stop word of the row's language.

    Unlike :func:`stopword_filter` every row stays, so one pass can count both
    what the lists remove and what they keep.
    """
    stop = stopwords.select("lang", "word")
    first = stop.select("lang", F.col("word").alias("w1"), F.lit(True).alias("_stop1"))
    second = stop.select("lang", F.col("word").alias("w2"), F.lit(True).alias("_stop2"))
    flagged = rows.join(first, ["lang", "w1"], "left").join(second, ["lang", "w2"], "left")
    kept = F.col("_stop1").isNull() & F.col("_stop2").isNull()
    return flagged.withColumn("kept", kept).drop("_stop1", "_stop2").select(*rows.columns, "kept")


def decade_of(year: Column) -> Column:
    """``year - year mod 10``: 1994 gives 1990 and 2000 gives 2000."""
    return year - F.pmod(year, F.lit(DECADE))


def decade_bucket(rows: DataFrame) -> DataFrame:
    """Label each row with its decade; nothing is dropped."""
    return rows.select("lang", decade_of(F.col("year")).alias("decade"), *[c for c in rows.columns if c != "lang"])


def text_to_bigrams(documents: DataFrame, base_year: int = 1980, year_span: int = 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated word-pair occurrences of plain-text documents.

    Tokens are maximal runs of non-white-space characters; every two
    neighbouring tokens of a document give one row with the 1-based position
    of the first. A document has no date of its own, so it gets the stable
    synthetic year ``base_year + doc_id mod year_span``; each occurrence
    counts once. Documents with null text or language give no rows. Columns in
    ``keep`` are carried along from the document.

    The pairing is array slicing and ``posexplode`` inside one task per
    document, so long documents cost no shuffle.
    """
    docs = documents.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    tokens = docs.select("doc_id", "lang", *keep, text_tokens(F.col("text")).alias("t"))
    n = F.size("t") - 1
    pairs = tokens.select(
        "doc_id",
        "lang",
        *keep,
        F.posexplode(F.arrays_zip(F.slice("t", 1, F.greatest(n, F.lit(0))).alias("w1"), F.slice("t", 2, F.greatest(n, F.lit(0))).alias("w2"))).alias("i", "pair"),
    )
    return pairs.select(
        "doc_id",
        (F.col("i") + 1).cast("int").alias("position"),
        "lang",
        F.col("pair.w1").alias("w1"),
        F.col("pair.w2").alias("w2"),
        (F.lit(base_year) + F.col("doc_id") % year_span).cast("int").alias("year"),
        F.lit(1).cast("bigint").alias("match_count"),
        *keep,
    )
