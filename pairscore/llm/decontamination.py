"""Finding benchmark questions in training text, also with changed details.

A question leaks even when its numbers or names were replaced. So texts are
first brought to a template: numbers with their units and capitalised names
become typed placeholders, other words lose their case and punctuation. Runs of
template words are hashed and joined with those of the benchmark. Where a
question and a document meet, slot consistency decides: a value that the
question repeats must be repeated at the same places in the document, as in a
re-parameterised copy and not in a text that merely has the same shape. A
document leaks an item when it holds a large share of it, or a long passage of it
whatever the share.

A window needs ordinary words to tell a question: runs of numbers are alike in
any two texts. An item without such a window, because it is short or mostly
numbers and names, is searched as a whole and word for word: with other values it
is another question. An item of numbers alone asks nothing and matches nothing.

Everything here is DataFrame functions. The benchmark's windows are saved, so
that the planner knows their size: it broadcasts them while they are small, and
documents are then matched where they are read.

Edge cases: null or empty texts and items without words match nothing; repeated
items and repeated documents are each reported; an empty table gives an empty
result. Only ``doc_id`` and ``text``, ``item_id`` and ``text`` are read, so
other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.rows import rows_where
from pairscore.llm.inputs import benchmark, documents
from pairscore.sources.storage import save_table

#: Template words in a window, and the share of an item's windows that a
#: document must hold to count as a leak.
WINDOW = 10
MIN_SHARE = 0.5
#: Template words in a row that count as a leak whatever their share of the item.
PASSAGE = 20
#: Words in a window that are no placeholders.
ORDINARY = 3
#: Documents aren't dropped for items of fewer words, which any text may hold.
DROP_WORDS = 8

#: A capitalised word inside a sentence, and a number with a unit behind it.
_NAME = r"(?<=[\p{Ll},][\x20\x09-\x0D])(\p{Lu}\p{Ll}+)(?![\p{L}\p{N}])"
_UNIT = "mm|cm|km|m|ft|mg|kg|g|lb|oz|ml|l|sec|min|hours?|minutes?|seconds?|days?|weeks?|years?|percent|dollars?|euros?|miles?|meters?"
_NUMBER = rf"(?<![\p{{L}}\p{{N}}])(\p{{Nd}}+(?:[.,:/]\p{{Nd}}+)*)(?:\x20?({_UNIT}|%)(?![\p{{L}}\p{{N}}]))?"
_TOKEN = r"<[pnu]=[^>]*>|[\p{L}\p{N}]+"


def marked_words(text: Column) -> Column:
    """The words of a text in lower case, with slots marked by type and value:
    ``<p=name>``, or ``<n=number>`` followed by ``<u=unit>`` (empty without one)."""
    named = F.regexp_replace(text, _NAME, "<p=$1>")
    numbered = F.regexp_replace(named, _NUMBER, "<n=$1><u=$2>")
    return F.regexp_extract_all(F.lower(numbered), F.lit(_TOKEN), F.lit(0))


def _is_slot(word: Column) -> Column:
    return word.startswith("<")


def template_windows(texts: DataFrame, key: str) -> DataFrame:
    """Hashes of all runs of template words, with the run's first position.

    Slots are hashed by type only. The arrays are columns of their own, each
    computed once for a row.
    """
    typed = F.transform(marked_words(F.col("text")), lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 2)).otherwise(w)))
    hashed = texts.select(key, typed.alias("hashes"))
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    return hashed.select(key, F.posexplode(runs).alias("at", "window"))


def telling_windows(items: DataFrame) -> DataFrame:
    """The windows of the items that hold enough ordinary words. A document's
    windows needn't be tested: those without meet none of these."""
    words = marked_words(F.col("text"))
    flags = F.transform(words, lambda word: F.when(_is_slot(word), 0).otherwise(1))
    ordinary = items.select(F.col("item_id").alias("of_item"), flags.alias("ordinary")).groupBy("of_item").agg(F.collect_set("ordinary").alias("texts"))
    windows = template_windows(items, "item_id").withColumnRenamed("at", "item_at")
    joined = windows.join(ordinary, F.col("item_id").eqNullSafe(F.col("of_item")))

    def enough(flags: Column) -> Column:
        return F.aggregate(F.slice(flags, F.col("item_at") + 1, WINDOW), F.lit(0), lambda total, one: total + one) >= ORDINARY

    return joined.where(F.exists("texts", enough)).select(*windows.columns)


def _consistent(pairs: Column) -> Column:
    """Whether every slot value of the item stands for one value in the document."""
    slots = F.array_distinct(F.filter(pairs, lambda p: _is_slot(p["theirs"])))
    return F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda p: p["theirs"])))


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and one of the ``items`` that it holds word for word."""
    words = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))
    short = items.select("item_id", words.alias("hashes")).where(F.size("hashes") > 0)
    short = save_table(short.select("item_id", F.size("hashes").alias("length"), F.xxhash64("hashes").alias("whole")), "whole-items")
    known = [row["length"] for row in short.select("length").distinct().collect()]
    lengths = F.array(*map(F.lit, known)).cast("array<int>")
    # Without short items, no document has to be read.
    hashed = docs.where(F.lit(bool(known))).select("doc_id", words.alias("hashes"))

    def runs(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("hashes") - length + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, length)))

    fitting = F.filter(lengths, lambda length: length <= F.size("hashes"))
    held = hashed.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(fitting, runs)))).alias("whole"))
    return held.join(short, "whole").select("doc_id", "item_id", F.lit(1.0).alias("share")).distinct()


def leaks(docs: DataFrame, items: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and an item it contains, with the share of the item found."""
    item_windows = save_table(telling_windows(items), "item-windows")
    n_windows = item_windows.groupBy(F.col("item_id").alias("of_windows")).agg(F.count_distinct("item_at").alias("n_windows"))
    met = template_windows(docs, "doc_id").join(item_windows, "window")
    # One row for each way in which a document and an item lie along each other.
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    laid = met.groupBy("doc_id", "item_id", shift).agg(F.sort_array(F.collect_set("item_at")).alias("found"))
    whole = items.select(F.col("item_id").alias("of_item"), marked_words(F.col("text")).alias("item_words"))
    whole = whole.join(n_windows, F.col("of_item").eqNullSafe(F.col("of_windows")))
    found = laid.join(whole, F.col("item_id").eqNullSafe(F.col("of_item"))).groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "shift", "found", "item_words", "n_windows")).alias("laid")
    )
    texts = docs.select(F.col("doc_id").alias("of_doc"), F.col("text"))
    both = found.join(texts, F.col("doc_id") == F.col("of_doc"))
    # Every document is split into words once, however many items lie along it.
    split = F.struct("doc_id", "laid", marked_words(F.col("text")).alias("doc_words"))
    both = both.select(rows_where(split, lambda row: F.lit(True)))
    more = PASSAGE - WINDOW  # windows after the first one of a passage

    def judged(pair: Column) -> Column:
        def fits(first: Column, length: Column) -> Column:
            theirs, ours = F.slice(pair["item_words"], first + 1, length), F.slice("doc_words", first + pair["shift"] + 1, length)
            return _consistent(F.arrays_zip(theirs.alias("theirs"), ours.alias("ours")))

        at = pair["found"]
        first = F.element_at(at, 1)
        in_a_row = F.filter(at, lambda one, i: F.get(at, i + more) == one + more)
        return F.struct(
            pair["item_id"].alias("item_id"), at.alias("found"), F.filter(in_a_row, lambda one: fits(one, F.lit(PASSAGE))).alias("passages"),
            fits(first, F.element_at(at, -1) - first + WINDOW).alias("fits"), pair["n_windows"].alias("n_windows"),
        )

    fitted = both.select("doc_id", F.inline(F.transform("laid", judged)))
    of_passages = F.flatten(F.transform("passages", lambda at: F.sequence(at, at + more)))
    same = fitted.where(F.col("fits") | (F.size("passages") > 0)).withColumn("found", F.when(F.col("fits"), F.col("found")).otherwise(of_passages))
    found = F.size(F.array_distinct(F.flatten(F.collect_set("found"))))
    per_pair = same.groupBy("doc_id", "item_id").agg((found / F.max("n_windows")).alias("share"), F.max(F.size("passages") > 0).alias("passage"))
    long_items = per_pair.where((F.col("share") >= min_share) | F.col("passage")).drop("passage")
    asking = items.where(F.exists(marked_words(F.col("text")), lambda word: ~_is_slot(word)))
    without_windows = asking.join(n_windows, F.col("item_id").eqNullSafe(F.col("of_windows")), "left_anti")
    return long_items.unionByName(_whole_items(docs, without_windows))


def without_leaks(docs: DataFrame, items: DataFrame, drop_words: int = DROP_WORDS) -> DataFrame:
    """The documents that contain no item of at least ``drop_words`` words, with all their columns."""
    telling = items.where(F.size(marked_words(F.col("text"))) >= drop_words)
    return docs.join(leaks(docs, telling).select("doc_id"), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that contain items of ``benchmark``."""
    return leaks(documents(spark, data_dir), benchmark(spark, data_dir))
