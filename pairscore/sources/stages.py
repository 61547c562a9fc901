"""Saved stage output as headerless tab-separated text.

Each stage of the word-pair job can be saved as text lines so that later
stages, restarts and other tools can read it back:

``counts``   ``lang⇥decade⇥C12⇥w1⇥w2⇥cnt``, ``lang⇥decade⇥C1⇥w1⇥cnt``,
             ``lang⇥decade⇥C2⇥w2⇥cnt``, ``lang⇥decade⇥N⇥cnt``
``with-c1``  ``lang⇥decade⇥w1⇥w2⇥c12⇥c1``
``with-c2``  ``lang⇥decade⇥w1⇥w2⇥c12⇥c1⇥c2``
``scored``   ``lang⇥decade⇥w1⇥w2⇥llr``

Saved lines are addressed by a relative path ``LANG/RUN/STAGE/FILE``. Readers
skip lines they cannot use (too few fields, numbers that do not parse), so a
report file stored among the counts files simply falls out.

Text is used instead of CSV on purpose: a double quote is an ordinary word,
and CSV writers would quote or escape it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.rows import rows_where
from pairscore.functions.text import field, last_field, tab_fields, to_double, to_int, to_long

COUNTS = "counts"
WITH_C1 = "with-c1"
WITH_C2 = "with-c2"
SCORED = "scored"


def read_stage_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every text file under ``base_dir`` into ``(path, line)`` rows, with
    ``path`` relative to ``base_dir`` (``LANG/RUN/STAGE/FILE``). The run layout's
    folders ``with_c1`` and ``with_c2`` get the names that the readers expect."""
    base = base_dir.rstrip("/")
    lines = spark.read.option("recursiveFileLookup", "true").text(base)
    full = F.col("_metadata.file_path")
    relative = F.regexp_extract(full, r"([^/]+/[^/]+/[^/]+/[^/]+)$", 1)
    path = F.regexp_replace(relative, r"/with_(c[12]/[^/]+)$", "/with-$1")
    return lines.select(path.alias("path"), F.col("value").alias("line"))


def stage_of(path: Column) -> Column:
    """The STAGE part of a ``LANG/RUN/STAGE/FILE`` path."""
    return F.get(F.split(path, "/"), 2)


def lines_of_stage(lines: DataFrame, stage: str) -> DataFrame:
    return lines.filter(stage_of(F.col("path")) == stage)


def read_tagged_counts(lines: DataFrame) -> DataFrame:
    """Typed rows of the saved counts lines among ``(path, line)`` rows."""
    return parse_tagged_counts(lines_of_stage(lines, COUNTS))


def parse_tagged_counts(lines: DataFrame) -> DataFrame:
    """Typed ``(lang, decade, tag, w1, w2, cnt)`` rows of counts lines, told apart by tag.

    C12 lines need 6 fields, C1 lines 5, C2 and N lines 4. The count is the
    last field. Other tags, bad decades and bad counts are skipped.
    """
    parts = lines.select(tab_fields(F.col("line")).alias("f"))
    f = F.col("f")
    tag = field(f, 3)
    size = F.size(f)
    w1 = F.when(tag.isin("C12", "C1"), field(f, 4))
    w2 = F.when(tag == "C12", field(f, 5)).when(tag == "C2", field(f, 4))
    wide_enough = (
        ((tag == "C12") & (size >= 6))
        | ((tag == "C1") & (size >= 5))
        | ((tag == "C2") & (size >= 4))
        | ((tag == "N") & (size >= 4))
    )
    row = F.struct(
        field(f, 1).alias("lang"),
        to_int(field(f, 2)).alias("decade"),
        tag.alias("tag"),
        w1.alias("w1"),
        w2.alias("w2"),
        to_long(last_field(f)).alias("cnt"),
    )
    return parts.filter(wide_enough).select(rows_where(row, lambda r: r["decade"].isNotNull() & r["cnt"].isNotNull()))


def parse_pair_lines(lines: DataFrame, numbers: list[str], parse=to_long) -> DataFrame:
    """Typed rows of pair lines ``lang⇥decade⇥w1⇥w2⇥<numbers>``, whatever their path.

    Lines with too few fields, a decade that is not an integer or a number
    that does not parse are skipped; further fields are ignored.
    """
    width = 4 + len(numbers)
    parts = lines.select(tab_fields(F.col("line")).alias("f"))
    f = F.col("f")
    row = F.struct(
        field(f, 1).alias("lang"),
        to_int(field(f, 2)).alias("decade"),
        field(f, 3).alias("w1"),
        field(f, 4).alias("w2"),
        *[parse(field(f, 5 + i)).alias(name) for i, name in enumerate(numbers)],
    )

    def complete(r: Column) -> Column:
        ok = r["decade"].isNotNull()
        for name in numbers:
            ok = ok & r[name].isNotNull()
        return ok

    return parts.filter(F.size(f) >= width).select(rows_where(row, complete))


WITH_C1_NUMBERS = ["c12", "c1"]
WITH_C2_NUMBERS = ["c12", "c1", "c2"]


def read_with_c1_lines(lines: DataFrame) -> DataFrame:
    """Typed ``(lang, decade, w1, w2, c12, c1)`` rows of saved first-join lines."""
    return parse_pair_lines(lines_of_stage(lines, WITH_C1), WITH_C1_NUMBERS)


def read_with_c2_lines(lines: DataFrame) -> DataFrame:
    """Typed ``(lang, decade, w1, w2, c12, c1, c2)`` rows of saved second-join lines."""
    return parse_pair_lines(lines_of_stage(lines, WITH_C2), WITH_C2_NUMBERS)


def read_scored_lines(lines: DataFrame) -> DataFrame:
    """Typed ``(lang, decade, w1, w2, llr)`` rows of saved score lines.

    Infinite scores are kept; NaN and text that is not a number are skipped.
    """
    return parse_pair_lines(lines_of_stage(lines, SCORED), ["llr"], to_double)


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def tagged_counts_line() -> Column:
    """The text line of a tagged counts row; null words are left out, which
    gives C1 and C2 lines 5 fields and N lines 4."""
    return F.concat_ws("\t", "lang", _text("decade"), "tag", "w1", "w2", _text("cnt"))


def with_c1_line() -> Column:
    return F.concat_ws("\t", "lang", _text("decade"), "w1", "w2", _text("c12"), _text("c1"))


def with_c2_line() -> Column:
    return F.concat_ws("\t", "lang", _text("decade"), "w1", "w2", _text("c12"), _text("c1"), _text("c2"))


def scored_line() -> Column:
    return F.concat_ws("\t", "lang", _text("decade"), "w1", "w2", _text("llr"))


def write_lines_by_lang(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row into a folder per language (``lang=LANG``).

    The language stays in the line itself; the folder only keeps languages
    apart so that a reader of one language never lists the others.
    """
    df.select(line.alias("value"), "lang").write.partitionBy("lang").text(path)


def read_lines_by_lang(spark: SparkSession, path: str) -> DataFrame:
    """Read back lines written by :func:`write_lines_by_lang` as ``(lang, line)``."""
    return spark.read.schema("value string, lang string").text(path).select("lang", F.col("value").alias("line"))
