"""Saved stage text: reading the line formats and writing them back."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pairscore.operators import counts as C
from pairscore.sources import stages

T = "\t"


def _lines(spark, stage, lines):
    return spark.createDataFrame([(f"en/run-1/{stage}/part-r-00000", line) for line in lines], "path string, line string")


def test_read_tagged_counts(spark):
    # Made-up counts lines, including a report line and broken lines.
    lines = [
        f"en{T}1990{T}C12{T}strong{T}tea{T}30",
        f"en{T}1990{T}C1{T}strong{T}35",
        f"en{T}1990{T}C2{T}tea{T}35",
        f"en{T}1990{T}N{T}100",
        f'en{T}1990{T}C12{T}"{T}tea{T}2',
        f"map_output_records{T}32",
        f"en{T}1990{T}C12{T}strong{T}30",
        f"en{T}1990{T}C1{T}strong{T}x",
        f"en{T}1990{T}C1{T}strong{T}12.5",
        f"en{T}19x0{T}C1{T}strong{T}5",
        f"en{T}1990{T}C9{T}strong{T}5",
        f"en{T}1990{T}N{T}100{T}{T}",
    ]
    got = sorted(tuple(r) for r in stages.read_tagged_counts(_lines(spark, "counts", lines)).collect())
    assert got == sorted(
        [
            ("en", 1990, "C12", "strong", "tea", 30),
            ("en", 1990, "C1", "strong", None, 35),
            ("en", 1990, "C2", None, "tea", 35),
            ("en", 1990, "N", None, None, 100),
            ("en", 1990, "C12", '"', "tea", 2),
            ("en", 1990, "N", None, None, 100),
        ]
    )


def test_other_stages_are_ignored_by_each_reader(spark):
    df = _lines(spark, "with-c1", [f"en{T}1990{T}strong{T}tea{T}30{T}35"])
    assert stages.read_tagged_counts(df).count() == 0
    assert stages.read_with_c2_lines(df).count() == 0
    assert [tuple(r) for r in stages.read_with_c1_lines(df).collect()] == [("en", 1990, "strong", "tea", 30, 35)]


def test_read_pair_stages(spark):
    c2 = _lines(spark, "with-c2", [f"en{T}1990{T}strong{T}tea{T}30{T}35{T}35", f"en{T}1990{T}strong{T}tea{T}30{T}35", f"en{T}1990{T}a{T}b{T}1{T}-{T}1"])
    assert [tuple(r) for r in stages.read_with_c2_lines(c2).collect()] == [("en", 1990, "strong", "tea", 30, 35, 35)]
    scored = _lines(
        spark,
        "scored",
        [f"en{T}1990{T}New{T}York{T}{v}" for v in ["1.0E7", "2.5e3", "-0.0", "NaN", "Infinity", "-Infinity", "x", "", "1d"]],
    )
    values = [r["llr"] for r in stages.read_scored_lines(scored).collect()]
    assert values[:3] == [1.0e7, 2500.0, 0.0] and math.copysign(1.0, values[2]) == 1.0
    assert values[3:] == [math.inf, -math.inf]


def test_counts_round_trip_through_text(spark, tmp_path):
    rows = spark.createDataFrame(
        [("en", 1, "strong", "tea", 1991, 20), ("en", 2, '"', "שלום", 1992, 3), ("he", 3, "a b", "c", 1995, 7)],
        "lang string, key long, w1 string, w2 string, year int, match_count long",
    ).withColumn("decade", F.col("year") - F.col("year") % 10)
    tagged = C.tagged_counts(rows)
    out = str(tmp_path / "counts")
    stages.write_lines_by_lang(tagged, stages.tagged_counts_line(), out)
    back = stages.parse_tagged_counts(stages.read_lines_by_lang(spark, out))
    assert sorted(back.collect(), key=repr) == sorted(tagged.collect(), key=repr)
    lines = [r["line"] for r in stages.read_lines_by_lang(spark, out).collect()]
    assert f"en{T}1990{T}N{T}23" in lines and f"en{T}1990{T}C1{T}strong{T}20" in lines


def test_missing_inputs_raise(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from pairscore.sources.corpus import read_sequence_files
    from pairscore.sources.stopwords import read_stopword_files

    with pytest.raises(FileNotFoundError):
        read_sequence_files(spark, {"en": str(tmp_path / "no-such-corpus")})
    with pytest.raises(AnalysisException):
        read_stopword_files(spark, {"en": str(tmp_path / "no-such-list.txt")})


def test_stopword_files_are_read_per_language(spark, tmp_path):
    from pairscore.sources.stopwords import read_stopword_files, stopword_table

    path = tmp_path / "en.txt"
    # Made-up stop-list file with a comment, padding and a repeat.
    path.write_text("# list\nthe\n  of\t\nthe\n\n", encoding="utf-8")
    words = sorted(tuple(r) for r in stopword_table(read_stopword_files(spark, {"en": str(path)})).collect())
    assert words == [("en", "of"), ("en", "the")]


def test_the_third_part_of_a_path_names_the_stage(spark):
    paths = [
        ("en/run-1/with-c1/part-r-00000", "with-c1"),
        ("en/run-1/with_c1/part-00000.txt", "with_c1"),
        ("he/run-1/x=counts/part-00000.txt", "x=counts"),
        ("short/path", None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in paths], "path string")
    got = [r[0] for r in df.select(stages.stage_of(F.col("path"))).collect()]
    assert got == [want for _, want in paths]
