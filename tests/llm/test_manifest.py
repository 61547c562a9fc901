"""The manifest against hashing a tree level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pairscore.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree long, node string"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars, *_) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for every leaf the hashes beside its path."""
    beside: list[list[str]] = [[] for _ in nodes]
    height = 0
    while len(nodes) > 1:
        for leaf, hashes in enumerate(beside):
            other = (leaf >> height) ^ 1
            hashes.append(nodes[other] if other < len(nodes) else "")
        nodes = [_digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        height += 1
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "de": 1, "en": 64, "é": 65}, {"en": 4200, "fr": 130}])
def test_proofs_match_the_plain_tree(spark, sizes):
    rows = [(k * 3, [None, "", f"text {k}"][k % 3], lang, None, k if k % 2 else None, 1, "x") for lang, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {(r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.steps)) for r in manifest.prove(docs).collect()}
    trees = [_tree([_leaf(*row) for row in rows if row[2] == lang]) for lang in sizes]
    root, above = _tree([subroot for subroot, _ in trees])
    expected = set()
    for lang, (subroot, beside), upper in zip(sizes, trees, above):
        leaves = [_leaf(*row) for row in rows if row[2] == lang]
        expected |= {(leaf, subroot, root, "".join(hashes + upper)) for leaf, hashes in zip(leaves, beside)}
    assert found == expected


def test_only_changed_documents_fail(spark):
    rows = [(k, f"text {k}", "en", None, 9, 1, "x") for k in [None, *range(70), 5, 5]]
    changed = manifest.leaf(text=F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    proved = manifest.prove(spark.createDataFrame(rows, SCHEMA), changed)
    failed = proved.where(manifest.fold(F.col("found_leaf"), F.col("steps")) != F.col("root"))
    assert proved.count() == len(rows) and [r.doc_id for r in failed.collect()] == [7]


def test_nothing_has_no_manifest(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0
