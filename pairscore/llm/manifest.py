"""A Merkle manifest: one hash that fixes a dataset, and a proof for every row.

Every document is a leaf, the SHA-256 of its columns. The leaves of a language
stand by ``doc_id``; every two neighbours are hashed together, level by level,
until one node is left, and the languages' last nodes are hashed to the root in
the same way. A proof lists the hashes beside the path from a leaf to the root.
Whoever holds the root can check a document with its proof alone.

Proofs come from pointer jumping. First each run of 64 nodes becomes one, which
gives every node the hashes beside the first stretch of its path and a pointer
to the node at its end. Then these inner nodes are joined with themselves: a node
takes over the stretch of the node it points at, and that node's pointer. Each
join doubles the distance, so the inner nodes of 10^12 documents reach the root
in three. Last, every leaf takes over the stretch of its first inner node, which
64 leaves share at most.

Digests are lowercase hexadecimal text, and hashed as such. Edge cases: a null
value is hashed as ``-``, every other as its length in bytes, ``:`` and itself; a
null language comes first and is a tree of its own; repeated ``doc_id`` stand by
their leaf; an empty table has no tree and gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.llm.inputs import documents
from pairscore.sources.storage import save_table

#: Columns of a document that its leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one pass builds: runs of 2 ** LEVELS nodes become one.
LEVELS = 6
#: Number of the tree whose leaves are the trees of the languages.
TOP = -1


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """Hash of a document, with the ``changed`` columns instead of its own."""
    parts = []
    for name in LEAF_COLUMNS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(*parts)


def fold(start: Column, steps: Column) -> Column:
    """The hash at the end of a path that begins at ``start``."""
    return F.aggregate(steps, start, lambda node, step: digest(step["left"], node, step["right"]))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``tree``, the rank of the language; ``at``, the leaf's place in it;
    and ``size``, the number of its leaves.

    Range partitions hold the leaves in order, so a leaf's place is its place in
    its partition and the leaves of its language in the partitions before.
    """
    ordered = leaves.repartitionByRange(F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), "leaf")
    ordered = ordered.sortWithinPartitions(F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), "leaf")
    ordered = save_table(ordered.withColumn("line", F.monotonically_increasing_id()), "manifest-ordered")
    part = F.shiftright("line", 33)
    runs = ordered.groupBy(part.alias("of_part"), F.col("lang").alias("of_lang")).agg(F.min("line").alias("from"), F.count("*").alias("n"))
    # One row per partition and language.
    by_lang = Window.partitionBy("of_lang").orderBy("of_part")
    runs = runs.withColumn("before", F.sum("n").over(by_lang) - F.col("n"))
    # One row per language.
    sizes = runs.groupBy(F.col("of_lang").alias("in_lang")).agg(F.sum("n").alias("size"))
    sizes = sizes.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("in_lang"))) - 1)
    runs = save_table(runs.join(sizes, F.col("of_lang").eqNullSafe(F.col("in_lang"))), "manifest-runs")
    placed = ordered.join(runs, (part == F.col("of_part")) & F.col("lang").eqNullSafe(F.col("of_lang")))
    return placed.select("tree", (F.col("before") + F.col("line") - F.col("from")).alias("at"), "size", *leaves.columns)


def _levels(nodes: Column, size: Column) -> Column:
    """All levels above a run of nodes: ``LEVELS`` if the tree has further runs,
    else until one node is left."""

    def pairs(level: Column) -> Column:
        lefts = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
        return F.transform(lefts, lambda i: digest(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))))

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((size > 2**LEVELS) | (F.size(top) > 1), F.concat(levels, F.array(pairs(top)))).otherwise(levels)

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(nodes), grow)


def _steps(levels: Column, place: Column) -> Column:
    """What stands beside the path from node ``place`` of the lowest level to the top one."""

    def step(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", place, height)
        odd = at % 2 == 1
        return F.struct(
            F.when(odd, F.get(level, at - 1)).otherwise("").alias("left"),
            F.when(odd, "").otherwise(F.coalesce(F.get(level, at + 1), F.lit(""))).alias("right"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _climb(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """One pass up: ``nodes`` with their first ``steps`` and the place of the node
    they lead to, and the nodes reached.

    ``nodes`` has the columns ``tree, at, size, node``; others are kept.
    """
    kept = [name for name in nodes.columns if name not in ("tree", "at", "size")]
    # At most 2 ** LEVELS nodes come together here.
    runs = nodes.groupBy("tree", F.shiftright("at", LEVELS).alias("run"), "size").agg(
        F.sort_array(F.collect_list(F.struct("at", *kept))).alias("members")
    )
    runs = save_table(runs.withColumn("levels", _levels(F.col("members.node"), F.col("size"))), "manifest-runs")
    member = F.transform("members", lambda m, i: F.struct(*[m[c].alias(c) for c in ("at", *kept)], _steps(F.col("levels"), i).alias("steps")))
    linked = runs.select("tree", "run", F.inline(member))
    linked = linked.select(
        F.struct("tree", F.lit(height).alias("height"), "at").alias("place"),
        F.struct("tree", F.lit(height + 1).alias("height"), F.col("run").alias("at")).alias("to"),
        "steps",
        *kept,
    )
    size = F.ceil(F.col("size") / 2**LEVELS)
    return linked, runs.select("tree", F.col("run").alias("at"), size.alias("size"), F.element_at("levels", -1)[0].alias("node"))


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Leaves and inner nodes with their first steps, and the last node of every
    tree with its ``place``. ``largest`` is the size of the largest tree."""
    leaves, reached = _climb(nodes, 0)
    inner, last = [], []
    for height in count(1):
        place = F.struct("tree", F.lit(height).alias("height"), "at")
        last.append(reached.where("size = 1").select(place.alias("place"), "node"))
        largest = -(-largest // 2**LEVELS)
        if largest <= 1:
            return leaves, inner, reduce(DataFrame.unionByName, last)
        linked, reached = _climb(reached.where("size > 1"), height)
        inner.append(linked.drop("node"))


def _jump(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """Every node takes over the steps and the pointer of the node it points at."""
    ahead = inner.select(F.col("place").alias("reached"), F.col("steps").alias("more"), F.col("to").alias("next"))
    joined = nodes.join(ahead, F.col("to") == F.col("reached"), "left")
    steps = F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more"))
    return joined.withColumns({"steps": steps, "to": F.coalesce("next", "to")}).select(*nodes.columns)


def prove(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """One row per document: its ``leaf``, its language's ``subroot``, the ``root``
    and the ``steps`` of its proof, from the leaf to the root.

    ``found`` is the leaf of a copy of the document that is to be checked, as an
    expression over the documents' columns. It is returned as ``found_leaf``.
    """
    hashed = docs.select("doc_id", "lang", leaf().alias("leaf"), (leaf() if found is None else found).alias("found_leaf"))
    numbered = save_table(_numbered(save_table(hashed, "manifest-leaves")), "manifest-numbered")
    n_trees, largest = numbered.where("at = 0").agg(F.count("*"), F.max("size")).first()
    leaves, inner, last = _grow(numbered.select("tree", "at", "size", F.col("leaf").alias("node"), "doc_id", "found_leaf"), largest or 0)
    subroots = save_table(last, "manifest-subroots")

    # The languages' last nodes are the leaves of the uppermost tree, where they keep their place.
    tops = subroots.select(F.lit(TOP).alias("tree"), F.col("place.tree").alias("at"), F.lit(n_trees).alias("size"), "node", F.col("place").alias("own"))
    tops, upper, last = _grow(tops, n_trees)
    inner += [tops.select(F.col("own").alias("place"), "to", "steps"), *upper]
    root = last.first()
    inner = save_table(reduce(DataFrame.unionByName, inner), "manifest-inner")
    distance = 1
    longest = (subroots.agg(F.max("place.height")).first()[0] or 0) + (root["place"]["height"] if root else 0) - 1
    while distance < longest:
        inner = save_table(_jump(inner, inner), "manifest-inner")
        distance *= 2

    known = subroots.select(F.col("place.tree").alias("tree"), F.col("node").alias("subroot"))
    proved = _jump(leaves, inner).withColumn("tree", F.col("place.tree")).join(known, "tree")
    return proved.select("doc_id", F.col("node").alias("leaf"), "subroot", F.lit(root["node"] if root else None).cast("string").alias("root"), "found_leaf", "steps")


def _altered_leaf() -> Column:
    """The leaf of a copy in which every seventh document, by a checksum of its
    number, claims one character more."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return leaf(n_chars=F.when(altered, F.try_add("n_chars", F.lit(1))).otherwise(F.col("n_chars")))


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the ``documents`` table, and how a partly altered copy fares against it."""
    proved = prove(documents(spark, data_dir), _altered_leaf())
    beside = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    folded = proved.withColumn("folded_root", fold(F.col("found_leaf"), F.col("steps")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
