"""Merkle manifest of a dataset: one digest for all documents, and for each the siblings that prove it.

Documents of a language are the leaves of a tree of fan-out ``FAN``, in order of their id; the roots of
the languages are the leaves of one more tree. A level of a tree is kept as one hexadecimal string per
aligned block, so parents are hashes of fixed-width substrings and a node's siblings are the substrings
at its sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterpulse.llm.common import materialise, prepare

FAN = 8
#: Levels that a block spans, so a block has at most FAN ** LEVELS nodes at its lowest level.
LEVELS = 3
BLOCK = FAN ** LEVELS
DIGEST = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: dict[str, str]) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, or ``-`` for a null.

    ``fields`` maps the parts of the leaf, in order, to the columns that hold them.
    """
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields.values())), 256)


def climb(leaf: str, path: str) -> Column:
    """The root that follows from a leaf's digest and its siblings, given as column names."""
    return F.aggregate(path, F.col(leaf), lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def path_digest(path: str) -> Column:
    """SHA-256 of all sibling digests, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _parents(level: Column) -> Column:
    """The level above: a digest for every ``FAN`` nodes, the last of them possibly fewer."""
    width = FAN * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``nodes`` (tree, size, position, node, item) with their levels and their root.

    A tree's last block spans only as many levels as the tree still needs to reach one node.
    """
    rows = F.array_sort(F.collect_list(F.struct("position", "node", "item")))
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(rows.alias("rows"))
              .withColumn("height", F.when(F.col("size") > FAN ** 2, 3).when(F.col("size") > FAN, 2)
                          .when(F.col("size") > 1, 1).otherwise(0)))
    levels = _let(F.array_join("rows.node", ""), lambda a: _let(_parents(a), lambda b: _let(
        _parents(b), lambda c: F.array(a, b, c, _parents(c)))))
    return blocks.select("tree", "size", "block", "height", F.col("rows.item").alias("items"), levels.alias("levels"))


def _siblings(level: int) -> Column:
    """What lies before and after the node above item ``i`` among the children of its parent."""
    node = F.floor(F.col("i") / FAN ** level).cast("int")
    run = F.floor(node / FAN).cast("int")
    children = F.substring(F.col(f"level{level}"), run * (FAN * DIGEST) + 1, F.lit(FAN * DIGEST))
    at = (node - run * FAN) * DIGEST
    return _let(children, lambda x: F.struct(F.substring(x, F.lit(1), at).alias("before"),
                                             F.substring(x, at + DIGEST + 1, F.lit(FAN * DIGEST)).alias("after")))


def _prove(nodes: DataFrame, largest: int) -> DataFrame:
    """``item``, ``node``, ``subroot``, ``root`` and ``path`` for every node.

    ``largest`` is the number of nodes of the largest tree. Each call hashes whole blocks,
    proves their roots in a table about ``BLOCK`` times smaller, and hands the result down.
    """
    if largest <= 1:
        return _join_trees(nodes)
    blocks = materialise(_blocks(nodes), "manifest")
    roots = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"),
                          F.col("levels")[F.col("height")].alias("node"), F.struct("tree", "block").alias("item"))
    above = _prove(roots, -(-largest // BLOCK)).select("item.tree", "item.block", "subroot", "root",
                                                       F.col("path").alias("upper"))
    return _spread(blocks.join(above, ["tree", "block"]))


def _spread(blocks: DataFrame) -> DataFrame:
    """One row per item of ``blocks``, its siblings inside the block before those above it."""
    rows = (blocks.select("height", "subroot", "root", "upper",
                          *(F.col("levels")[i].alias(f"level{i}") for i in range(LEVELS)), F.posexplode("items").alias("i", "item")))
    path = F.slice(F.array(*map(_siblings, range(LEVELS))), F.lit(1), F.col("height"))
    return rows.select("item", F.substring("level0", F.col("i") * DIGEST + 1, F.lit(DIGEST)).alias("node"),
                       "subroot", "root", F.concat(path, "upper").alias("path"))


def _join_trees(nodes: DataFrame) -> DataFrame:
    """Prove finished trees, one node each, as the leaves of a common tree in order of their names."""
    # One row per language, so numbering them in one task is fine.
    trees = materialise(nodes.withColumn("position", F.row_number().over(Window.orderBy("tree")) - 1), "subroots")
    count = trees.count()
    none = F.array().cast("array<struct<before:string,after:string>>")
    if count <= 1:
        return trees.select("item", "node", F.col("node").alias("subroot"), F.col("node").alias("root"), none.alias("path"))
    rest = trees.select(F.lit("").alias("tree"), F.lit(count).cast("long").alias("size"), "position", "node",
                        F.struct("item", "node").alias("item"))
    return (_prove(rest, count)
            .select("item.item", "item.node", F.col("item.node").alias("subroot"), "root", "path"))


def dataset_manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Digest and proof of every document.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the document's language), ``root`` (of the
    dataset) and ``path``: per level, from the leaf up, the sibling digests ``before`` and ``after``.
    ``climb`` turns a leaf and its path into a root, ``path_digest`` sums a path up.

    ``received`` names a column with each text as a copy of the dataset holds it. Then
    ``folded_root`` is the root that follows from that text and the stored siblings, and
    ``verified`` says whether it is the dataset's.

    A null field differs from an empty one. Null languages have a tree of their own, before the
    others. Documents with a null id come first, those with equal ids in order of their digests; every row
    is kept, repeated rows too. An empty table gives no rows. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    fields = {name: name for name in FIELDS}
    copy = leaf_digest(fields | {"text": received}) if received else F.lit(None).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    order = ["tree", "doc_id", "leaf", "copy"]
    leaves = (docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf"), copy.alias("copy"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("row", F.monotonically_increasing_id()))
    leaves = materialise(leaves, "leaves").withColumn("part", F.shiftright("row", 33))
    return _proved(leaves)


def _proved(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree, prove them, and fold the copies up."""
    # Rows ascend within a part and parts ascend too, so a tree's positions follow from its rows per part.
    spans = leaves.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(trees.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = materialise(spans.select("tree", "part", (before - F.col("first")).alias("shift"),
                                     F.sum("n").over(trees).alias("size")), "spans")
    largest = spans.agg(F.max("size")).first()[0] or 0
    nodes = (leaves.join(spans, ["tree", "part"])
             .select("tree", "size", (F.col("row") + F.col("shift")).alias("position"), F.col("leaf").alias("node"),
                     F.struct("doc_id", "copy").alias("item")))
    found = (_prove(nodes, largest)
             .select("item.doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", "item.copy"))
    folded = found.withColumn("folded_root", F.when(F.col("copy").isNotNull(), climb("copy", "path")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root")).drop("copy")
