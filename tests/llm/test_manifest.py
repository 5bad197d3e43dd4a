"""The manifest against a tree built node by node, on made-up documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meterpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, i):
    out = []
    for level in tree[:-1]:
        run = i // 8 * 8
        out.append(("".join(level[run:i]), "".join(level[i + 1:run + 8])))
        i //= 8
    return out


def brute_force(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {name: levels([leaf(r[:5]) for r in trees[name]]) for name in names}
    top = levels([built[name][-1][0] for name in names])
    out = []
    for at, name in enumerate(names):
        for i, row in enumerate(trees[name]):
            path = siblings(built[name], i) + siblings(top, at)
            node = leaf((*row[:4], row[5]))
            for before, after in path:
                node = digest(before, node, after)
            out.append((row[0], built[name][0][i], built[name][-1][0], top[-1][0], path, node, node == top[-1][0]))
    return out


def key(row):
    return str(row[0]), row[1], str(row[4])


@pytest.mark.parametrize("sizes", [{"en": 600, "de": 65, None: 9, "": 8, "é": 1}, {"en": 1}, {"en": 513},
                                   {f"l{i}": 1 for i in range(10)}])
def test_equals_brute_force(spark, sizes):
    rows, at = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            at += 1
            text = None if at % 50 == 0 else f"Text {at} é" * (at % 3)
            rows.append((at * 7 % 1009, f"s{at % 4}" if at % 5 else None, lang, at, text,
                         text.lower() if text and at % 3 == 0 else text, 1))
    if len(rows) > 100:
        rows += [rows[3], (None, None, "en", None, "no id", "no id", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path], r.folded_root, r.verified)
             for r in manifest.dataset_manifest(docs, "received").collect()]
    assert sorted(found, key=key) == sorted(brute_force(rows), key=key)


def test_without_a_copy_and_empty(spark):
    docs = spark.createDataFrame([(1, "s", "en", 2, "ab", None, 1), (2, "s", "en", 2, "cd", None, 1)], SCHEMA)
    found = manifest.dataset_manifest(docs)
    assert all(r.again == r.root and r.verified is None
               for r in found.withColumn("again", manifest.climb("leaf", "path")).collect())
    assert found.select(manifest.path_digest("path")).distinct().count() == 2
    assert manifest.dataset_manifest(docs.filter(F.lit(False)), "received").count() == 0
