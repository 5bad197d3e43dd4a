"""Near-duplicate documents by SimHash and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.llm.common import group_starts, materialise, prepare, read_corpus, sorted_groups
from meterpulse.llm.components import connected_components, local_roots

FANOUT = 16
QUERIES_AT_ONCE = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs. Texts without words get 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    digests = b"".join([xxhash.xxh64_digest(joined[a:b - 1], 42)
                        for a, b in zip(starts, ends[size - 1:])])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(0, dtype=np.int64) * 2 > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` (an id column and the text column) with the text replaced by ``fingerprint``."""
    ids = [field for field in docs.schema if field.name != text]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in ids), pa.array(values, pa.int64())],
                [*(field.name for field in ids), "fingerprint"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in ids), "fingerprint long"])
    return docs.mapInArrow(hashed, schema)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in Gray order: neighbours in this order share most bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def root_masks(max_distance: int) -> list[int]:
    """Masks of the index's top nodes, as signed integers.

    The 64 bits are cut into ``max_distance + 2`` blocks. Codes that differ in at
    most ``max_distance`` bits agree on two blocks at least, and so share the top
    node of that pair of blocks.
    """
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def node_components(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """Components of distinct uint64 ``codes`` in Gray order, linked at ``max_distance`` bits or fewer.

    Runs of codes form leaves and runs of nodes form upper nodes; each node keeps
    the bits that all its codes share. A search goes down from the top, adds up
    the differences to the shared bits and leaves out every node beyond the
    limit, as well as nodes that lie wholly in the searcher's own component.
    """
    n = len(codes)
    if n <= 4 * FANOUT:
        near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= max_distance
        return local_roots(n, *np.nonzero(np.triu(near, 1)))
    levels = [(codes, np.full(n, ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, mask = levels[-1]
        first = np.arange(0, len(pattern), FANOUT)
        spread = np.repeat(pattern[first], FANOUT)[:len(pattern)]
        levels.append((pattern[first], np.bitwise_and.reduceat(mask & ~(pattern ^ spread), first)))
    roots = np.arange(n)
    for at in range(0, n, QUERIES_AT_ONCE):
        low, high = [roots], [roots]
        for pattern, _ in levels[1:]:
            first = np.arange(0, len(low[-1]), FANOUT)
            low.append(np.minimum.reduceat(low[-1], first))
            high.append(np.maximum.reduceat(high[-1], first))
        asked = np.arange(at, min(at + QUERIES_AT_ONCE, n))
        top = len(levels[-1][0])
        query, node = np.repeat(asked, top), np.tile(np.arange(top), len(asked))
        for level in range(len(levels) - 1, -1, -1):
            pattern, mask = levels[level]
            keep = np.bitwise_count((codes[query] ^ pattern[node]) & mask[node]) <= max_distance
            keep &= (low[level][node] != roots[query]) | (high[level][node] != roots[query])
            query, node = query[keep], node[keep]
            if level:
                query = np.repeat(query, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(levels[level - 1][0])
                query, node = query[inside], node[inside]
        roots = local_roots(n, query, node, roots)
    return roots


def fingerprint_components(codes: DataFrame, max_distance: int) -> DataFrame:
    """``node`` and ``root`` for the distinct values of the long column ``fingerprint``.

    Codes meet in the top nodes of the index, which Spark deals over the cluster;
    each task searches the nodes it has and returns one link per code and node,
    never the pairs. A node holds distinct codes only: copies of a document, however
    many, are one code.
    """
    tops = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"),
                                        F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("pattern"))
                               for i, mask in enumerate(root_masks(max_distance))]))
    nodes = (codes.select("fingerprint").distinct().select("fingerprint", tops.alias("top"))
             .select("top.mask", "top.pattern", "fingerprint", gray_rank(F.col("fingerprint")).alias("rank")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["mask", "pattern"]):
            starts = group_starts(table, ["mask", "pattern"])
            signed = table.column("fingerprint").to_numpy()
            ends = np.append(starts[1:], len(signed))
            several = ends - starts > 1
            for a, b in zip(starts[several], ends[several]):
                own = signed[a:b]
                roots = node_components(own.view(np.uint64), max_distance)
                linked = roots != np.arange(len(own))
                if linked.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[linked]), pa.array(own[roots[linked]])], ["a", "b"])

    links = (nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank")
             .drop("rank").mapInArrow(search, "a long, b long"))
    return connected_components(links)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``fingerprint``, ``component_id``.

    Fingerprints link at ``max_distance`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable over links. Every input row gives
    one row. Null and blank texts have fingerprint 0 and link like any other;
    repeated rows repeat in the result; a null id keeps its row and never names a
    component unless all ids of the component are null. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    hashed = materialise(with_fingerprints(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), shingle_words), "simhash")
    roots = fingerprint_components(hashed, max_distance)
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (hashed.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays.

    Of rows that repeat that id one stays. Rows without an id all stay, as no other
    row can stand for them.
    """
    named = docs.filter("doc_id IS NOT NULL")
    kept = simhash_groups(named, shingle_words, max_distance).filter("doc_id = component_id")
    return (named.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(docs.columns).union(docs.filter("doc_id IS NULL")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, three bits."""
    return simhash_groups(read_corpus(spark, data_dir, "documents"))
