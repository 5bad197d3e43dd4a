"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.llm.common import group_starts, materialise, prepare, read_corpus, sorted_groups
from meterpulse.llm.components import connected_components, local_roots

MIN_COSINE = 0.98
SAMPLE = 10_000
BITS = 64
#: Codes are cut into eight bytes; a table is a pair of bytes that two codes share.
TABLES = list(combinations(range(8), 2))
MAX_BITS_APART = 16
ROWS_AT_ONCE = 2048
#: For each set of shared bytes, the first table in which the two codes meet.
FIRST_TABLE = np.array([next((t for t, (a, b) in enumerate(TABLES) if shared >> a & shared >> b & 1), len(TABLES))
                        for shared in range(256)])


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 7) -> np.ndarray:
    """Projection to ``BITS`` balanced bits: principal axes, rotated until the signs fit best."""
    rng = np.random.default_rng(seed)
    axes = np.linalg.svd(sample, full_matrices=False)[2].T if len(sample) else np.eye(BITS)
    axes = axes[:, :BITS]
    projected = sample @ axes if len(sample) else np.zeros((0, axes.shape[1]))
    # Fewer axes than bits are spread over all bits by an orthonormal frame.
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0][:axes.shape[1]]
    for _ in range(rounds if len(sample) else 0):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn >= 0, 1.0, -1.0), full_matrices=False)
        turn = left @ right
    return axes @ turn


def bucket_links(vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, table: int,
                 min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each unit vector to others of its bucket, counted with copies, and component roots.

    A pair counts only in the first table in which it meets. Codes choose the
    candidates, the original vectors decide.
    """
    n = len(vectors)
    links, roots = np.zeros(n, np.int64), np.arange(n)
    for at in range(0, n, ROWS_AT_ONCE):
        for to in range(at, n, ROWS_AT_ONCE):
            apart = codes[at:at + ROWS_AT_ONCE, None] ^ codes[None, to:to + ROWS_AT_ONCE]
            left, right = np.nonzero(np.bitwise_count(apart) <= MAX_BITS_APART)
            left, right, apart = left[(order := left + at < right + to)], right[order], apart[left[order], right[order]]
            shared = np.packbits(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1, bitorder="little").ravel()
            first = FIRST_TABLE[shared] == table
            left, right = left[first] + at, right[first] + to
            for part in range(0, len(left), 1 << 16):
                a, b = left[part:part + (1 << 16)], right[part:part + (1 << 16)]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
                a, b = a[near], b[near]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                roots = local_roots(n, a, b, roots)
    return links, roots


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample: int = SAMPLE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows of equal ``label`` link at a cosine of ``min_cosine`` or more. ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks that row. Rows with a null label, and
    vectors that are null, empty, zero or hold null or non-finite numbers, link with
    nothing; so do vectors of different lengths. Repeated rows are vectors of their own
    and link. Other columns are ignored.

    The rotation is learnt from about ``sample`` vectors; every vector is indexed. Equal
    vectors are one entry with a count, so large groups of copies cost nothing.
    Candidates meet where two of eight code bytes agree, which misses about one pair
    in a hundred at a cosine of 0.98 and fewer above.
    """
    spark = vectors.sparkSession
    prepare(spark)
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", numbers.alias("embedding"))
    distinct = materialise(rows.filter(usable).groupBy("label", "embedding")
                           .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                           .filter("first IS NOT NULL"), "vectors")
    size = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    share = min(1.0, sample / max(1, distinct.count()))
    chosen = distinct.filter(F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").collect()

    def units(arrays: list) -> np.ndarray:
        full = np.zeros((len(arrays), size))
        for row, values in zip(full, arrays):
            row[:len(values)] = np.asarray(values) / np.abs(values).max()
        return full / np.linalg.norm(full, axis=1, keepdims=True)

    rotation = learn_rotation(units([r.embedding for r in chosen]) if chosen else np.zeros((0, size)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = units([x.values.to_numpy() for x in batch.column("embedding")])
            codes = np.packbits(full @ rotation >= 0, axis=1)
            lengths = np.array([len(x) for x in batch.column("embedding")], np.int64)
            for table, (a, b) in enumerate(TABLES):
                key = (lengths << 24) | (table << 16) | (codes[:, a].astype(np.int64) << 8) | codes[:, b]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array(key), batch.column("first"), batch.column("copies"),
                     pa.array(codes.view(np.int64).ravel()), pa.array(list(full.astype(np.float64)))],
                    ["label", "bucket", "first", "copies", "code", "unit"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    buckets = distinct.mapInArrow(index, f"label {kinds['label']}, bucket long, first long, copies long, "
                                         "code long, unit array<double>")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["label", "bucket"]):
            starts = group_starts(table, ["label", "bucket"])
            ends = np.append(starts[1:], table.num_rows)
            bucket, first, copies, codes = (table.column(c).to_numpy() for c in ("bucket", "first", "copies", "code"))
            full = table.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, size)
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                links, roots = bucket_links(full[a:b], codes[a:b].view(np.uint64), copies[a:b],
                                            int(bucket[a]) >> 16 & 255, min_cosine)
                if (linked := links > 0).any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first[a:b][linked]), pa.array(links[linked]), pa.array(first[a:b][roots[linked]])],
                        ["a", "links", "b"])

    found = materialise(buckets.repartition("label", "bucket").sortWithinPartitions("label", "bucket", "first")
                        .mapInArrow(search, "a long, links long, b long"), "links")
    roots = connected_components(found)
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, F.col("first") == F.col("a"), "left")
              .join(roots, F.col("first") == F.col("node"), "left")
              .select(F.col("label").alias("of_label"), F.col("embedding").alias("of"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "first").alias("component_id")))
    return (rows.join(groups, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
