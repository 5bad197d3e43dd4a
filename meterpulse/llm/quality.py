"""Quality scores from a small convolutional network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.llm.common import prepare, read_corpus

#: Bytes that a filter sees, filters, and filter positions in a chunk.
WIDTH, FILTERS, POSITIONS = 6, 24, 256
CHUNK = POSITIONS + WIDTH - 1
#: Labelled documents of each class, and chunks of each of them, that the network learns from.
LABELLED_PER_CLASS = 3_000
CHUNKS_PER_TEXT = 4
THRESHOLD = 0.3
BLOCK = 64


def chunk_starts(n: int) -> np.ndarray:
    """Where the chunks of a text of ``n`` bytes begin.

    Neighbours share ``WIDTH - 1`` bytes or more, so every run of ``WIDTH`` bytes lies in a
    chunk. The last chunk ends with the text.
    """
    return np.minimum(np.arange(0, max(1, n - WIDTH + 1), POSITIONS), max(0, n - CHUNK))


@dataclass
class ByteNetwork:
    """Filters over bytes, the largest response of each in a chunk, and a weight for each.

    ``filters[i, b]`` is what byte ``b`` at place ``i`` adds to every filter's response.
    """

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def fresh(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   rng.normal(0, 0.1, FILTERS).astype(np.float32), 0.0)

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter at every position of ``chunks`` (rows of ``CHUNK`` bytes)."""
        chunks = chunks.astype(np.intp)
        total = self.filters[0].take(chunks[:, :POSITIONS], axis=0)
        part = np.empty_like(total)
        for i in range(1, WIDTH):
            total += self.filters[i].take(chunks[:, i:i + POSITIONS], axis=0, out=part, mode="clip")
        return total

    def evidence(self, chunks: np.ndarray) -> np.ndarray:
        """The log odds of high quality that each chunk speaks for."""
        found = np.empty(len(chunks), np.float32)
        for i in range(0, len(chunks), BLOCK):
            pooled = np.maximum(self.responses(chunks[i:i + BLOCK]).max(axis=1) + self.bias, 0)
            found[i:i + BLOCK] = pooled @ self.weights + self.offset
        return found

    def score(self, texts: list[str | None]) -> np.ndarray:
        """How likely each whole text is of high quality: its chunks' mean evidence as a probability."""
        scores = np.empty(len(texts))
        for i, text in enumerate(texts):
            letters = np.frombuffer((text or "").encode().ljust(CHUNK, b"\0"), np.uint8)
            views = np.lib.stride_tricks.sliding_window_view(letters, CHUNK)
            scores[i] = np.clip(self.evidence(views[chunk_starts(len(letters))]), -30, 30).mean()
        return 1 / (1 + np.exp(-scores))


def fit(chunks: np.ndarray, labels: np.ndarray, rounds: int = 12, rate: float = 0.01, decay: float = 1e-4,
        seed: int = 7) -> ByteNetwork:
    """Learn a network from labelled chunks by gradient steps with adaptive rates (Adam).

    Both classes weigh the same in total. A filter learns from its strongest position alone.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork.fresh(seed)
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels <= 0).sum())) * len(labels)
    values = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    step = 0
    for turn in range(rounds):
        order = rng.permutation(len(chunks))
        for at in range(0, len(order), BLOCK):
            rows = order[at:at + BLOCK]
            batch = chunks[rows]
            found = net.responses(batch)
            best = found.argmax(axis=1)
            pooled = np.take_along_axis(found, best[:, None], axis=1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            odds = np.clip(active @ net.weights + values[3][0], -30, 30)
            error = ((1 / (1 + np.exp(-odds)) - (labels[rows] > 0)) * share[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.weights * (pooled > 0)
            slopes = [np.zeros_like(net.filters), back.sum(axis=0), error @ active, error.sum(keepdims=True)]
            for i in range(WIDTH):
                letters = np.take_along_axis(batch, best + i, axis=1)
                np.add.at(slopes[0][i], (letters, np.arange(FILTERS)), back)
            step += 1
            speed = rate * (1 - turn / rounds) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for value, slope, mean, square in zip(values, slopes, first, second):
                slope = slope + decay * value
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= speed * mean / (np.sqrt(square) + 1e-8)
    net.offset = float(values[3][0])
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> ByteNetwork | None:
    """Learn a network from labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. At most ``per_class`` documents of each class
    are used, chosen by a hash of the id, and ``CHUNKS_PER_TEXT`` chunks of each. Without
    labels of both kinds there is nothing to learn, and the result is None.
    """
    prepare(docs.sparkSession)
    labels = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labels.filter("good").limit(per_class).union(labels.filter("NOT good").limit(per_class))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, good in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "good"))):
                letters = (text or "").encode().ljust(CHUNK, b"\0")
                starts = chunk_starts(len(letters))
                picked = np.unique(np.linspace(0, len(starts) - 1, CHUNKS_PER_TEXT).astype(int))
                rows += [(doc, letters[i:i + CHUNK], good) for i in starts[picked]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "chunk", "good"])

    # The sample of labels is bounded, so it can go to every executor and its chunks to the driver.
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(cut, "doc_id long, chunk binary, good boolean").collect())
    rows = sorted({(bytes(r.chunk), r.good) for r in rows})
    good = np.array([r[1] for r in rows], np.int8)
    if not good.any() or good.all():
        return None
    return fit(np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(-1, CHUNK), good)


def quality_scores(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``score``: how likely the whole text is of high quality, from 0 to 1.

    Only the text is looked at. Null and empty texts are scored as a text of zero bytes; every
    row is kept; a column named ``score`` is replaced. Without a network every score is 0.5.
    """
    prepare(docs.sparkSession)
    kept = [f for f in docs.schema if f.name != "score"]
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, pa.float64())],
                                             schema.fieldNames())

    docs = docs.select(*(f.name for f in kept))
    return docs.withColumn("score", F.lit(0.5)) if network is None else docs.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for the whole ``documents`` table, learnt from the labels not held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return (quality_scores(docs, learn_quality(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
