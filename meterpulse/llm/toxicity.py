"""Toxicity scores from a weighted lexicon."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.llm.common import materialise, prepare, read_corpus

MAX_LABELLED = 20_000
MAX_TERMS = 2_000
THRESHOLD = 0.3
PREFIX_CHARS = (4, 5, 6, 7)

#: Insults that count before any label is seen, with one weight.
GENERAL_TERMS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting")
GENERAL_WEIGHT = 4.0
#: Phrases in which a term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "sore loser", "idiot proof")

#: Characters that stand in for Latin letters: digits, signs, Cyrillic and Greek lookalikes.
LOOKALIKES = dict(zip("0134578@$!|", "oieastbasii")) | dict(zip("асеорхуіјѕԁ", "aceopxyijsd")) \
    | dict(zip("αεικνορτυχ", "aeikvoptux"))
_FOLD = LOOKALIKES | dict.fromkeys("\t\n\r\x0b\x0c.,;:?\"'()[]{}<>-_*#%&+=/\\~^`", " ")
#: ASCII is folded bytewise, which is much faster than by characters; few others are folded at all.
FOLD_BYTES = bytes(ord(_FOLD.get(chr(i), chr(i))) for i in range(128)) + bytes(range(128, 256))
FOLD_OTHERS = {char: letter for char, letter in _FOLD.items() if not char.isascii()}


def fold(text: str | None) -> str:
    """Lower case, lookalikes as letters, punctuation as spaces, and a space at both ends."""
    lower = (text or "").lower()
    folded = lower.encode().translate(FOLD_BYTES).decode()
    if not lower.isascii():
        for char, letter in FOLD_OTHERS.items():
            folded = folded.replace(char, letter)
    return f" {' '.join(folded.split())} "


@dataclass
class Lexicon:
    """Weighted terms and the curve that turns a text's weight into a score.

    Terms begin at a word's start (" term") and may end there (" term ").
    """

    weights: dict[str, float] = field(default_factory=lambda: {f" {x}": GENERAL_WEIGHT for x in GENERAL_TERMS})
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 1.0, 0.5)

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + features @ np.array(self.curve[1:]), -40, 40)))


def features(folded: str, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of a folded text's terms, and that weight per hundred words, both on a log scale."""
    hits, harmless = [], []
    for end, (length, weight) in matcher.iter(folded):
        (harmless if weight is None else hits).append((end - length + 1, end, weight))
    # An exception that begins by a term's start and ends after it covers the term.
    harmless.sort(key=lambda x: x[0])
    reach = list(accumulate((end for _, end, _ in harmless), max))
    total = 0.0
    for start, end, weight in hits:
        before = bisect_right(harmless, start, key=lambda x: x[0])
        if not before or reach[before - 1] < end:
            total += weight
    return float(np.log1p(total)), float(np.log1p(100 * total / max(100, folded.count(" ") - 1)))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn term weights and the score's curve from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. About ``max_labelled`` of them are used, chosen by
    a hash of the id. Terms are words and beginnings of words that occur in far more
    toxic texts than others; near copies of a text mostly count once. Without labels of both
    kinds the general terms stay.
    """
    labels = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, max_labelled / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample of labels is bounded, so it can go to every executor.
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("sketch", pa.array([_sketch(x.as_py()) for x in batch.column("text")], pa.int64()))

    sample = materialise(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
                         .mapInArrow(sketch, "text string, toxic int, sketch long")
                         .dropDuplicates(["sketch", "toxic"]), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            texts: dict[int, int] = {0: 0, 1: 0}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(fold(text).split())
                terms = {f" {word} " for word in words}
                terms.update(f" {word[:n]}" for word in words for n in PREFIX_CHARS if len(word) >= n)
                seen[int(label > 0)].update(terms)
                texts[int(label > 0)] += 1
            seen[0][""], seen[1][""] = texts[0], texts[1]
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([seen[1][x] for x in terms], pa.int64()),
                 pa.array([seen[0][x] for x in terms], pa.int64())], ["term", "toxic", "clean"])

    counts = (sample.mapInArrow(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    texts = counts.filter("term = ''").first()
    if texts is None or not texts.toxic or not texts.clean:
        return Lexicon()
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    weight = F.log(a / (texts.toxic + 1 - a)) - F.log(b / (texts.clean + 1 - b))
    best = (counts.filter(f"term != '' AND toxic >= 3 AND toxic >= {0.005 * texts.toxic}")
            .select("term", weight.alias("weight"), (weight / F.sqrt(1 / a + 1 / b)).alias("evidence"))
            .filter("evidence > 2.7 AND weight > 3")
            .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(MAX_TERMS).collect())
    weights: dict[str, float] = {}
    for row in best:
        if not any(row.term.startswith(term.rstrip()) or term.startswith(row.term) for term in weights):
            weights[row.term] = row.weight
    # General terms that no learnt one begins still count, so insults that are rare in the sample do too.
    general = {term: weight for term, weight in Lexicon().weights.items()
               if not any(term.startswith(known.rstrip()) for known in weights)}
    lexicon = Lexicon(general | weights)
    known = np.array([(r.lexicon_weight, r.lexicon_density, r.toxic > 0) for r in _with_features(sample, lexicon)
                      .select("lexicon_weight", "lexicon_density", "toxic").collect()], float)
    lexicon.curve = _logistic(known[:, :2], known[:, 2])
    return lexicon


def _sketch(text: str | None) -> int:
    """The least hash of a text's three-word shingles, which near copies mostly share."""
    words = (text or "").lower().split()
    return min(xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))) >> 1


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)),
                               x.T @ (y - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(beta.tolist())


def _with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``lexicon_weight``, ``lexicon_density`` and ``score`` in place of columns of those names."""
    added = ("lexicon_weight", "lexicon_density", "score")
    kept = [f for f in docs.schema if f.name not in added]
    schema = T.StructType([*kept, *(T.StructField(name, T.DoubleType()) for name in added)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found = np.array([features(fold(x.as_py()), matcher) for x in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(found[:, 0]), pa.array(found[:, 1]),
                 pa.array(lexicon.score(found))], schema.fieldNames())

    return docs.select(*(f.name for f in kept)).mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score``: how likely the text is toxic, from 0 to 1.

    Only the text is looked at. Null and empty texts have no term and get the lowest
    score; every row is kept. A column named ``score`` is replaced, and ``lexicon_weight`` and
    ``lexicon_density`` are dropped.
    """
    prepare(docs.sparkSession)
    return _with_features(docs, lexicon).drop("lexicon_weight", "lexicon_density")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` that score below ``threshold``, by a lexicon learnt from ``labels``."""
    prepare(docs.sparkSession)
    lexicon = learn_lexicon(docs, labels.filter(~held_out()))
    return toxicity_scores(docs, lexicon).filter(F.col("score") < threshold).select(docs.columns)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for the whole ``documents`` table, learnt from the labels not held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return (toxicity_scores(docs, learn_lexicon(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
