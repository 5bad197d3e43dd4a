"""Removal of word sequences that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.llm.common import materialise, prepare, read_corpus

WINDOW_WORDS = 20
GRAM_WORDS = 6
BASE = 0x9E3779B97F4A7C15
NO_ID = -(1 << 63)
_SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Words:
    """The words of a text, joined by single spaces, with a hash for each."""

    def __init__(self, text: str | None):
        spaced = (text or "").encode().translate(_SPACED).strip(b" ")
        self.joined = b" ".join(spaced.split()) if b"  " in spaced else spaced
        letters = np.frombuffer(self.joined, np.uint8)
        self.ends = np.append(np.flatnonzero(letters == 32), len(letters)) if len(letters) else np.zeros(0, int)
        self.starts = np.append(0, self.ends[:-1] + 1)[:len(self.ends)]
        self._letters = letters

    def hashes(self) -> np.ndarray:
        """Polynomial hashes modulo 2^64, read off running sums."""
        powers, inverses = _powers(len(self._letters) + 1)
        sums = np.append(np.uint64(0), np.cumsum((self._letters + np.uint64(1)) * powers[:len(self._letters)]))
        return _mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])

    def _grams(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every short word gram, and the least one of every window."""
        gram = min(GRAM_WORDS, window)
        if len(self.ends) < window:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        words = self.hashes()
        grams = np.zeros(len(words) - gram + 1, np.uint64)
        for i in range(gram):
            grams = grams * np.uint64(BASE) + words[i:i + len(grams)]
        grams = _mix(grams)
        return grams, _sliding(np.minimum, grams, window - gram + 1)

    def minimisers(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct minimisers of the text and how often each occurs."""
        grams, least = self._grams(window)
        if not len(grams):
            return grams.view(np.int64), np.zeros(0, np.int64)
        width = len(grams) - len(least) + 1
        edge = np.zeros(width - 1, np.uint64)
        highest = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
        seeds = np.sort(grams[grams == highest])
        first = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        return seeds[first].view(np.int64), np.diff(np.append(first, len(seeds)))

    def minimiser_runs(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of consecutive windows with the same minimiser: minimiser, first window, windows."""
        _, least = self._grams(window)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1])[:len(least)])
        return least[starts].view(np.int64), starts, np.diff(np.append(starts, len(least)))

    def packed(self, first: int, windows: int, window: int) -> bytes:
        """The words that ``windows`` consecutive windows cover, as one string."""
        return self.joined[self.starts[first]:self.ends[first + windows + window - 2]]


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[:len(x) - width + reach], x[width - reach:]) if width > reach else x


def _seeds(docs: DataFrame, window: int) -> DataFrame:
    """The distinct minimisers of every text and how often each occurs there."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Words(x.as_py()).minimisers(window) for x in batch.column("text")]
            of = np.repeat(np.arange(len(found)), [len(seeds) for seeds, _ in found])
            if len(of):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_id").take(pa.array(of)), batch.column("row_tag").take(pa.array(of)),
                     pa.array(np.concatenate([seeds for seeds, _ in found])),
                     pa.array(np.concatenate([n for _, n in found]), pa.int64())],
                    ["row_id", "row_tag", "seed", "n"])

    return docs.mapInArrow(find, "row_id long, row_tag int, seed long, n long")


def _digest(words: bytes) -> bytes:
    return blake2b(words, digest_size=16).digest()


def _packed_runs(docs: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Runs of windows whose minimiser is in the document's array ``seeds``, as packed strings with a digest.

    ``recurs`` tells minimisers that are in ``recurring``, those that the document has more than once.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"row_id": [], "row_tag": [], "seed": [], "start": [], "n": [], "recurs": [],
                                     "digest": [], "words": []}
            for row, tag, text, wanted, again in zip(*(batch.column(c) for c in ("row_id", "row_tag", "text", "seeds", "recurring"))):
                words = Words(text.as_py())
                found, starts, lengths = words.minimiser_runs(window)
                here = np.isin(found, wanted.values.to_numpy())
                recurs = np.isin(found[here], again.values.to_numpy())
                spans = list(zip(found[here].tolist(), starts[here].tolist(), lengths[here].tolist(), recurs.tolist()))
                packed = [words.packed(start, n, window) for _, start, n, _ in spans]
                for name, values in zip(("seed", "start", "n", "recurs"), zip(*spans)):
                    rows[name] += values
                rows["words"] += packed
                rows["digest"] += map(_digest, packed)
                rows["row_id"] += [row.as_py()] * len(spans)
                rows["row_tag"] += [tag.as_py()] * len(spans)
            if rows["seed"]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["row_id"], pa.int64()), pa.array(rows["row_tag"], pa.int32()),
                     pa.array(rows["seed"], pa.int64()), pa.array(rows["start"], pa.int32()),
                     pa.array(rows["n"], pa.int32()), pa.array(rows["recurs"], pa.bool_()), pa.array(rows["digest"], pa.binary()),
                     pa.array(rows["words"], pa.binary())], list(rows))

    return (docs.select("row_id", "row_tag", "text").join(hits, ["row_id", "row_tag"])
            .mapInArrow(pack, "row_id long, row_tag int, seed long, start int, n int, recurs boolean, digest binary, words binary"))


def windows_of(words: bytes, window: int) -> list[bytes]:
    """The windows of a packed string, in order."""
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32).tolist()
    starts, ends = [0, *(x + 1 for x in spaces)], [*spaces, len(words)]
    return [words[a:b] for a, b in zip(starts, ends[window - 1:])]


def _windows(runs: DataFrame, window: int) -> DataFrame:
    """Every window of the packed strings, as a run of one."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[_digest(x) for x in windows_of(words.as_py(), window)] for words in batch.column("words")]
            of = pa.array(np.repeat(np.arange(len(parts)), [len(x) for x in parts]))
            at = np.concatenate([np.arange(len(x), dtype=np.int32) for x in parts] or [np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").take(of), batch.column("row_tag").take(of),
                 pa.array(batch.column("start").take(of).to_numpy() + at), pa.array(np.ones(len(at), np.int32)),
                 pa.array([x for part in parts for x in part], pa.binary())],
                ["row_id", "row_tag", "start", "n", "digest"])

    return (runs.select("row_id", "row_tag", "start", "words")
            .mapInArrow(split, "row_id long, row_tag int, start int, n int, digest binary"))


PLACE = ["row_id", "row_tag", "start"]


def _later(runs: DataFrame, first: DataFrame) -> DataFrame:
    """The runs that repeat one of an earlier place; ``first`` has the first place of every digest."""
    return (runs.join(first.filter("times > 1").select("digest", "first").hint("shuffle_hash"), "digest")
            .filter(F.struct(*PLACE) > F.col("first")).select(*PLACE, "n"))


def _repeats(runs: DataFrame, window: int) -> DataFrame:
    """Later occurrences of windows among packed strings: ``n`` windows from ``start`` on.

    Whole strings that repeat are settled at once. Only one of each goes on to be taken apart, and
    its windows are counted. Both steps combine equal strings or windows before they are shuffled, so
    a passage that very many documents share is never gathered in one task.
    """
    runs = materialise(runs, "runs")
    place, times = F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("times")
    first = materialise(runs.groupBy("seed", "digest").agg(place, times, F.max("recurs").alias("recurs")), "strings")
    # A minimiser's only string shares no window with another one, and with itself only if the minimiser recurs in it.
    shared = (first.groupBy("seed").agg(F.count(F.lit(1)).alias("strings"), F.max("recurs").alias("recurs"))
              .filter("strings > 1 OR recurs").select("seed"))
    strings = (runs.join(materialise(shared, "shared").hint("shuffle_hash"), "seed", "left_semi").groupBy("digest")
               .agg(place, F.first("words").alias("words")))
    windows = materialise(_windows(strings.select("first.*", "words"), window), "windows")
    return _later(runs, first).union(_later(windows, windows.groupBy("digest").agg(place, times)))


def cut_words(text: str, marks: list[tuple[int, int]], window: int) -> tuple[str, int, int]:
    """``text`` without the words under marked runs of windows; its words; the words removed."""
    data = text.encode()
    letters = np.frombuffer(data, np.uint8)
    solid = ~((letters == 32) | ((letters >= 9) & (letters <= 13)))
    starts = np.flatnonzero(solid & ~np.append(False, solid[:-1])[:len(solid)])
    if not marks:
        return text, len(starts), 0
    edges = np.zeros(len(starts) + 1, np.int64)
    for start, n in marks:
        edges[start] += 1
        edges[start + n + window - 1] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    left = np.repeat(np.append(True, ~gone), np.diff(np.concatenate([[0], starts, [len(data)]])))
    return letters[left].tobytes().decode(), len(starts), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from every text the words under windows that also start earlier.

    A window is ``window`` consecutive words of one text; earlier means a smaller
    ``doc_id``, or the same document and an earlier start. Windows are judged on the
    input. Returns the columns of ``docs`` (with the shortened ``text``) and
    ``n_words`` and ``n_removed`` of the input text. White space between kept words stays.

    Null texts count as empty and stay null; rows without an id come first in the
    order; of rows that share an id but not the text, the order is that of a text
    hash; rows that repeat both are one document and get the same result. Columns
    named ``n_words``, ``n_removed``, ``row_id``, ``row_tag`` or ``passage_marks`` are replaced.

    Consecutive windows that share a minimiser travel as one packed string to the bucket of the
    minimiser and the string. Only minimisers that occur twice take part.
    """
    prepare(docs.sparkSession)
    added = {"n_words", "n_removed", "row_id", "row_tag", "passage_marks"}
    others = [c for c in docs.columns if c not in added | {"doc_id", "text"}]
    base = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("row_id"),
                       F.hash("text").alias("row_tag"), "text", *others)
    seeds = _seeds(base.select("row_id", "row_tag", "text"), window)
    repeated = seeds.groupBy("seed").agg(F.sum("n").alias("times")).filter("times > 1").select("seed")
    # Each repeated minimiser is there once, so its side is hashed in memory and the far longer one needn't be sorted.
    hits = materialise(seeds.join(repeated.hint("shuffle_hash"), "seed").groupBy("row_id", "row_tag")
                       .agg(F.collect_set("seed").alias("seeds"), F.collect_set(F.when(F.col("n") > 1, F.col("seed"))).alias("recurring")),
                       "passages")
    marks = (_repeats(_packed_runs(base, hits, window), window)
             .groupBy("row_id", "row_tag").agg(F.collect_set(F.struct("start", "n")).alias("passage_marks")))

    kept = [f for f in base.schema if f.name not in ("text", "row_tag")]
    schema = T.StructType([*kept, base.schema["text"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("passage_marks")):
                spans = [(x["start"], x["n"]) for x in spans.as_py() or []]
                text, n, gone = cut_words(text.as_py() or "", spans, window) if text.is_valid else (None, 0, 0)
                texts.append(text)
                words.append(n)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(texts, pa.string()),
                 pa.array(words, pa.int64()), pa.array(removed, pa.int64())], schema.fieldNames())

    result = base.join(marks, ["row_id", "row_tag"], "left").mapInArrow(cut, schema)
    doc_id = F.when(F.col("row_id") != NO_ID, F.col("row_id")).cast(docs.schema["doc_id"].dataType)
    return (result.withColumn("doc_id", doc_id)
            .select(*(c for c in docs.columns if c not in added), "n_words", "n_removed"))


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 20 words and more removed from the whole ``documents`` table.

    Per document the words it had, the words removed, and a digest of the kept words.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    # Only white space that isn't a single space already has to be replaced.
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]", " "))
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


#: The same report in DuckDB: a word goes if one of the 20 windows over it starts earlier too.
PASSAGE_REPORT_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
spots AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place,
         unnest(list_transform(range(1, len(words) + 1), lambda i:
           CASE WHEN i + 19 <= len(words) THEN md5(array_to_string(words[i:i + 19], ' ')) END)) AS window_hash
  FROM texts),
seen AS (
  SELECT *, window_hash IS NOT NULL
            AND row_number() OVER (PARTITION BY window_hash ORDER BY doc_id, place) > 1 AS later
  FROM spots),
marked AS (
  SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place
                                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS gone
  FROM seen),
kept AS (
  SELECT doc_id, count(*) FILTER (WHERE gone) AS n_removed,
         string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT gone) AS text
  FROM marked GROUP BY doc_id)
SELECT t.doc_id, len(t.words) AS n_words, coalesce(k.n_removed, 0) AS n_removed,
       sha256(coalesce(k.text, '')) AS kept_sha256
FROM texts t LEFT JOIN kept k USING (doc_id)"""
