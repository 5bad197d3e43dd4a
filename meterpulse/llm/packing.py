"""Packing of tokenised documents into training sequences with a steady mixture of sources."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterpulse.llm.common import materialise, prepare, read_corpus

SEQUENCE_TOKENS = 2048
#: Sequences per mixture window: the mixture holds over each run of so many sequences.
WINDOW_SEQUENCES = 64
END_ID = 1
BLOCKS = 1024


#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs and white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file of the ``tokenizers`` library, with the same ids.

    The file writes bytes as letters: printable ones as themselves, the others as the
    characters from 256 on. Its merges are in order of their ids, so ids serve as ranks.
    Special tokens in a text get their own ids. Each process reads a file once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in shown}
    letters |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(shown)))}
    return tiktoken.Encoding(
        os.path.basename(tokenizer_file), pat_str=WORD_PATTERN,
        mergeable_ranks={bytes(map(letters.__getitem__, token)): i for token, i in stored["model"]["vocab"].items()
                         if all(x in letters for x in token)},
        special_tokens={token["content"]: token["id"] for token in stored["added_tokens"]})


def tokenise(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` (two-byte ids where they fit) and ``n``; an end id closes every text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            found = [np.append(encoder.encode_to_numpy(x.as_py() or "", allowed_special="all"), np.uint32(end_id))
                     for x in batch.column("text")]
            packed = [b"\2" + x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"\4" + x.astype("<u4").tobytes() for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(packed, pa.binary()),
                 pa.array([len(x) for x in found], pa.int64())], ["doc_id", "source", "ids", "n"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
            .mapInArrow(encode, "doc_id long, source string, ids binary, n long"))


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype("<u4")


def pieces(start: int, n: int, below: int, upto: int, total: int, window: int, length: int) -> list[tuple[int, int, int, int]]:
    """Where ``n`` tokens of one source queue go: ``(first token, tokens, sequence, offset)`` per piece.

    ``start`` is the queue's tokens before them; ``below`` and ``upto`` are the
    tokens of all queues before this one and including it, of ``total``. After any
    window the queues have been served ``floor(served * upto / total)`` tokens up to
    and including this one, so each queue is within one token of its share and
    what it lacks is carried to the next window.
    """
    out = []
    done = 0
    at = min((start * total) // ((upto - below) * window), (total - 1) // window)
    while done < n:
        position = start + done
        while True:
            begin, end = min(at * window, total), min((at + 1) * window, total)
            low, high = begin * below // total, begin * upto // total
            next_low, next_high = end * below // total, end * upto // total
            if position < high - low:
                at -= 1
            elif position >= next_high - next_low:
                at += 1
            else:
                break
        place = begin + (next_low - low) + position - (high - low)
        size = min(n - done, next_high - next_low - position, length - place % length)
        out.append((done, size, place // length, place % length))
        done += size
    return out


def pack_sequences(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS,
                   window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, each source at its share throughout.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. All sequences but the last are full.

    Sources are queues served by deficit round-robin: every window of
    ``window_sequences`` sequences takes from each queue its share of the corpus's
    tokens, and fractions are carried over. As the shares are those of the corpus, all
    queues end together. A document's place follows from the tokens before it in its
    queue, so each task places its own documents.

    Null and empty texts give a document of the end token; null and empty sources are
    one queue; rows with a null or repeated id are documents of their own. An empty
    table gives no rows. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    tokens = materialise(tokenise(docs, tokenizer_file)
                         .withColumn("block", F.pmod(F.xxhash64("doc_id", "n"), F.lit(BLOCKS)).cast("int")), "tokens")
    blocks = tokens.groupBy("source", "block").agg(F.sum("n").alias("tokens"))
    queue = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("tokens").over(queue), F.lit(0)).alias("before"))
    # One row per source, so these running sums stay small.
    sources = tokens.groupBy("source").agg(F.sum("n").alias("tokens"))
    upto = F.sum("tokens").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0))
    sources = sources.select("source", (upto - F.col("tokens")).alias("below"), upto.alias("upto"),
                             F.sum("tokens").over(Window.orderBy("source").rowsBetween(
                                 Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    block = Window.partitionBy("source", "block").orderBy("doc_id", "n", "ids").rowsBetween(Window.unboundedPreceding, -1)
    placed = (tokens.withColumn("inside", F.coalesce(F.sum("n").over(block), F.lit(0)))
              .join(materialise(blocks.join(sources, "source"), "queues"), ["source", "block"])
              .select("doc_id", "source", "ids", "n", (F.col("before") + F.col("inside")).alias("start"),
                      "below", "upto", "total"))
    window = window_sequences * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            numbers = zip(*(batch.column(c).to_pylist() for c in ("start", "n", "below", "upto", "total")))
            for i, (packed, at) in enumerate(zip(batch.column("ids"), numbers)):
                ids = unpack_ids(packed.as_py())
                rows += [(i, first, size, ids[first:first + size].tobytes(), len(ids), sequence, offset)
                         for first, size, sequence, offset in pieces(*at, window, length)]
            if rows:
                of, first, size, ids, n, sequence, offset = map(list, zip(*rows))
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("source").take(of), pa.array(first, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary()), pa.array(n, pa.int64()),
                     pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                    ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, "doc_id long, source string, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def packing_plan(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens, with a checksum of each piece's ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_sequences(read_corpus(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
