"""SentencePiece encoding and decoding by a weighted finite-state transducer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterpulse.llm.common import prepare, read_corpus

SPACE = "▁"
CACHED_SEGMENTS = 400_000


class PieceTransducer:
    """Normaliser, pieces and byte fallback of a BPE model as one transducer.

    Its arcs read a piece and write its id. A state remembers the last piece, and an
    arc between two pieces that the model's merges would not leave side by side has
    infinite weight; a character outside the vocabulary has an arc for its bytes.
    Under these weights one path of finite weight is left for every input, and it is
    the model's own segmentation. No piece has a space after another character,
    so the input is composed word by word, and words are remembered.
    """

    WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = SentencePieceProcessor(model_file=model_file)
        stored = ModelProto.FromString(model.serialized_model_proto())
        rules = stored.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or stored.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("the model's normaliser does more than mark spaces")
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.names))
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: model.get_score(i) for i in plain}
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(self.names) if model.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self.pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.beginnings = {name[:n] for name in self.pieces for n in range(1, len(name) + 1)}
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        if len(self.words) > CACHED_SEGMENTS:
            self.words.clear()
        ids: list[int] = []
        for word in self.WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            known = self.words.get(word)
            if known is None:
                known = self.words[word] = self._shortest_path(word)
            ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        data = b"".join(bytes([int(self.names[i][3:5], 16)]) if self.bytes.get(int(self.names[i][3:5], 16)
                        if re.fullmatch("<0x[0-9A-F]{2}>", self.names[i]) else -1) == i
                        else self.names[i].replace(SPACE, " ").encode() for i in ids)
        return data.decode(errors="replace").removeprefix(" ")

    def _shortest_path(self, word: str) -> list[int]:
        """Ids on the word's path of finite weight, searched depth first with long pieces ahead.

        Each beginning of the word has one finite path, so a place from which the end
        can't be reached is left out for good.
        """
        n = len(word)
        path, dead = [""], set()
        start, end = 0, self._reach(word, 0)
        while start < n:
            left = path[-1]
            while end > start:
                piece = word[start:end]
                if piece in self.pieces and end not in dead:
                    fits = self.adjacent.get((left, piece))
                    if self._may_follow(left, piece) if fits is None else fits:
                        break
                end -= 1
            if end > start:
                path.append(piece)
                start = end
            elif word[start] not in self.pieces:
                path.append("")
                start += 1
            else:
                dead.add(start)
                end = start - 1
                start -= len(path.pop())
                continue
            end = self._reach(word, start)
        ids: list[int] = []
        at = 0
        for piece in path[1:]:
            ids += [self.pieces[piece]] if piece else [self.bytes[x] for x in word[at].encode()]
            at += len(piece) or 1
        return ids

    def _reach(self, word: str, start: int) -> int:
        """How far a piece from ``start`` can reach at most."""
        end = start
        while end < len(word) and word[start:end + 1] in self.beginnings:
            end += 1
        return end

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters gives these pieces again; an empty left one begins a word."""
        fits = self.adjacent[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return fits

    def _merged(self, text: str) -> list[str]:
        parts, get = list(text), self.scores.get
        pairs = [get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) != -np.inf:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = get(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = get(parts[at] + parts[at + 1], -np.inf)
        return parts


_TRANSDUCERS: dict[str, PieceTransducer] = {}


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of every text.

    Null and empty texts have no pieces; repeated rows repeat; other columns are ignored.
    """
    prepare(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _TRANSDUCERS:
            _TRANSDUCERS[model_file] = PieceTransducer(model_file)
        model = _TRANSDUCERS[model_file]
        for batch in batches:
            ids = [np.array(model.encode(x.as_py() or ""), np.int32) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of the whole ``documents`` table; ``tokenizer_dir`` holds ``piece_bpe_32k.model``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(read_corpus(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model")
