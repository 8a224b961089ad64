"""SentencePiece encoding and decoding: an Aho-Corasick automaton drives a single-pass Viterbi.

The automaton holds every piece of the model. Reading a text once, it names at each character
all pieces that end there, longest first, by following its output links. Each of them offers
the best score at its start plus its own score, and the best offer stands. Walking back from
the end gives the segmentation with the highest total score.

Viterbi adds up log probabilities. Models that rank their pieces by merge order hold negative
ranks instead; by Zipf's law a piece of rank r gets the log probability ``-log(r + 2)``.

No piece has a space behind another character, so words are independent of each other. Each
task keeps the segmentation of words it has met, and lets go of it when it ends.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelake.llm.shared import documents
from ridelake.llm.words import sliced, utf8_texts

SPACE = "▁"
#: How far a character without a piece lies under the lowest score.
UNKNOWN_PENALTY = 10.0
#: Words a task remembers before it forgets those it has not met again.
REMEMBERED = 25_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Segmented(dict):
    """Piece ids of each word, as bytes of 32-bit integers; unmet words are segmented on first use.

    A full memory becomes the older one, from which words move back when they are met again. So
    frequent words stay, and at most twice ``REMEMBERED`` words are held.
    """

    def __init__(self, segment):
        super().__init__()
        self._segment = segment
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = array("i", self._segment(word)).tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes):
        given = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._automaton = ahocorasick.Automaton()
        self._bytes_of: list[bytes] = []
        self._byte_ids = [0] * 256
        self._single = set()
        scores = [given.get_score(i) for i in range(given.get_piece_size())]
        if all(score <= 0 and score == int(score) for score in scores):
            scores = [-math.log(2 - score) for score in scores]
        lowest = min(scores)
        for i, score in enumerate(scores):
            piece = given.id_to_piece(i)
            if given.is_byte(i):
                value = int(piece[3:5], 16)
                self._byte_ids[value] = i
                self._bytes_of.append(bytes([value]))
            elif given.is_control(i) or given.is_unknown(i):
                self._bytes_of.append(b"")
            else:
                self._automaton.add_word(piece, (len(piece), score, i))
                self._bytes_of.append(piece.replace(SPACE, " ").encode())
                if len(piece) == 1:
                    self._single.add(piece)
        self._automaton.make_automaton()
        self._unknown = lowest - UNKNOWN_PENALTY
        self._known = _Segmented(self.best_pieces)

    def best_pieces(self, word: str) -> list[int]:
        """Piece ids with the highest total score; a character without a piece becomes its bytes."""
        best = [0.0] + [float("-inf")] * len(word)
        last = [(0, 0)] * (len(word) + 1)
        offers = self._automaton.iter(word)
        if not self._single.issuperset(word):
            missing = [(i, (1, self._unknown, -1)) for i, c in enumerate(word) if c not in self._single]
            offers = sorted([*offers, *missing], key=lambda offer: offer[0])
        for end, (length, score, piece) in offers:
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1] = total
                last[end + 1] = (length, piece)
        ids: list[int] = []
        at = len(word)
        while at:
            length, piece = last[at]
            ids += [piece] if piece >= 0 else [self._byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, as 32-bit integers."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        words = _WORD.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        return b"".join(map(self._bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _encoded(batch: pa.RecordBatch, codec: PieceCodec) -> pa.RecordBatch:
    ids = [codec.encode(t.tobytes().decode("utf-8", "replace")) for t in utf8_texts(batch.column("text"))]
    return batch.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))


def _decoded(batch: pa.RecordBatch, codec: PieceCodec) -> pa.RecordBatch:
    texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column("token_ids")]
    return batch.append_column("decoded", pa.array(texts, pa.string()))


_ADDED = {
    _encoded: T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    _decoded: T.StructField("decoded", T.StringType()),
}


def _with_codec(docs: DataFrame, model: bytes, *steps) -> DataFrame:
    """Apply steps that add a column each, in one pass with one codec a task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in sliced(batches):
            for step in steps:
                batch = step(batch, codec)
            yield batch

    added = [_ADDED[step] for step in steps]
    docs = docs.drop(*(field.name for field in added))
    return docs.mapInArrow(work, T.StructType([*docs.schema, *added]))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``, replacing a column of that name.

    NULL and empty texts have no pieces. All other columns stay as they are.
    """
    return _with_codec(docs, model, _encoded)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded`` (string), the text of ``token_ids``, replacing a column of that name.

    NULL gives an empty text. Decoding restores the encoded text, except that the character
    U+2581, which stands for a space in pieces, comes back as a space.
    """
    return _with_codec(encoded, model, _decoded)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``encode_texts`` followed by ``decode_pieces``, without sending the texts out twice."""
    return _with_codec(docs, model, _encoded, _decoded)


def default_model() -> bytes:
    """The 32k piece model in the folder ``TOKENIZER_DIR``."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(docs, default_model()).select("doc_id", "token_ids", "decoded")
