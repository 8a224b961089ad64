"""Token counts of whole texts, encoded by the tokenizer's own library in balanced batches.

Only lengths leave the encoder. Texts are grouped into batches of about ``BATCH_BYTES``, so a
batch costs the same whether it holds many short texts or part of a long one. Longer texts are
split at a single space between two letters. No piece of the supported tokenizers spans such a
place, so the parts' counts add up to the count of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents
from ridelake.llm.words import sliced, utf8_texts

BATCH_BYTES = 1 << 18
#: Length from which a text is split at the next safe place.
PART_CHARS = 1 << 12
TOKEN_LIMIT = 4096
_SAFE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


@lru_cache(maxsize=2)
def _encoder(kind: str, file: bytes) -> tuple[Callable[[list[str]], list[int]], int]:
    """A function from texts to token counts, and how many characters of a safe place are dropped.

    SentencePiece puts a space before each text itself; the others need the space.
    """
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=file)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], 1
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], 0


def split_text(text: str, drop: int, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters, cut at safe places; a text without one stays whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start() + drop
    yield text[start:]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``.json`` of the tokenizers library,
    readable where the job is started. No begin, end or special tokens are added. NULL and empty
    texts have no bytes and no tokens. Repeated rows are counted alike.
    """
    kind = os.path.splitext(tokenizer_file)[1]
    with open(tokenizer_file, "rb") as f:
        file = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, drop = _encoder(kind, file)
        for batch in sliced(batches):
            n_bytes, n_tokens = [], np.zeros(batch.num_rows, dtype=np.int64)
            parts: list[str] = []
            of: list[int] = []
            waiting = 0

            def encode(of: list[int], parts: list[str], n_tokens: np.ndarray = n_tokens) -> None:
                np.add.at(n_tokens, of, lengths(parts))

            for i, text in enumerate(utf8_texts(batch.column("text"))):
                n_bytes.append(len(text))
                for part in split_text(text.tobytes().decode("utf-8", "replace"), drop):
                    parts.append(part), of.append(i)
                    waiting += len(part)
                    if waiting >= BATCH_BYTES:
                        encode(of, parts)
                        parts, of, waiting = [], [], 0
            if parts:
                encode(of, parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens)],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece model in the folder ``TOKENIZER_DIR``."""
    return token_counts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
