"""Benchmark passages inside documents: every item-sized window is compared exactly.

A text counts as its 5-word shingles, in lower case and without punctuation. A window of a
document, as long as an item, matches when the Jaccard similarity of their shingle sets is high
enough. All shingles weigh alike, so an item is found whatever other items hold.

A matching window lacks few of an item's shingles, so it holds at least one of the item's rarest.
An index of these finds the items to look for in a document. Running counts along the document
then give the similarity of every window that holds enough of the item.

Documents never move. The benchmark goes to the documents in blocks of bounded size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents, matching, stored, table
from ridelake.llm.words import PUNCTUATION, runs_of, sliced, utf8_texts, word_bounds, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Text of benchmark items that is sent to the documents at a time.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 22


def shingles(text: np.ndarray) -> np.ndarray:
    """Hashed 5-word shingles in order; one of all words for fewer than five."""
    folded = np.frombuffer(text.tobytes().decode("utf-8", "replace").lower().encode(), dtype=np.uint8)
    return runs_of(word_hashes(folded, *word_bounds(folded, PUNCTUATION)), SHINGLE_WORDS)


def _counts(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """How many of the ranges from ``first`` to before ``end`` hold each number below ``size``."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size]


class Document:
    """A document's shingles in order, and where each stood before."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        again = self._sorted[1:] == self._sorted[:-1]
        self._before = np.full(len(hashes), -1)
        self._before[self._order[1:][again]] = self._order[:-1][again]

    def _places(self, shingles: np.ndarray) -> np.ndarray:
        """Where any of the distinct ``shingles`` stands."""
        low = np.searchsorted(self._sorted, shingles, "left")
        n = np.searchsorted(self._sorted, shingles, "right") - low
        return self._order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def _first_windows(self, places: np.ndarray, length: int) -> np.ndarray:
        """The first window start from which a place is in the window and its shingle's first one there."""
        return np.maximum(self._before[places], places - length) + 1

    def highest_similarity(self, item: np.ndarray, length: int, least: float) -> float:
        """Of all windows of ``length`` shingles with a set of distinct ones; 0 where none reaches ``least``."""
        length = min(length, len(self._order))
        starts = len(self._order) - length + 1
        places = self._places(item)
        first, end = np.minimum(self._first_windows(places, length), starts), np.minimum(places + 1, starts)
        # Between two steps all windows share equally many shingles with the item.
        steps, at = np.unique(np.concatenate([first, end]), return_inverse=True)
        shared = _counts(at[: len(places)], at[len(places) :], len(steps))
        edges = np.flatnonzero(np.diff(shared / len(item) >= least, prepend=False, append=False))
        best = 0.0
        for i, j in edges.reshape(-1, 2):
            start, size = steps[i], steps[j] - steps[i]
            inside = np.arange(start, start + size - 1 + length)
            first = np.clip(self._first_windows(inside, length) - start, 0, size)
            distinct = _counts(first, np.minimum(inside + 1 - start, size), size)
            common = np.repeat(shared[i:j], np.diff(steps[i : j + 1]))
            best = max(best, float((common / (len(item) + distinct - common)).max()))
        return best if best >= least else 0.0


class Benchmark:
    """Items by their rarest shingles."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float):
        self.similarity = similarity
        kept = [(i, s) for i, text in items if len(s := shingles(np.frombuffer(text, np.uint8)))]
        self.ids = [i for i, _ in kept]
        self.lengths = [len(s) for _, s in kept]
        self.sets = [np.unique(s) for _, s in kept]
        every = np.concatenate([np.zeros(0, np.uint64), *self.sets])
        _, which, holders = np.unique(every, return_inverse=True, return_counts=True)
        rarest, item, at = [np.zeros(0, np.uint64)], [], 0
        for k, own in enumerate(self.sets):
            # So many that a window without any of them shares too few.
            n = np.count_nonzero(np.arange(1, len(own) + 1) / len(own) >= similarity)
            rarest.append(own[np.argsort(holders[which[at : at + len(own)]], kind="stable")[:n]])
            item += [k] * n
            at += len(own)
        indexed = np.concatenate(rarest)
        order = np.argsort(indexed, kind="stable")
        self._shingle, self._item = indexed[order], np.array(item, dtype=np.int64)[order]
        self._known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._known[indexed >> np.uint64(64 - _FILTER_BITS)] = True

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Items with one of their rarest shingles among ``hashes``."""
        maybe = np.unique(hashes[self._known[hashes >> np.uint64(64 - _FILTER_BITS)]])
        low = np.searchsorted(self._shingle, maybe, "left")
        high = np.searchsorted(self._shingle, maybe, "right")
        return np.unique(np.concatenate([self._item[:0], *(self._item[a:b] for a, b in zip(low, high, strict=True) if a < b)]))

    def passages(self, text: np.ndarray) -> dict[int, float]:
        """Items that a window of the text matches, with their highest similarity."""
        hashes, found = shingles(text), {}
        candidates = self._candidates(hashes)
        document = Document(hashes) if len(candidates) else None
        for item in candidates:
            similarity = document.highest_similarity(self.sets[item], self.lengths[item], self.similarity)
            if similarity:
                found[self.ids[item]] = max(found.get(self.ids[item], 0.0), similarity)
        return found


@lru_cache(maxsize=1)
def _opened(packed: bytes) -> Benchmark:
    return Benchmark(*pickle.loads(packed))


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id, text_key, items``.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` ``item_id`` (long) and ``text``.
    ``items`` lists ``item_id`` and ``similarity`` of every item that a window of the document
    matches. Clean documents are absent, as are NULL and empty texts. Items without ``item_id``,
    text or word are ignored. ``text_key`` (``xxhash64(text)``) tells rows with a repeated
    ``doc_id`` apart; repeated rows are listed once.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.encode("text", "UTF-8").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        sent = docs.sparkSession.sparkContext.broadcast(pickle.dumps((sorted((r[0], bytes(r[1])) for r in part), similarity)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = _opened(sent.value)
            for batch in sliced(batches):
                rows, lists = [], []
                for i, text in enumerate(utf8_texts(batch.column("text"))):
                    if passages := items.passages(text):
                        rows.append(i)
                        lists.append([{"item_id": k, "similarity": v} for k, v in sorted(passages.items())])
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
                out = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(lists, kind)], names=["doc_id", "text_key", "items"])

        found.append(
            stored(
                keyed.mapInArrow(search, "doc_id long, text_key long, items array<struct<item_id:long,similarity:double>>")
                .dropDuplicates(["doc_id", "text_key"]),
                "passages",
            )
        )
    if blocks == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return stored(every.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("items")).alias("items")), "passages")


def without_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns as they were."""
    found = find_passages(docs, benchmark, similarity)
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return matching(keyed, found.toDF("doc_id", "_text_key", "items"), ["doc_id", "_text_key"], "left_anti").select(*docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``kept`` and the matched benchmark ``items`` of every document; ``kept`` documents match none."""
    docs = documents(spark, data_dir)
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return matching(keyed, found, ["doc_id", "text_key"], "left").select("doc_id", F.col("items").isNull().alias("kept"), "items")
