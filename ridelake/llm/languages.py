"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is lower-cased and cut at everything that is not a letter. Its subwords are the runs of
2 to 4 characters inside words, word edges included, hashed into a fixed number of rows of an
embedding table. The mean of their embeddings times one weight per language gives the scores.
Embeddings and weights are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled texts. Part of that sample is held back to calibrate the scores: afterwards a
score of 0.9 is right nine times in ten, and a text is rejected when its best language is more
likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents
from ridelake.llm.words import mixed, sliced, utf8_texts

UNDETERMINED = "und"
SUBWORD_CHARS = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled texts that training may read, shared equally by the languages.
MAX_TRAINING_TEXTS = 4000
#: Texts that each language may have in the sample, however many languages there are.
LEAST_TEXTS = 10
PASSES = 6
RATE = 4.0
#: Every fifth training text is held back for calibration.
CALIBRATION_SHARE = 5
#: Calibrated probability of being right under which a prediction is rejected.
LEAST_SCORE = 0.5
#: Characters looked at in one step; memory stays bounded on texts of any length.
STEP_CHARS = 1 << 18


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def subwords(text: str) -> np.ndarray:
    """Bucket of every subword of a text, repeats included; none for a text without letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes, letter = np.where(letter, codes, 0)[keep].astype(np.uint64), letter[keep]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    found = []
    for n in SUBWORD_CHARS:
        size = len(codes) - n + 1
        if size < 1:
            continue
        h, inside = np.full(size, n, dtype=np.uint64), np.ones(size, dtype=bool)
        for i in range(n):
            h = h * np.uint64(0x100000001B3) + codes[i : i + size]
            if 0 < i < n - 1:
                inside &= letter[i : i + size]
        found.append(h[inside])
    return (mixed(np.concatenate(found)) % np.uint64(BUCKETS)).astype(np.int64)


def _parts(text: np.ndarray) -> Iterator[str]:
    whole = text.tobytes().decode("utf-8", "replace")
    for at in range(0, len(whole), STEP_CHARS):
        yield whole[at : at + STEP_CHARS]


@dataclass
class LanguageModel:
    """``weights`` has a row per bucket and a column per language: embeddings times language weights."""

    languages: list[str]
    weights: np.ndarray
    sharpness: float

    def predict(self, text: np.ndarray) -> tuple[str, float]:
        """The best language and its calibrated score; ``und`` and 0 for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for part in _parts(text):
            rows = subwords(part)
            total += self.weights[rows].sum(axis=0)
            n += len(rows)
        if not n or not self.languages:
            return UNDETERMINED, 0.0
        p = _softmax(self.sharpness * total / n)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 1) -> LanguageModel:
    """Fit a model to (language, buckets, counts) of whole texts."""
    texts = [t for t in texts if len(t[1])]
    languages = sorted({t[0] for t in texts})
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(languages)))
    if not texts:
        return LanguageModel(languages, embeddings @ weights, 1.0)
    order = random.permutation(len(texts))
    held = order[::CALIBRATION_SHARE] if len(texts) >= 10 * CALIBRATION_SHARE else order
    fitted = np.setdiff1d(order, held) if len(held) < len(order) else order
    steps = PASSES * len(fitted)
    for step in range(steps):
        if step % len(fitted) == 0:
            random.shuffle(fitted)
        language, rows, counts = texts[fitted[step % len(fitted)]]
        share = (counts / counts.sum())[:, None]
        mean = (embeddings[rows] * share).sum(axis=0)
        error = _softmax(mean @ weights)
        error[languages.index(language)] -= 1
        rate = RATE * (1 - step / steps)
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        embeddings[rows] -= rate * share * back
    table = embeddings @ weights
    scores = np.array([(table[rows] * (counts / counts.sum())[:, None]).sum(axis=0) for _, rows, counts in (texts[i] for i in held)])
    truth = np.array([languages.index(texts[i][0]) for i in held])

    def loss(sharpness: float) -> float:
        return -np.log(_softmax(sharpness * scores)[np.arange(len(truth)), truth] + 1e-12).mean()

    return LanguageModel(languages, table.astype(np.float32), min(np.geomspace(0.25, 4, 33), key=loss))


def learn_languages(labelled: DataFrame, most: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Train on at most ``most`` rows of ``labelled`` (``doc_id, text, lang``), drawn by a hash of ``doc_id``.

    Languages share the sample equally, and none is left out: with many of them the sample grows to
    ``LEAST_TEXTS`` rows for each. Executors turn each drawn text, whole, into counts of at
    most ``BUCKETS`` subwords; only these reach the driver. Rows without ``lang``, ``doc_id`` or
    ``text`` are left out.
    """
    labelled = labelled.where("lang is not null and doc_id is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return train([])
    most = max(most, LEAST_TEXTS * len(sizes))
    each = most / len(sizes)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.map_from_arrays(F.lit(list(sizes)), F.lit([min(1.0, each / n) for n in sizes.values()])), F.col("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows, counts = [], []
            for text in utf8_texts(batch.column("text")):
                total = np.zeros(BUCKETS, dtype=np.int64)
                for part in _parts(text):
                    total += np.bincount(subwords(part), minlength=BUCKETS)
                rows.append(np.flatnonzero(total))
                counts.append(total[rows[-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "lang", "rows", "counts"],
            )

    drawn = labelled.where(draw < share).mapInArrow(count, "doc_id long, lang string, rows array<int>, counts array<int>")
    sample = drawn.limit(most + most // 10).toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    model = train(
        [
            (lang.as_py(), rows.values.to_numpy(), counts.values.to_numpy())
            for lang, rows, counts in zip(sample["lang"], sample["rows"], sample["counts"], strict=True)
        ]
    )
    # The sample is large beside the model: its memory is given back before the corpus is read.
    del sample
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``, replacing columns of these names.

    Only ``text`` is looked at, whole. ``lang_pred`` is ``und``, with score 0, for NULL texts and
    texts without a letter, and for all texts under a model that learnt no language. ``rejected``:
    the score, the calibrated probability of being right, is under one half.
    """

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [model.predict(text) for text in utf8_texts(column)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["lang_pred", "score"],
            )

    best = F.arrow_udf(predict, "lang_pred string, score double")
    found = docs.drop("lang_pred", "score", "rejected").withColumn("_best", best("text"))
    return found.select("*", "_best.lang_pred", "_best.score", (F.col("_best.score") < LEAST_SCORE).alias("rejected")).drop("_best")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by the checksum of their id, that training never reads."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model trained on two thirds of the corpus."""
    docs = documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
