"""A learned quality score: a Gaussian kernel over document statistics, by random Fourier features.

Each text is measured once, whole (``STATISTICS``). Random cosines of the standardised measures
approximate a Gaussian kernel, so a linear ridge fit on them bends like a kernel method. Every
partition sums its own part of the normal equations; the driver solves one system of fixed size,
however many labels there are. Labels that the fit has not seen then calibrate its scores by
isotonic regression: afterwards a score is the share of good texts among texts that score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents, stored, table
from ridelake.llm.words import lowered, runs_of, sliced, utf8_texts, word_bounds, word_hashes

#: What is measured of a text. Shares are of its bytes, words or lines.
STATISTICS = [
    "log_words",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "exclamation_marks",
    "other_punctuation",
    "beyond_ascii",
    "mean_word_bytes",
    "deviation_of_word_bytes",
    "words_without_letters",
    "distinct_words",
    "distinct_word_triples",
    "words_said_twice",
    "distinct_lines",
    "words_per_line",
]
#: Random cosines that stand for the kernel.
COSINES = 200
#: Width of the kernel, in standard deviations of a measure times the root of their number.
WIDTH = 1.0
#: Standardised measures beyond this count as this.
FARTHEST = 5.0
#: Weight of the penalty on the fit, as a share of the labels.
RIDGE = 1e-4
#: One label in so many is kept for calibration.
CALIBRATION_SHARE = 4
#: Scores are calibrated in steps of this size.
SCORE_STEP = 1e-3


def _byte_class() -> np.ndarray:
    """0 small letter, 1 capital, 2 digit, 3 symbol, 4 exclamation mark, 5 other punctuation, 6 beyond ASCII, 7 blank or control."""
    kinds = np.full(256, 7)
    for i in range(33, 127):
        kinds[i] = 5
    kinds[ord("a") : ord("z") + 1], kinds[ord("A") : ord("Z") + 1], kinds[ord("0") : ord("9") + 1] = 0, 1, 2
    kinds[np.frombuffer(b"#*$%&|<>", dtype=np.uint8)] = 3
    kinds[ord("!")] = 4
    kinds[128:] = 6
    return kinds


_CLASS = _byte_class()
_IS_NEWLINE = np.arange(256) == 10
_IS_LETTER = np.isin(_CLASS, (0, 1, 6))


def _distinct_share(hashes: np.ndarray) -> float:
    return len(np.unique(hashes)) / len(hashes) if len(hashes) else 1.0


def measure(text: np.ndarray) -> list[float]:
    """The statistics of a text's bytes, in the order of ``STATISTICS``; defined for an empty text too."""
    starts, ends = word_bounds(text)
    words = len(starts)
    size = max(1, len(text))
    kinds = np.bincount(_CLASS, weights=np.bincount(text, minlength=256), minlength=8)
    lengths = ends - starts
    letters = np.concatenate([[0], np.cumsum(_IS_LETTER[text])])
    hashes = word_hashes(lowered(text), starts, ends)
    lines = word_bounds(text, _IS_NEWLINE)
    return [
        np.log1p(words),
        (kinds[0] + kinds[1] + kinds[6]) / size,
        kinds[1] / max(1, kinds[0] + kinds[1]),
        *(kinds[2:7] / size),
        lengths.mean() if words else 0.0,
        lengths.std() if words else 0.0,
        float((letters[ends] == letters[starts]).mean()) if words else 0.0,
        _distinct_share(hashes),
        _distinct_share(runs_of(hashes, 3)),
        float((hashes[1:] == hashes[:-1]).mean()) if words > 1 else 0.0,
        _distinct_share(word_hashes(text, *lines)),
        np.log1p(words / max(1, len(lines[0]))),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` for each row of ``docs`` (``doc_id, text``); NULL texts count as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [measure(text) for text in utf8_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Standardisation, random cosines with their weights, and the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """A row of cosines, and a constant, per row of statistics."""
        standard = np.clip((statistics - self.centre) / self.spread, -FARTHEST, FARTHEST)
        cosines = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([cosines, np.ones((len(cosines), 1))], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence with the least weighted squared distance to ``values``."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            low = blocks[-1]
            blocks[-1] = [(low[0] * low[1] + v * w) / (low[1] + w), low[1] + w, low[2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _normal_equations(fitted: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of features with each other and with ``quality``, a cell per row on the way."""
    size = len(model.phases) + 1
    cells = np.triu_indices(size + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            both = np.column_stack([model.features(_rows(batch)), batch["quality"].to_numpy()])
            total += both.T @ both
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells[0]))), pa.array(total[cells])], names=["cell", "value"])

    found = fitted.select("statistics", "quality").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    both = np.zeros((size + 1, size + 1))
    at = found["cell"].to_numpy()
    both[cells[0][at], cells[1][at]] = found["value"].to_numpy()
    both = np.triu(both) + np.triu(both, 1).T
    return both[:size, :size], both[:size, size]


def learn_quality(statistics: DataFrame, labels: DataFrame, seed: int = 11) -> QualityModel:
    """Fit a model to ``statistics`` (``doc_id, statistics``) and ``labels`` (``doc_id, quality`` from 0 to 1).

    All labels are used: three in four to fit, the others to calibrate. The mean stands for
    several labels of a document. Rows without ``doc_id`` or ``quality`` are left out. Without any
    label every text scores one half.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    labelled = stored(statistics.join(known, "doc_id").withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0), "labelled")
    n = len(STATISTICS)
    moments = labelled.agg(*(f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(n)), F.count(F.lit(1))).first()
    random = np.random.default_rng(seed)
    directions = random.standard_normal((n, COSINES)) / (WIDTH * np.sqrt(n))
    phases = random.uniform(0, 2 * np.pi, COSINES)
    if not moments[-1]:
        return QualityModel(np.zeros(n), np.ones(n), directions, phases, np.zeros(COSINES + 1), np.array([0.0]), np.array([0.5]))
    centre, spread = np.array(moments[:n]), np.array(moments[n : 2 * n])
    model = QualityModel(centre, np.where(spread > 1e-9, spread, 1.0), directions, phases, np.zeros(COSINES + 1), np.zeros(1), np.zeros(1))
    products, with_quality = _normal_equations(labelled.where("not held"), model)
    penalty = RIDGE * max(1.0, products[-1, -1]) * np.eye(COSINES + 1)
    model.weights = np.linalg.solve(products + penalty, with_quality)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(model.features(_rows(batch)) @ model.weights / SCORE_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch["quality"]], names=["step", "quality"])

    # Scores of a ridge fit to 0 and 1 stay near that range, so there are a few thousand steps.
    curve = (
        labelled.where("held").select("statistics", "quality").mapInArrow(steps, "step long, quality double")
        .groupBy("step").agg(F.avg("quality").alias("quality"), F.count(F.lit(1)).alias("n")).toArrow().sort_by("step")
    )
    if len(curve):
        model.raw = curve["step"].to_numpy() * SCORE_STEP
        model.calibrated = isotonic(curve["quality"].to_numpy(), curve["n"].to_numpy())
    else:
        model.raw = model.calibrated = np.array([0.0, 1.0])
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``statistics``: how likely the text is good, from 0 to 1."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_rows(batch)))], names=["doc_id", "score"])

    return statistics.mapInArrow(work, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by the checksum of their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """The quality score of every document; ``predicted`` is 1 from a score of ``least``."""
    statistics = stored(text_statistics(documents(spark, data_dir)), "text-statistics")
    model = learn_quality(statistics, table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(statistics, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
