"""The learned quality score on invented texts, and its parts against plain formulas."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import quality_model

DOCS = "doc_id long, text string, statistics string, score string, quality int"


def texts(n: int) -> list[tuple]:
    """Made-up prose, and every third text as junk of one of three kinds."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(["ba", "lo", "mi", "ru", "ten"], k=draw.randrange(1, 4))) for _ in range(draw.randrange(20, 200))]
        if i % 3 == 0:
            words = [[w.upper() + "!!" for w in words], [w + "###" for w in words], words[:1] * len(words)][i // 3 % 3]
        rows.append((i, " ".join(words), "clash", "clash", i % 3 != 0))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = [(*r[:4], int(r[4])) for r in texts(900)]
    odd = [(5000, None, "", "", 1), (5001, "", "", "", 1), (5002, "word " * 100_000, "", "", 0), (None, "no id", "", "", 1), (5, rows[5][1], "", "", 1)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    statistics = quality_model.text_statistics(docs)
    labels = docs.where("doc_id % 5 != 0").select("doc_id", "quality", "text")
    labels = labels.unionByName(spark.createDataFrame([(1, None, ""), (None, 1, ""), (2, 1, "")], "doc_id long, quality int, text string"))
    found = quality_model.score_quality(statistics, quality_model.learn_quality(statistics, labels)).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    wrong = [r.doc_id for r in held if (r.score >= 0.5) != (r.doc_id % 3 != 0)]
    assert len(wrong) <= len(held) // 50


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(*r[:4], int(r[4])) for r in texts(300)], DOCS)
    scores = []
    for parts in (1, 7):
        statistics = quality_model.text_statistics(docs.repartition(parts))
        model = quality_model.learn_quality(statistics, docs)
        scores.append([r.score for r in quality_model.score_quality(statistics, model).orderBy("doc_id").collect()])
    assert np.allclose(*scores, atol=0.02)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "text", "", "", None)], DOCS)
    statistics = quality_model.text_statistics(docs)
    assert [r.score for r in quality_model.score_quality(statistics, quality_model.learn_quality(statistics, docs)).collect()] == [0.5]
    none = quality_model.text_statistics(docs.where(F.lit(False)))
    assert quality_model.score_quality(none, quality_model.learn_quality(none, docs)).count() == 0


def test_isotonic_is_the_closest_rising_sequence():
    assert quality_model.isotonic(np.array([1.0, 3, 2, 2, 5]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1, 2.25, 2.25, 2.25, 5]
    draw = np.random.default_rng(4)
    values, weights = draw.random(40), draw.integers(1, 5, 40)
    # The minimax formula for isotonic regression.
    mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
    formula = [max(min(mean(a, b) for b in range(i, 40)) for a in range(i + 1)) for i in range(40)]
    assert np.allclose(quality_model.isotonic(values, weights), formula)


def test_statistics_of_a_small_text():
    found = dict(zip(quality_model.STATISTICS, quality_model.measure(np.frombuffer(b"Ab ab 12\nAb ab 12\n#!", dtype=np.uint8)), strict=True))
    assert found["log_words"] == np.log1p(7) and found["capitals"] == 2 / 8 and found["digits"] == 4 / 20
    assert found["symbols"] == found["exclamation_marks"] == 1 / 20 and found["words_without_letters"] == 3 / 7
    assert found["distinct_words"] == 3 / 7 and found["words_said_twice"] == 2 / 6 and found["distinct_lines"] == 2 / 3
