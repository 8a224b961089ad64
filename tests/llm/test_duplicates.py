"""Near duplicates, repeated passages and benchmark passages against brute force on invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import decontamination, near_duplicates, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, text_key string, kept int, lang string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n)]


def edited(given: list[str], seed: int, share: float) -> list[str]:
    draw = random.Random(seed)
    return [w if draw.random() > share else f"x{draw.randint(0, 9999)}" for w in given]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, graded edits, shared passages and odd rows; columns clash with the operators' own."""
    base, passage, long = words(120, 1), words(70, 2), words(3000, 3)
    rows = [(i, " ".join(edited(base, i, 0.004 * i))) for i in range(1, 30)]
    rows += [(100 + i, " ".join(base)) for i in range(5)]
    rows += [(200 + i, " ".join([*words(40, 50 + i), *passage, *words(30, 90 + i)])) for i in range(8)]
    rows += [(300, " ".join(long)), (301, " ".join([*long[:2900], "end"])), (302, "\n".join(long[100:200]))]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "one two"), (404, "One  TWO"), (405, "one"), (None, " ".join(base))]
    rows += [(1, rows[0][1]), (None, None), (406, "Ünïcode " * 60), (407, "Ünïcode " * 61)]
    return [(i, t, "clash", 7, "en") for i, t in rows]


def shingles(text: str | None) -> set:
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [shingles(t[1]) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((t[0] for t, h in zip(texts, group, strict=True) if h == g and t[0] is not None), default=None) for g in group}
    want = Counter(
        (t[0], len(s), smallest[g], smallest[g] is None or t[0] == smallest[g]) for t, s, g in zip(texts, sets, group, strict=True)
    )
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, SCHEMA))
    assert Counter(tuple(r)[:4] for r in found.collect()) == want


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert ids[1] == 1 and ids[300] == 1 and ids[403] == 1
    assert not {100, 101, 301, 404} & set(ids)
    assert {400, 401, 402, 405} <= set(ids)


@pytest.mark.parametrize("limit,value", [("CROWD", 400), ("CROWD", 3), ("CROWD_SHINGLES", 500)])
def test_links_missed_by_a_buckets_smallest_member_are_found(spark, monkeypatch, limit, value):
    monkeypatch.setattr(near_duplicates, limit, value)
    base = words(200, 4)
    rows = [(i, " ".join(edited(base, 1000 + i, 0.012))) for i in range(40)]
    sets = {i: shingles(t) for i, t in rows}
    reach = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i != j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(reach[i], reach[j]), min(reach[i], reach[j])
                reach = {k: new if v == old else v for k, v in reach.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == reach


@pytest.mark.parametrize("percent", [60, 75, 100])
def test_rare_shingles_find_every_similar_pair(spark, percent):
    """Random sets around several cores, some equal, some in one component already."""
    draw = random.Random(percent)
    rows = []
    for i in range(120):
        core = range(100 * (i % 3), 100 * (i % 3) + draw.choice([20, 40, 60]))
        own = [1000 * (i + 1) + k for k in range(draw.choice([0, 0, 3, 9, 20]))]
        rows.append((i, i % 3 if draw.random() < 0.4 else 100 + i, [s for s in core if draw.random() < 0.97] + own))
    similar = {
        (a, b)
        for a, of_a, x in rows
        for b, of_b, y in rows
        if a < b and of_a != of_b and 100 * len({*x} & {*y}) >= percent * len({*x} | {*y})
    }
    sets = spark.createDataFrame(rows, "class_id long, label long, shingles array<long>")
    found = [tuple(r) for r in near_duplicates.pairs_by_rare_shingles(sets, percent).collect()]
    label = {i: of for i, of, _ in rows}
    assert similar <= set(found) and len(found) == len(set(found))
    assert all(a < b and label[a] != label[b] for a, b in found)


def test_texts_that_share_only_a_passage_never_meet(spark):
    rows = [(i, i, [*range(70), *range(1000 * (i + 1), 1000 * (i + 1) + 30)]) for i in range(300)]
    sets = spark.createDataFrame(rows, "class_id long, label long, shingles array<long>")
    assert near_duplicates.pairs_by_rare_shingles(sets, 75).isEmpty()


def test_shingles_of_one_component_get_no_rows(spark, monkeypatch):
    rows = {}

    def counted(df, name, store=near_duplicates.stored):
        kept = store(df, name)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(near_duplicates, "stored", counted)
    # 200 near copies that are linked already, and one other text that shares three shingles with them.
    sets = [(i, 0, [*range(50), 1000 + i]) for i in range(200)] + [(900, 900, [0, 1, 2, *range(5000, 5040)])]
    found = near_duplicates.pairs_by_rare_shingles(spark.createDataFrame(sets, "class_id long, label long, shingles array<long>"), 75)
    assert found.isEmpty()
    assert rows == {"holders": 3, "rare-shingles": 0}


def test_a_passage_that_all_sets_repeat_makes_no_rows(spark):
    # 50 components share a passage of 40 shingles; each pair of neighbours shares one more.
    rows = [(i, i, [*range(40), 1000 + i // 2]) for i in range(50)]
    sets = spark.createDataFrame(rows, "class_id long, label long, shingles array<long>")
    holders = spark.createDataFrame([(s, 50) for s in range(40)] + [(1000 + s, 2) for s in range(25)], "shingle long, holders long")
    frequent = near_duplicates.most_frequent(holders, 40)
    assert near_duplicates.rarer_shingles(sets, frequent).count() == 50
    assert sets.select(frequent.alias("f")).first()["f"] == list(range(40))


@pytest.mark.parametrize("most", [0, 7, 1000])
def test_frequent_shingles_lose_no_pair(spark, monkeypatch, most):
    counted = near_duplicates.most_frequent
    monkeypatch.setattr(near_duplicates, "most_frequent", lambda holders: counted(holders, most))
    rows = [(i, i, [*range(30), *range(100 * (i // 2), 100 * (i // 2) + 8), 9000 + i]) for i in range(1, 21)]
    found = near_duplicates.pairs_by_rare_shingles(spark.createDataFrame(rows, "class_id long, label long, shingles array<long>"), 90)
    assert {tuple(r) for r in found.collect()} == {(i, i + 1) for i in range(2, 20, 2)}


def test_pruning_keeps_pairs_at_the_threshold():
    fewest = near_duplicates.least_agreements(0.75)
    draw = np.random.default_rng(5)
    left = draw.integers(0, 256, (4000, near_duplicates.HASHES), dtype=np.uint8)
    same = draw.random(left.shape) < 0.75
    assert len(near_duplicates.plausible(left, np.where(same, left, left + 1), fewest)) >= 3998
    rarely = draw.random(left.shape) < 0.3
    assert len(near_duplicates.plausible(left, np.where(rarely, left, left + 1), fewest)) <= 5


def without_repeats(rows: list[tuple]) -> Counter:
    owner: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        for k in range(len(w) - 49) if i is not None else ():
            owner[tuple(w[k : k + 50])] = min(i, owner.get(tuple(w[k : k + 50]), i))
    out = Counter()
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        gone = {j for k in range(len(w) - 49) if i is not None and owner[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        out[i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("crowded", [200, 2])
def test_repeated_passages_equal_brute_force(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, SCHEMA))
    assert Counter(tuple(r)[:4] for r in found.collect()) == without_repeats(texts)


def test_benchmark_passages(spark, texts):
    item, other = words(30, 7), words(20, 8)
    items = [(1, " ".join(item)), (2, " ".join(other)), (3, None), (None, "a b c d e f"), (4, ""), (5, "- -")]
    changed = [*item[:28], "other", "end"]
    rows = [
        *texts,
        (900, " ".join([*words(200, 9), *item, *words(10, 10)]), "", 0, ""),
        (901, " ".join(w.upper() + "!!" for w in item), "", 0, ""),
        (902, " ".join([*words(9, 11), *changed, *other]), "", 0, ""),
        (903, " ".join(item[:12]), "", 0, ""),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: {i.item_id for i in r["items"]} for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {900: {1}, 901: {1}, 902: {1, 2}}
    clean = decontamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == len(rows) - 3


def test_every_window_is_compared():
    """Halves of an item in swapped order, and random texts of few words, against brute force."""
    draw, item = random.Random(16), words(60, 17)
    pairs = [(item, [*words(90, 18), *item[30:], *item[:30], *words(90, 19)])]
    for _ in range(400):
        passage = draw.choices("abc", k=draw.randint(5, 30))
        pairs.append((passage, [*draw.choices("abc", k=draw.randint(0, 40)), *edited(passage, draw.random(), 0.05), *draw.choices("abc", k=draw.randint(0, 40))]))
    n_found = 0
    for passage, text in pairs:
        own, held = ([tuple(w[k : k + 5]) for k in range(len(w) - 4)] for w in (passage, text))
        windows = [set(held[k : k + len(own)]) for k in range(max(1, len(held) - len(own) + 1))]
        best = max(len(w & set(own)) / len(w | set(own)) for w in windows)
        benchmark = decontamination.Benchmark([(1, " ".join(passage).encode())], 0.75)
        assert benchmark.passages(np.frombuffer(" ".join(text).encode(), np.uint8)) == ({1: best} if best >= 0.75 else {})
        n_found += best >= 0.75
    assert 50 < n_found < 350


def test_edited_copy_of_an_item_under_ten_ids(spark):
    item = words(60, 12)
    copy = " ".join([*words(50, 13), *item[:30], "other", *item[31:], *words(50, 14)])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i in range(10)], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame([(1, copy)], "doc_id long, text string"), benchmark).first()
    assert [(i.item_id, round(i.similarity, 2)) for i in found["items"]] == [(i, 0.84) for i in range(10)]


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    items = [(i, " ".join(words(20, 500 + i))) for i in range(12)]
    docs = [(i, f"start {text} end") for i, text in items]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r.doc_id: [i.item_id for i in r["items"]] for r in found.collect()} == {i: [i] for i, _ in items}


def test_blocks_do_not_change_what_is_found(spark, monkeypatch):
    """Items share their first half; each document holds one of them with a word changed."""
    items = [(i, [*words(30, 15), *words(30, 600 + i)]) for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join([*w[:45], "other", *w[46:]])) for i, w in items], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = []
    for size in (1 << 20, 1000):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found.append({r.doc_id: [(i.item_id, i.similarity) for i in r["items"]] for r in decontamination.find_passages(docs, benchmark).collect()})
    assert found[0] == found[1]
    assert {k: [i for i, _ in v] for k, v in found[0].items()} == {i: [i] for i, _ in items}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert near_duplicates.without_near_duplicates(docs).isEmpty()
    assert repeated_passages.remove_repeated_passages(docs).isEmpty()
    assert decontamination.find_passages(docs, benchmark).isEmpty()
    some = spark.createDataFrame([(1, "a text")], docs.schema)
    assert decontamination.without_passages(some, benchmark).count() == 1
