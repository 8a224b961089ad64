"""The manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ridelake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, delivered string, tree string, digest string, n long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    values = [doc_id, source, lang, n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and for each leaf the digests beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % 8
            beside[i] += [d for j, d in enumerate(nodes[first : first + 8], first) if j != k]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], beside


def expected(rows) -> dict:
    by_language: dict = {}
    for row in rows:
        by_language.setdefault(row[2], []).append((-1 if row[0] is None else row[0], leaf(*row[:5])))
    names = sorted(by_language, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: tree([d for _, d in sorted(by_language[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    found = {}
    for name, last in zip(names, above, strict=True):
        top, beside = trees[name]
        for (_, own), siblings in zip(sorted(by_language[name]), beside, strict=True):
            found[own] = (top, root, digest(*siblings, *last))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8, "de": 1}, {"en": 1300, "": 513, "ß": 65, None: 2}])
def test_digests_and_proofs_equal_plain_python(spark, sizes):
    rows = [(i * 7 % 5003, "s", lang, i, f"Text {i} ü", f"Text {i} ü") for lang, n in sizes.items() for i in range(n)]
    odd = [(None, None, None, None, None, None), (3, "x", "en", 1, "", ""), (3, "x", "en", 1, "", ""), (2**40, "x", "en", 0, "long " * 100_000, "changed")]
    rows += odd if len(sizes) > 1 else []
    docs = spark.createDataFrame([(*r, "clash", "clash", 5) for r in rows], SCHEMA).repartition(5)
    got = manifest.check_delivery(docs).collect()
    want = expected(rows)
    assert sorted(r.leaf for r in got) == sorted(leaf(*r[:5]) for r in rows)
    assert all((r.subroot, r.root, r.proof_sha256) == want[r.leaf] for r in got)
    assert [r.doc_id for r in got if not r.verified] == [r[0] for r in rows if r[4] != r[5]]


def test_a_proof_leads_to_the_root_and_to_no_other(spark):
    docs = spark.range(100).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(1).alias("n_chars"), F.col("id").cast("string").alias("text")
    )
    proven = manifest.prove_documents(docs)
    other = F.sha2("leaf", 256)
    found = proven.select((manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("own"), (manifest.fold(other, F.col("proof")) == F.col("root")).alias("other"))
    assert {(r.own, r.other) for r in found.collect()} == {(True, False)}


def test_an_empty_corpus_has_no_rows(spark):
    assert manifest.check_delivery(spark.createDataFrame([], SCHEMA)).count() == 0
