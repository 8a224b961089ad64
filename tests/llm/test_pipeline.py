"""All stages of the corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from ridelake.llm.shared import table
from ridelake.sources.layers import workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    draw = random.Random(8)
    syllables = {"aa": ["ba", "lo", "mi", "ru", "te"], "bb": ["sch", "en", "ung", "er", "keit"]}

    def prose(lang: str, n: int = 60) -> str:
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randrange(2, 5))) for _ in range(n))

    clean = {i: prose(("aa", "bb")[i % 2]) for i in range(200)}
    item = prose("aa", 50)
    texts = dict(clean)
    texts[300], texts[301] = clean[4], clean[5] + " more"
    texts[302] = f"{prose('aa', 20)} {item} {prose('aa', 20)}"
    texts[303] = clean[7][:-1] + f"x {prose('bb', 40)} call 555-123-4567"
    texts[304], texts[305], texts[306] = None, "", "12 34 !"
    rows = [(i, text, ("aa", "bb")[i % 2] if i < 300 else None, None, 0) for i, text in texts.items()]
    folder = workspace(spark, "test-corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*clean, 303}
    assert all(r.restored and len(r.token_ids) for r in found.values())
    assert all(found[i].text == text for i, text in clean.items())
    assert "555-123-4567" not in found[303].text and found[303].n_chars == len(found[303].text)


def test_an_empty_corpus_stays_empty(spark):
    folder = workspace(spark, "test-no-corpus")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
