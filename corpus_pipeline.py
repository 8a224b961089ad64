"""From raw documents to token ids: five stages, each a Spark job over all that the last one kept.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from a folder of Parquet tables.
Each stage's result is written to the shared checkpoint folder and read back, so a stage that
fails is repeated alone. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontamination, languages, near_duplicates, personal_data, pieces
from ridelake.llm.shared import documents, stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts whose language the model cannot tell, among them empty ones."""
    model = languages.learn_languages(docs)
    found = languages.identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where("not rejected").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_passages(docs, table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    clean = personal_data.replace_personal_data(docs.select("doc_id", "text", F.struct("*").alias("row")), "corpus")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, and ``restored``: decoding them gives the text back."""
    decoded = pieces.encode_and_decode(docs, pieces.default_model())
    return decoded.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole corpus."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
