"""Small helpers of the corpus operators: tables in the shared folder, and joins that check sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.layers import workspace

#: Bytes of keys, written as text, that a join sends whole to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts lineage: work before it is not repeated when an executor is lost later.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matching(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join wide ``rows`` with ``keys`` without moving ``rows`` where the keys are small.

    ``keys`` must be a stored table, as it is measured first. Up to ``limit`` bytes are
    broadcast; beyond that both sides are shuffled. Both ways return the same rows. NULL
    keys match NULL keys.
    """
    few = (keys.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= limit
    keys = keys.withColumnsRenamed({c: f"_key_{c}" for c in on})
    same = F.lit(True)
    for c in on:
        same = same & rows[c].eqNullSafe(keys[f"_key_{c}"])
    return rows.join(F.broadcast(keys) if few else keys, same, how).drop(*(f"_key_{c}" for c in on))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table ``documents`` of a folder of Parquet tables."""
    return table(spark, data_dir, "documents")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
