"""Samples that do not depend on how rows are ordered or stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def balanced_sample(rows: DataFrame, by: str, most: int, seed: int = 1) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, NULL included, with ``weight``.

    Each row draws a number from its own content; the smallest numbers of a value win. Equal rows
    are told apart by counting them, so each has its own chance. Every task keeps only its own
    ``most`` smallest rows of a value before rows are sent out, so a busy value costs no more than
    a quiet one. ``weight`` is the number of rows a drawn one stands for.
    """
    own = rows.columns
    copies = rows.groupBy(*own).agg(F.count(F.lit(1)).alias("_copies"))
    drawn = copies.select(*own, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy"))
    drawn = drawn.withColumn("_draw", F.xxhash64(F.lit(seed), *own, "_copy"))
    smallest = Window.partitionBy(by).orderBy("_draw", *own, "_copy")
    drawn = drawn.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= most)
    sizes = copies.groupBy(F.col(by).alias("_by")).agg(F.sum("_copies").alias("_all"))
    weighed = drawn.join(sizes, F.col(by).eqNullSafe(F.col("_by")))
    return weighed.select(*own, (F.col("_all") / F.least("_all", F.lit(most))).alias("weight"))
