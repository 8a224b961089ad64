"""Connected components of any set of links, as a few joins and aggregations per pass.

Each pass lets every node hand the smallest node it knows of first to its larger neighbours
and then to its smaller ones. Links shrink towards stars around the smallest node of each
component, so a chain of a million links needs tens of passes, not a million. Passes go on
until the links stop changing; every pass writes its links to the shared checkpoint folder,
so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.layers import checkpoint_dir_ready


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``hi, low`` for each ``hi``.

    Grouping by a struct hides the result's partitioning, so Spark deals both sides of the
    following join out again and can split the links of a hub.
    """
    return (
        links.groupBy(F.struct("hi").alias("node")).agg(F.min("lo").alias("low")).select(F.col("node.hi").alias("hi"), "low")
    )


def _hand_on_minimum(links: DataFrame) -> DataFrame:
    """Both half-passes over links ``(hi, lo)`` with ``hi > lo``; the same form comes back."""
    both = links.select("hi", "lo").unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = _smallest_neighbour(both).select("hi", F.least("hi", "low").alias("low"))
    larger = both.join(smallest, "hi").where(F.col("lo") > F.col("hi"))
    stars = larger.select(F.col("lo").alias("hi"), F.col("low").alias("lo")).distinct()
    smallest = _smallest_neighbour(stars)
    rest = stars.join(smallest, "hi").where(F.col("lo") != F.col("low"))
    return smallest.select("hi", F.col("low").alias("lo")).unionByName(
        rest.select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    ).distinct()


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: each linked node that is not the smallest of its component, and that smallest node.

    ``links`` names two nodes per row in columns ``left`` and ``right``, of one ordered type.
    Direction, repeats, links to oneself and NULLs do not matter. A node absent from the
    result is its own component.
    """
    checkpoint_dir_ready(links.sparkSession)
    state = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(state)
    while before[0]:
        state = _hand_on_minimum(state).checkpoint()
        after = _fingerprint(state)
        if after == before:
            break
        before = after
    return state.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
