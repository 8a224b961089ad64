"""Graph analytics over the trip flow: connected areas of places and place importance.

Both are iterative DataFrame jobs over the deduplicated place graph: a trip is an edge, and
edges are aggregated to one row per place pair before iterating, so a hub place carries one
row per neighbour, never one per trip. Lineage is cut with ``DataFrame.checkpoint()`` into
the cluster's shared checkpoint folder every few iterations; iterations in between are
cached and released as soon as the next one is computed, and the result is checkpointed so
that no cached data outlives the call.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.components import linked_components
from ridelake.sources.layers import checkpoint_dir_ready


def _is_place(c):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def place_edges(silver: DataFrame) -> DataFrame:
    """Directed weighted edges ``src, dst, w``: trips from one place to another (self-loops kept)."""
    return (
        silver.where(_is_place("LOCAL_INICIO") & _is_place("LOCAL_FIM"))
        .groupBy(F.col("LOCAL_INICIO").alias("src"), F.col("LOCAL_FIM").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def places(silver: DataFrame) -> DataFrame:
    """Every place named as origin or destination (NULL and empty names are not places)."""
    origins = silver.where(_is_place("LOCAL_INICIO")).select(F.col("LOCAL_INICIO").alias("place"))
    dests = silver.where(_is_place("LOCAL_FIM")).select(F.col("LOCAL_FIM").alias("place"))
    return origins.unionByName(dests).distinct()


def connected_places(silver: DataFrame) -> DataFrame:
    """Connected areas of places: ``place, component, component_size``.

    Places are linked by trips in either direction. The component is the smallest place name
    reachable, however long the chain of trips to it is.
    """
    found = linked_components(place_edges(silver), "src", "dst").toDF("place", "component")
    labels = places(silver).join(found, "place", "left").withColumn("component", F.coalesce("component", "place"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("place", "component", "component_size")


def place_rank(
    silver: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, checkpoint_every: int = 5
) -> DataFrame:
    """Weighted PageRank of places: ``place, rank`` (ranks sum to 1).

    rank(v) = (1-d)/N + d * (sum over u of rank(u) * w(u,v) / out(u) + dangling / N), where
    places without outgoing trips spread their rank evenly. Iterates until no place's rank
    changes by more than ``tolerance`` of itself. Changes shrink by ``damping`` at least from one
    pass to the next, so this bounds the distance from the fixed point for any number of places.
    """
    spark = silver.sparkSession
    checkpoint_dir_ready(spark)
    nodes = places(silver).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("place", F.lit(0.0).alias("rank"))
    edges = place_edges(silver)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    has_out = out.select(F.col("src").alias("place"), F.lit(True).alias("has_out"))
    ranks = (
        nodes.join(has_out, "place", "left")
        .select("place", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    held = None
    for i in itertools.count():
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        flow = (
            norm.join(ranks.select(F.col("place").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("place"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(flow, "place", "left").select(
            "place",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("previous"),
        )
        nxt = nxt.checkpoint() if (i + 1) % checkpoint_every == 0 else nxt.cache()
        delta = nxt.agg(F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank"))).first()[0]
        if held is not None:
            held.unpersist()
        held = nxt
        ranks = nxt.select("place", "has_out", "rank")
        if delta is None or delta < tolerance:
            break
    final = ranks.select("place", "rank").checkpoint()
    if held is not None:
        held.unpersist()
    return final


def route_lengths(silver: DataFrame) -> DataFrame:
    """``src, dst, length``: the median distance above 0 of each directed pair of places.

    Equal distances of a route are counted before they are gathered.
    """
    counted = (
        silver.where(_is_place("LOCAL_INICIO") & _is_place("LOCAL_FIM") & (F.col("DISTANCIA") > 0))
        .groupBy(F.col("LOCAL_INICIO").alias("src"), F.col("LOCAL_FIM").alias("dst"), "DISTANCIA")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("src", "dst").agg(F.percentile("DISTANCIA", 0.5, F.col("n")).alias("length"))


def shortest_routes(routes: DataFrame, start: str) -> DataFrame:
    """``place, distance, n_routes``: the shortest way from ``start`` to every place that can be reached.

    ``routes`` has ``src, dst, length`` with lengths above 0. Each pass drives one route further
    from the places whose way became shorter in the last pass, and ends when there is none, which
    takes as many passes as the longest of all shortest ways has routes. Of equally short ways the
    one with the fewest routes counts.
    """
    spark = routes.sparkSession
    checkpoint_dir_ready(spark)
    routes = routes.where("src != dst").checkpoint()
    best = spark.range(1).select(F.lit(start).alias("place"), F.struct(F.lit(0.0).alias("distance"), F.lit(0).alias("n_routes")).alias("way"))
    best = best.withColumn("new", F.lit(True)).checkpoint()
    while not best.where("new").isEmpty():
        way = F.struct((F.col("way.distance") + F.col("length")).alias("distance"), (F.col("way.n_routes") + 1).alias("n_routes"))
        further = best.where("new").join(routes, F.col("place") == F.col("src")).select(F.col("dst").alias("place"), way.alias("way"))
        both = best.select("place", "way", F.col("way").alias("old")).unionByName(further, allowMissingColumns=True)
        found = both.groupBy("place").agg(F.min("way").alias("way"), F.min("old").alias("old"))
        best = found.select("place", "way", (F.col("old").isNull() | (F.col("way") < F.col("old"))).alias("new")).checkpoint()
    return best.select("place", "way.*")
