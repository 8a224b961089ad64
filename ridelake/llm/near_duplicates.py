"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

Two documents are linked when at least 75 % of the union of their 5-word shingles is shared.
The steps, each a Spark job over the whole corpus:

1. Each text becomes 128 minima of hashed shingles (``signatures``). Texts with equal shingle
   sets form one class, held by its smallest id, so exact copies never meet each other again.
2. 32 bands of 4 minima name buckets. A pair of similarity 0.75 shares no bucket once in
   200,000 pairs. Each member of a bucket is a candidate of the bucket's smallest class only.
3. Candidates compare their signatures 32 positions at a time. A pair is dropped as soon as
   the posterior probability that its similarity reaches the threshold falls under
   ``MISS``; survivors are confirmed on their whole shingle sets.
4. Confirmed links join classes to components. Where a bucket still holds several components,
   step 2's shortcut may have missed a link. In small buckets every member outside the
   largest component meets the rest in one task. Members of crowded buckets meet only over
   their rarest shingles (``pairs_by_rare_shingles``), which loses no link either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents, matching, stored
from ridelake.llm.words import lowered, mixed, runs_of, sliced, utf8_texts, word_bounds, word_hashes
from ridelake.operators.components import linked_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Probability at which a pair that reaches the threshold may be dropped before the exact check.
MISS = 1e-6
#: Signature positions compared at a time.
STEP = 32
#: Most members of a bucket, and most shingles that they hold together, that meet in one task.
CROWD, CROWD_SHINGLES = 400, 4_000_000
#: Most shingles, the most frequent ones, that are looked up in each set where it is.
FREQUENT = 1000

_drawn = np.random.default_rng(20)
_SALT = _drawn.integers(0, 2**63, (HASHES, 1), dtype=np.uint64)
_FACTOR = _drawn.integers(0, 2**63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTOR = _drawn.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """The distinct hashed 5-word shingles of a text, sorted; A-Z count as a-z."""
    text = lowered(text)
    return np.unique(runs_of(word_hashes(text, *word_bounds(text)), SHINGLE_WORDS))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 128 hash functions over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[None, at : at + 2048] ^ _SALT) * _FACTOR).min(axis=1), out=least)
    return least


def least_agreements(threshold: float, miss: float = MISS) -> list[int]:
    """For each number of compared positions, the fewest equal ones that keep a pair.

    Positions hold one byte of each minimum, so unequal minima still agree once in 256. With a
    flat prior on the similarity, a pair stays while P(similarity >= threshold | agreements) is
    at least ``miss``.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    agree = grid + (1 - grid) / 256
    fewest = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            logs = m * np.log(agree) + (n - m) * np.log1p(-agree)
            weight = np.exp(logs - logs.max())
            if weight[grid >= threshold].sum() >= miss * weight.sum():
                fewest.append(m)
                break
    return fewest


def plausible(left: np.ndarray, right: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Which rows of two equally long arrays of sketches may reach the threshold."""
    alive = np.arange(len(right))
    agreed = np.zeros(len(right), dtype=np.int64)
    for step, least in enumerate(fewest):
        part = slice(step * STEP, (step + 1) * STEP)
        agreed = agreed + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, agreed = alive[agreed >= least], agreed[agreed >= least]
    return alive


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        count, keys, bands, sketches = [], [], [], []
        for text in utf8_texts(batch.column("text")):
            shingles = shingle_set(text)
            count.append(len(shingles))
            if not len(shingles):
                keys.append(None), bands.append(None), sketches.append(None)
                continue
            least = minima(shingles)
            named = (least.reshape(BANDS, BAND_ROWS) * _BAND_FACTOR).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
            keys.append(hashlib.blake2b(shingles, digest_size=16).digest())
            bands.append(mixed(named).view(np.int64))
            sketches.append(mixed(least).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(count, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "sketch"],
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        sets = [shingle_set(text).view(np.int64) for text in utf8_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["class_id", "shingles"]
        )


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, HASHES)


def _surviving_pairs(pairs: DataFrame, classes: DataFrame, fewest: list[int]) -> DataFrame:
    """Pairs ``a, b`` of class ids whose signatures do not rule the threshold out."""

    def compare(batches):
        for batch in sliced(batches):
            keep = plausible(_sketch_rows(batch.column("sketch_a")), _sketch_rows(batch.column("sketch_b")), fewest)
            yield batch.select(["a", "b"]).take(pa.array(keep))

    sketches = classes.select("class_id", "sketch")
    return (
        pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
        .select("a", "b", "sketch_a", "sketch_b")
        .mapInArrow(compare, "a long, b long")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that reach the threshold on their whole shingle sets."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.toDF("b", "set_b"), "b")
        .join(sets.toDF("a", "set_a"), "a")
        .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared))
        .select("a", "b")
    )


def _links_in_small_buckets(labelled: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, fewest: list[int]) -> DataFrame:
    """Links ``a, b`` that join components which share a bucket, each bucket compared in one task."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, label, band = (group.column(c).to_numpy() for c in ("class_id", "label", "band"))
        sketches = _sketch_rows(group.column("sketch"))
        bands = np.array(group.column("bands").to_pylist(), dtype=np.int64)
        # A pair is compared in the first bucket that it shares.
        earlier = bands[:, : int(np.flatnonzero(bands[0] == band[0])[0])]
        shingles = [s.values.to_numpy() for s in group.column("shingles")]
        size = np.array([len(s) for s in shingles])
        names, of, sizes = np.unique(label, return_inverse=True, return_counts=True)
        largest = of == sizes.argmax()
        links = []
        for i in np.flatnonzero(~largest):
            others = np.flatnonzero((of != of[i]) & (largest | (np.arange(len(ids)) > i)))
            others = others[~(earlier[others] == earlier[i]).any(axis=1)]
            for j in others[plausible(np.broadcast_to(sketches[i], (len(others), HASHES)), sketches[others], fewest)]:
                if of[j] == of[i] or 100 * min(size[i], size[j]) < percent * max(size[i], size[j]):
                    continue
                shared = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    of[of == of[i]] = of[j]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    met = (
        labelled.join(classes.select("class_id", "bands", "sketch"), "class_id")
        .join(sets, "class_id")
        .select("band", "class_id", "label", "bands", "sketch", "shingles")
    )
    return met.groupBy("band").applyInArrow(compare, "a long, b long").distinct()


def most_frequent(holders: DataFrame, most: int = FREQUENT) -> Column:
    """The shingles that most sets hold, at most ``most``, as one array with the most frequent last."""
    top = holders.orderBy(F.desc("holders"), F.desc("shingle")).limit(most).collect()
    return F.lit([r["shingle"] for r in reversed(top)]).cast("array<bigint>")


def rarer_shingles(sets: DataFrame, frequent: Column) -> DataFrame:
    """A row for each shingle of each set, without the frequent ones: a passage that all texts repeat makes no rows."""
    return sets.select("class_id", F.explode(F.array_except("shingles", frequent)).alias("shingle"))


def _first_places(percent: int) -> Column:
    """The places of ``ordered`` from which on enough shingles are left to reach the threshold."""
    least = F.ceil(F.col("size") * percent / 100).cast("int")
    return F.slice("ordered", F.lit(1), F.greatest(F.col("shared") - least + 1, F.lit(0)))


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may reach the threshold, found by their rarest shingles.

    ``sets`` has ``class_id, label, shingles``; ``label`` names the component. All sets are put
    in one order, rarest shingle first. If the first shingle that two sets share stands at
    place p of n in one of them, they share at most n - p + 1. So only a set's first places can
    hold it, and texts that share nothing but a common passage never meet. No pair that
    reaches the threshold is lost.
    """
    # A shingle of one component alone is shared by no pair that is looked for: such shingles come first and need no row.
    holders = stored(
        sets.select("label", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high")
        .select("shingle", "holders"),
        "holders",
    )
    frequent = most_frequent(holders)
    # Each set is dealt out once, whole; its shingles are then put in order where they are.
    dealt = sets.repartition("class_id").select("class_id", "label", "shingles", F.size("shingles").alias("size"))
    order = F.sort_array(F.collect_list(F.struct("holders", "shingle")))["shingle"]
    rarer = matching(rarer_shingles(dealt, frequent), holders, ["shingle"], "inner").groupBy("class_id").agg(order.alias("rarer"))
    # The result has the order of the first array.
    last = F.array_intersect(frequent, "shingles")
    ordered = F.when(F.col("rarer").isNull(), last).otherwise(F.concat("rarer", last))
    # At most this many shingles are shared by a pair whose first shared one stands here.
    rest = F.col("shared") - F.col("place")
    places = stored(
        dealt.join(rarer, "class_id", "left")
        .select("class_id", "label", "size", ordered.alias("ordered"))
        .withColumn("shared", F.size("ordered"))
        .select("class_id", "label", "size", "shared", F.posexplode(_first_places(percent)).alias("place", "shingle"))
        .select("class_id", "label", "size", rest.alias("rest"), "shingle"),
        "rare-shingles",
    )
    # Members of a shingle's largest component meet only the others, never each other.
    main = (
        places.groupBy("shingle", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(F.struct("shingle").alias("key"))
        .agg(F.max_by("label", F.struct("rows", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
        .where("labels > 1")
        .select(F.col("key.shingle").alias("shingle"), "main")
    )
    sided = places.join(main, "shingle").withColumn("outside", F.col("label") != F.col("main")).drop("main")
    # The smaller set of a pair has the shared shingle even nearer to its start.
    small = sided.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    large = sided.withColumn("meets", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    s, g = small.alias("s"), large.alias("g")
    return (
        s.join(g, (F.col("s.shingle") == F.col("g.shingle")) & (F.col("s.outside") == F.col("g.meets")))
        .where("s.label != g.label and struct(s.size, s.class_id) < struct(g.size, g.class_id)")
        .where((100 + percent) * F.least("s.rest", "g.rest") >= percent * (F.col("s.size") + F.col("g.size")))
        .select(F.least("s.class_id", "g.class_id").alias("a"), F.greatest("s.class_id", "g.class_id").alias("b"))
        .distinct()
    )


def _links_across_components(
    buckets: DataFrame, labels: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, fewest: list[int]
) -> DataFrame:
    """Links ``a, b`` that join components which share a bucket."""
    # In buckets of two, the smallest class has met every other.
    labelled = (
        buckets.where("members > 2")
        .join(labels.toDF("class_id", "label"), "class_id", "left")
        .withColumn("label", F.coalesce("label", "class_id"))
    )
    split = (
        labelled.groupBy(F.struct("band").alias("key"))
        .agg(F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high")
        .select(F.col("key.band").alias("band"))
    )
    open_buckets = stored(labelled.join(split, "band"), "open-buckets")
    crowded = (F.col("members") > CROWD) | (F.col("held") > CROWD_SHINGLES)
    links = _links_in_small_buckets(open_buckets.where(~crowded), classes, sets, percent, fewest)
    crowd = stored(open_buckets.where(crowded).select("class_id", "label").distinct(), "crowd")
    if crowd.isEmpty():
        return links
    pairs = stored(pairs_by_rare_shingles(matching(sets, crowd, ["class_id"], "inner"), percent), "crowd-pairs")
    return links.unionByName(_confirmed(_surviving_pairs(pairs, classes, fewest), sets, percent))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` once ``links`` join some of their components: only those components are looked at again."""
    known = labels.select(F.col("node"), F.col("component"))
    ends = links.join(known.toDF("a", "of_a"), "a", "left").join(known.toDF("b", "of_b"), "b", "left")
    merged = linked_components(ends.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")), "a", "b")
    moved = known.join(merged.toDF("component", "new"), "component", "left")
    return moved.select("node", F.coalesce("new", "component").alias("component")).unionByName(merged)


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of near-duplicate texts.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns, per row:
    ``doc_id, n_shingles, component_id, kept, text_key``. ``component_id`` is the smallest
    ``doc_id`` reachable over links; ``kept`` says that the row is that document. ``text_key``
    tells rows with a repeated ``doc_id`` apart (``xxhash64(text)``).

    NULL, empty and blank texts have no shingles and link with nothing. A text of fewer than
    five words has one shingle, all its words. Rows without ``doc_id`` join the group of equal
    texts that have one and are dropped for them; with none, they are kept and have no
    ``component_id``. Repeated rows get equal results.
    """
    fewest = least_agreements(percent / 100)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(
        keyed.mapInArrow(
            _sign, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    classes = stored(
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key", "bands", "sketch", "n_shingles")).alias("first"))
        .select("set_key", F.col("first.doc_id").alias("class_id"), *(f"first.{c}" for c in ("text_key", "bands", "sketch", "n_shingles"))),
        "classes",
    )
    members = classes.select("class_id", "n_shingles", F.explode("bands").alias("band"))
    heads = (
        members.groupBy(F.struct("band").alias("key"))
        .agg(F.min("class_id").alias("head"), F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("held"))
        .where("members > 1")
        .select(F.col("key.band").alias("band"), "head", "members", "held")
    )
    buckets = stored(members.drop("n_shingles").join(heads, "band"), "buckets")
    candidates = buckets.where("class_id > head").select(F.col("head").alias("a"), F.col("class_id").alias("b")).distinct()

    compared = stored(
        buckets.select("class_id").distinct().join(classes, "class_id").select(F.col("class_id").alias("doc_id"), "text_key"),
        "compared",
    )
    sets = stored(
        matching(keyed, compared, ["doc_id", "text_key"]).mapInArrow(_shingles, "class_id long, shingles array<long>"),
        "shingles",
    )
    links = stored(_confirmed(_surviving_pairs(candidates, classes, fewest), sets, percent), "links")
    labels = linked_components(links, "a", "b")
    across = stored(_links_across_components(buckets, labels, classes, sets, percent, fewest), "more-links")
    if not across.isEmpty():
        labels = _joined(labels, across)

    groups = classes.select("set_key", "class_id").join(labels.toDF("class_id", "component"), "class_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "class_id"))
    return (
        signed.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .withColumn("component_id", component)
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
            "text_key",
        )
    )


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, its columns unchanged.

    Of rows that repeat a kept ``doc_id`` and its text, one stays.
    """
    found = stored(near_duplicates(docs, percent), "groups")
    dropped = stored(found.where("not kept").select("doc_id", "text_key").distinct(), "dropped")
    repeated = stored(
        found.where("kept and doc_id is not null").groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key"),
        "repeated",
    )
    own = docs.columns
    key = "_text_key"
    rest = matching(docs.withColumn(key, F.xxhash64("text")), dropped.toDF("doc_id", key), ["doc_id", key], "left_anti")
    if repeated.isEmpty():
        return rest.select(*own)
    repeated = repeated.toDF("doc_id", key)
    once = matching(rest, repeated, ["doc_id", key], "left_anti")
    again = matching(rest, repeated, ["doc_id", key]).dropDuplicates(["doc_id", key])
    return once.unionByName(again).select(*own)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(documents(spark, data_dir))
