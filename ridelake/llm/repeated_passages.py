"""Removal of passages that an earlier document already holds, by super-k-mer partitioning.

A window is 50 consecutive words of one document. Each window belongs to the bucket of its
minimiser, the smallest hash among its 16-word runs. Consecutive windows with the same minimiser
travel to that bucket as one packed string, so each word is sent about four times, not fifty.
Inside a bucket, sorting the windows shows which are equal, and the smallest document of equal
windows owns them.

Only what can repeat is sent at all:

* of documents with the same words, only the first takes part; the others repeat it whole;
* a minimiser that one document alone has needs no bucket;
* equal strings are merged, with the smallest document that holds them, before they travel.

A bucket that still gets more than ``CROWDED`` different strings is divided by window instead:
each window becomes a bucket of its own, named by its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents, matching, stored
from ridelake.llm.words import one_blank, runs_of, sliced, utf8_texts, word_bounds, word_hashes

WINDOW = 50
#: Long enough that common phrases alone never make a bucket.
MINIMISER_WORDS = 16
CROWDED = 200

ROW = ["doc_id", "text_key"]


def window_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows that share a minimiser."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = runs_of(hashes, MINIMISER_WORDS)
    per_window = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - MINIMISER_WORDS + 1)
    at = per_window.argmin(axis=1) + np.arange(len(per_window))
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], first, np.diff(first, append=len(at))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        n_words, digests, keys, firsts, counts = [], [], [], [], []
        for text in utf8_texts(batch.column("text")):
            bounds = word_bounds(text)
            key, first, count = window_runs(word_hashes(text, *bounds))
            n_words.append(len(bounds[0]))
            digests.append(hashlib.sha256(one_blank(text, *bounds)).hexdigest())
            keys.append(key.view(np.int64)), firsts.append(first), counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(n_words, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(firsts, pa.list_(pa.int64())),
                pa.array(counts, pa.list_(pa.int64())),
            ],
            names=[*ROW, "n_words", "sha256", "key", "first", "windows"],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each listed run: the words of its windows, joined by one space."""
    for batch in sliced(batches):
        row, keys, firsts, packed = [], [], [], []
        for i, (text, runs) in enumerate(zip(utf8_texts(batch.column("text")), batch.column("runs").to_pylist(), strict=True)):
            starts, ends = word_bounds(text)
            words = one_blank(text, starts, ends)
            after = np.cumsum(ends - starts + 1)
            for run in runs:
                first, last = run["first"], run["first"] + run["windows"] + WINDOW - 2
                row.append(i), keys.append(run["key"]), firsts.append(first)
                packed.append(words[after[first - 1] if first else 0 : after[last] - 1])
        doc = batch.select(ROW).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*doc.columns, pa.array(keys, pa.int64()), pa.array(firsts, pa.int64()), pa.array(packed, pa.binary())],
            names=[*ROW, "key", "first", "packed"],
        )


def window_owners(strings: list[tuple[bytes, int]]) -> list[list[int]]:
    """For each packed string and its smallest document, the smallest document of every window.

    A string of fewer than 50 words is one window.
    """
    windows, owners = [], []
    for i, (packed, doc) in enumerate(strings):
        blanks = np.flatnonzero(np.frombuffer(packed, np.uint8) == 0x20)
        starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(packed)]
        count = max(1, len(starts) - WINDOW + 1)
        owners.append([doc] * count)
        if len(strings) > 1:
            windows += [(packed[starts[k] : ends[min(k + WINDOW, len(ends)) - 1]], doc, i, k) for k in range(count)]
    windows.sort()
    same, owner = None, 0
    for window, doc, i, k in windows:
        if window != same:
            same, owner = window, doc
        owners[i][k] = owner
    return owners


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket; a bucket has at most ``CROWDED`` of them."""

    def settled(bucket: list[tuple]) -> list[tuple]:
        owners = window_owners([(packed, low) for _, packed, low, _ in bucket])
        return [
            (key, hashlib.md5(packed).hexdigest(), own)
            for (key, packed, _, high), own in zip(bucket, owners, strict=True)
            if min(own) < high
        ]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        keys, digests, owners = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(digests, pa.string()), pa.array(owners, pa.list_(pa.int64()))],
            names=["key", "digest", "owners"],
        )

    bucket: list[tuple] = []
    for batch in batches:
        out: list[tuple] = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "packed", "low", "high")), strict=True):
            if bucket and bucket[0][0] != row[0]:
                out += settled(bucket)
                bucket = []
            bucket.append(row)
        yield table(out)
    if bucket:
        yield table(settled(bucket))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text once the listed windows are gone."""
    for batch in sliced(batches):
        removed, digests, kept_texts = [], [], []
        for text, repeats in zip(utf8_texts(batch.column("text")), batch.column("repeats").to_pylist(), strict=True):
            starts, ends = word_bounds(text)
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            at = np.array(repeats, dtype=np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW, -1)
            keep = np.cumsum(change[:-1]) == 0
            left = one_blank(text, starts[keep], ends[keep])
            removed.append(int((~keep).sum())), digests.append(hashlib.sha256(left).hexdigest()), kept_texts.append(left)
        yield pa.RecordBatch.from_arrays(
            [*batch.select(ROW).columns, pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(kept_texts, pa.binary())],
            names=[*ROW, "n_removed", "kept_sha256", "kept_words"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What stays of each text once words covered by an earlier document's window are gone.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns, per row:
    ``doc_id, n_words, n_removed, kept_sha256, kept_words, text_key``. A word goes if a
    50-word window that covers it also starts in a document with a smaller ``doc_id``; windows
    are judged on the input. ``kept_sha256`` is the digest of the kept words joined by one
    space. ``kept_words`` holds them where words went and some stayed; it is NULL where all
    stayed or all went. ``text_key`` tells rows with a repeated ``doc_id`` apart.

    NULL and empty texts have no words. Texts under 50 words have no window and stay whole. Rows
    without ``doc_id`` neither remove anything nor lose words. Repeated rows get equal results.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    scanned = stored(
        keyed.mapInArrow(
            _scan,
            "doc_id long, text_key long, n_words long, sha256 string, key array<long>, first array<long>, windows array<long>",
        ),
        "windows",
    )
    long_enough = scanned.where(f"doc_id is not null and n_words >= {WINDOW}")
    first_copy = (
        long_enough.groupBy(F.struct("sha256").alias("same")).agg(F.min("doc_id").alias("owner")).select("same.sha256", "owner")
    )
    copies = stored(
        long_enough.select(*ROW, "sha256").join(first_copy, "sha256").where("doc_id > owner").select(*ROW).distinct(), "copies"
    )
    runs = matching(long_enough, copies, ROW, "left_anti").select(*ROW, F.inline(F.arrays_zip("key", "first", "windows")))
    shared = (
        runs.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    )
    runs = matching(runs, stored(shared, "shared-minimisers"), ["key"])
    by_row = stored(runs.groupBy(*ROW).agg(F.collect_set(F.struct("key", "first", "windows")).alias("runs")), "shared-runs")
    texts = stored(matching(keyed, by_row.select(*ROW), ROW).join(by_row, ROW), "shared-texts")

    packed = stored(texts.mapInArrow(_pack, "doc_id long, text_key long, key long, first long, packed binary"), "packed")
    crowded = stored(
        packed.select("key", F.md5("packed").alias("digest")).distinct()
        .groupBy("key").count().where(F.col("count") > CROWDED).select("key"),
        "crowded",
    )
    words = F.split(F.col("packed").cast("string"), " ")
    single = (
        # Dealt out evenly first, as each string becomes many rows.
        matching(packed, crowded, ["key"]).repartition(*ROW, "first")
        .select(*ROW, "first", words.alias("words"))
        .select(*ROW, "first", "words", F.posexplode(F.sequence(F.lit(1), F.size("words") - WINDOW + 1)).alias("k", "at"))
        .select(*ROW, (F.col("first") + F.col("k")).alias("first"), F.md5(F.array_join(F.slice("words", F.col("at"), WINDOW), " ")).alias("window"))
        .select(*ROW, F.xxhash64("window").alias("key"), "first", F.col("window").cast("binary").alias("packed"))
    )
    pieces = matching(packed, crowded, ["key"], "left_anti").select(*ROW, "key", "first", "packed").unionByName(single)
    strings = pieces.groupBy("key", "packed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    owned = strings.repartition("key").sortWithinPartitions("key").mapInArrow(_own, "key long, digest string, owners array<long>")
    repeats = (
        pieces.select(*ROW, "key", "first", F.md5("packed").alias("digest"))
        .join(owned, ["key", "digest"])
        .select(*ROW, "first", F.filter(F.transform("owners", lambda o, k: F.when(o < F.col("doc_id"), k)), lambda k: k.isNotNull()).alias("at"))
        .where(F.size("at") > 0)
        .groupBy(*ROW)
        .agg(F.flatten(F.collect_list(F.transform("at", lambda k: k + F.col("first")))).alias("repeats"))
    )
    left = stored(
        texts.select(*ROW, "text").join(repeats, ROW)
        .mapInArrow(_cut, "doc_id long, text_key long, n_removed long, kept_sha256 string, kept_words binary")
        .unionByName(copies.select(*ROW, F.lit(None).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept_sha256"), F.lit(None).cast("binary").alias("kept_words")))
        .dropDuplicates(ROW),
        "left",
    )
    rows = scanned.select(*ROW, "n_words", "sha256")
    return (
        rows.join(left.withColumn("found", F.lit(True)), ROW, "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("found"), F.coalesce("n_removed", "n_words")).otherwise(F.lit(0)).cast("long").alias("n_removed"),
            F.when(F.col("found"), F.coalesce("kept_sha256", F.sha2(F.lit(""), 256))).otherwise(F.col("sha256")).alias("kept_sha256"),
            F.when(F.length("kept_words") > 0, F.col("kept_words").cast("string")).alias("kept_words"),
            "text_key",
        )
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")
