"""A verifiable list of the corpus: one Merkle tree per language under one root, with proofs on demand.

Every document is a leaf. The documents of a language are the leaves of one tree, in order of
``doc_id``; the tops of all trees are the leaves of the last tree, whose top is the root. Eight
neighbours have one parent. Whoever knows the root can check a single document with the
digests beside its path, without the rest of the corpus.

Only every third level is stored. To prove a document, the levels between are worked out again
from the 512 stored digests below the same stored node, and are let go of at once. So the tree
takes little more room than its leaves, and no row holds more than 512 digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.llm.shared import stored

#: Children of a node, as a power of two.
FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
#: Levels from one stored level to the next.
STEP = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in front; ``-`` stands for NULL.

    ``changed`` puts another column in the place of a field.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _digest_of(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _parents(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda k: _digest_of(F.slice(digests, k * FANOUT + 1, FANOUT)))


def _numbered(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Stored ``nodes`` with ``pos``, their place in their tree from 0, and ``n``, the tree's size.

    Sorted ranges number their own rows; what lies before a range in the same tree is added
    from one small row per range and tree.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    within = Window.partitionBy("tree")
    spans = (
        rows.groupBy("tree", part.alias("part"))
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("n", F.sum("rows").over(within))
        .withColumn("before", F.sum("rows").over(within.orderBy("part")) - F.col("rows"))
        .drop("rows")
    )
    return (
        rows.withColumn("part", part)
        .join(spans, ["tree", "part"])
        .withColumn("pos", F.col("at") - F.col("first") + F.col("before"))
        .drop("at", "part", "first", "before")
    )


def _levels(nodes: DataFrame, *carried: str) -> DataFrame:
    """One row per stored node above: the digests of its levels below, ``d0`` (stored) to ``d3``.

    A tree grows no further once a single node is left; its last levels are then equal.
    """
    up = nodes.groupBy("tree", F.shiftright("pos", STEP * FANOUT_BITS).alias("pos")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", *carried))).alias("nodes"), F.max("n").alias("n0")
    )
    up = up.withColumn("d0", F.col("nodes.digest"))
    for i in range(STEP):
        below, n = F.col(f"d{i}"), F.col(f"n{i}")
        up = up.withColumns({f"d{i + 1}": F.when(n > 1, _parents(below)).otherwise(below), f"n{i + 1}": F.ceil(n / FANOUT)})
    return up


def _steps(at: Column) -> Column:
    """The digests before and after the path of a row's node ``at``, for each level that is there."""
    steps = []
    for i in range(STEP):
        own = F.shiftright(at, i * FANOUT_BITS)
        place = own % FANOUT
        run = F.col(f"d{i}")
        beside = F.struct(
            F.array_join(F.slice(run, own - place + 1, place), "").alias("before"),
            F.array_join(F.slice(run, own + 2, FANOUT - 1 - place), "").alias("after"),
        )
        steps.append(F.when(F.col(f"n{i}") > 1, beside))
    return F.array_compact(F.array(*steps))


def _proven(fields: list[str]) -> Column:
    """Each of a row's nodes with its proof: its own steps, then those of the node above."""
    return F.transform(
        "nodes", lambda node, at: F.struct(*(node[c].alias(c) for c in fields), F.concat(_steps(at), F.col("proof")).alias("proof"))
    )


@dataclass
class Forest:
    """Stored levels of one or more trees, leaves first; ``tops`` has a ``digest`` per ``tree``."""

    levels: list[DataFrame]

    @property
    def tops(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def proofs(self, tops: DataFrame, carried: list[str]) -> DataFrame:
        """A row per leaf: ``tree``, ``digest``, the ``carried`` columns, those of ``tops``, and ``proof``.

        ``tops`` has a row per tree with the ``proof`` of its top, which ends each leaf's proof.
        """
        given = [c for c in tops.columns if c not in ("tree", "proof")]
        above = tops.withColumn("pos", F.lit(0).cast("long"))
        for nodes in reversed(self.levels[:-1]):
            own = carried if nodes is self.levels[0] else []
            above = _levels(nodes, *own).join(above, ["tree", "pos"]).select("tree", *given, F.inline(_proven(["pos", "digest", *own])))
        return above


def grow(nodes: DataFrame, order: list[str], name: str) -> Forest:
    """Trees over rows ``tree, digest``, their leaves sorted by ``order``; other columns stay with the leaves."""
    levels = [stored(_numbered(nodes, order, f"{name}-order"), f"{name}-leaves")]
    while True:
        top = _levels(levels[-1]).select("tree", "pos", F.element_at(f"d{STEP}", 1).alias("digest"), F.col(f"n{STEP}").alias("n"))
        levels.append(stored(top, f"{name}-level"))
        if not levels[-1].where("n > 1").limit(1).count():
            return Forest(levels)


def prove_documents(docs: DataFrame, *carried: str) -> DataFrame:
    """The manifest of ``docs`` with a proof per document.

    ``docs`` has the columns of ``FIELDS``; those named in ``carried`` are passed on. Returns, per
    row, ``doc_id, leaf, subroot, root, proof`` and the carried columns: digest of the document, of
    its language's tree and of the corpus, and an array of ``before, after``: the joined digests
    on both sides of the path, level by level up to the root.

    NULLs are part of a leaf like any value, and rows without ``lang`` have a tree of their own,
    the first. Rows that share a ``doc_id`` lie side by side, ordered by their digests; repeated
    rows are leaves of their own. An empty corpus has no rows.
    """
    # Texts are read once; from here on only digests travel. "=" keeps NULL apart from every name.
    leaves = stored(
        docs.select(
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
            leaf_digest().alias("digest"),
            F.struct("doc_id", *carried).alias("row"),
        ),
        "document-digests",
    )
    languages = grow(leaves.withColumn("doc_id", F.col("row.doc_id")), ["doc_id", "digest"], "languages")
    tops = languages.tops.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("language"))
    corpus = grow(tops, ["language"], "corpus")
    root = corpus.tops.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    subroots = corpus.proofs(root, ["language"]).select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return languages.proofs(subroots, ["row"]).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *(F.col("row")[c].alias(c) for c in carried)
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def check_delivery(docs: DataFrame) -> DataFrame:
    """Check ``delivered``, the text of each document as it arrived, against the manifest of ``docs``.

    Returns, per row: ``doc_id, leaf, subroot, root``; ``proof_sha256``, the digest of the proof's
    digests; ``folded_root``, to which the delivered text leads; and ``verified``, whether that is
    the root.
    """
    proven = prove_documents(docs.withColumn("found", leaf_digest(text=F.col("delivered"))), "found")
    beside = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", _digest_of(beside).alias("proof_sha256"), fold(F.col("found"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
