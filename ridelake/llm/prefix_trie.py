"""The prefix trie of all conversations: which openings they share, and the tokens that sharing saves.

1. Each turn becomes a 16-byte key, and equal conversations become one sequence of keys that
   knows its members (``sequences``).
2. Sequences are dealt out by their first turns. An opening with more turns below it than one
   shard may hold is split at twice the depth, again and again, so a popular first turn is
   spread over many shards (``dealt``).
3. Each shard numbers its distinct turns densely and packs its sequences into a double-array
   trie. One walk over the trie gives every node and the sums of its subtree (``shard_nodes``).
4. Nodes above the depth at which a shard was split off may lie in several shards. Their parts
   are merged, and the sums below them are passed up in steps that double in length
   (``merged``), so a shared opening of 1,000 turns takes ten steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of distinct conversations that a shard may hold before it is split.
SHARD_TURNS = 50_000
#: Conversation ids that differ in this many low bits only travel as one text.
ID_BLOCK_BITS = 12
ROOT_KEY = bytes(16)

_NODE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
        # Of nodes that other shards may hold too, and for the parent's key also of their children.
        ("shared", pa.bool_()),
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("words", pa.int64()),
        ("above", pa.list_(pa.binary())),
    ]
)
_NODE_SQL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, shared boolean, key binary, parent_key binary, words long, above array<binary>"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class DoubleArray:
    """A trie over dense symbols in two arrays.

    The child of node ``s`` by symbol ``c`` is node ``base[s] + c``, if ``check`` names ``s`` there.
    ``order`` lists the nodes, parents first; node 0 is the root.
    """

    FREE = -1

    def __init__(self, sequences: list[list[int]]):
        """``sequences`` are distinct and sorted."""
        self.base, self.check, self.order = [0], [0], [0]
        self._next = [1]
        waiting = [(0, 0, len(sequences), 0)]
        while waiting:
            node, first, last, depth = waiting.pop()
            first += first < last and len(sequences[first]) == depth
            if first == last:
                continue
            starts = [i for i in range(first, last) if i == first or sequences[i][depth] != sequences[i - 1][depth]]
            symbols = [sequences[i][depth] for i in starts]
            self.base[node] = base = self._place(symbols)
            for symbol, a, b in zip(symbols, starts, [*starts[1:], last], strict=True):
                self.check[base + symbol] = node
                self._next[base + symbol] = base + symbol + 1
                self.order.append(base + symbol)
                waiting.append((base + symbol, a, b, depth + 1))

    def _free_from(self, at: int) -> int:
        """The first free place at or behind ``at``; taken runs are skipped, and remembered as skipped."""
        seen = []
        while True:
            self._grow(at)
            if self._next[at] == at:
                break
            seen.append(at)
            at = self._next[at]
        for i in seen:
            self._next[i] = at
        return at

    def _grow(self, upto: int) -> None:
        for i in range(len(self.check), upto + 1):
            self.base.append(0), self.check.append(self.FREE), self._next.append(i)

    def _place(self, symbols: list[int]) -> int:
        """The lowest base at which every symbol has a free place. A base may be negative."""
        at = self._free_from(1)
        while True:
            base = at - symbols[0]
            self._grow(base + symbols[-1])
            if all(self.check[base + c] == self.FREE for c in symbols):
                return base
            at = self._free_from(at + 1)

    def walk(self, symbols: list[int]) -> Iterator[int]:
        """The nodes of a sequence, the root first; ends early where the trie does."""
        node = 0
        yield node
        for symbol in symbols:
            child = self.base[node] + symbol
            if not 0 < child < len(self.check) or self.check[child] != node:
                return
            yield child
            node = child


def _part_key(above: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(above + turn, digest_size=16).digest()


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Every node of one shard's trie.

    ``shard`` has a row per distinct sequence: ``keys, words, n_convs, conv_id, ends_sha256, cut``.
    Nodes at least ``cut`` turns deep are complete. Higher ones are ``shared``: their counts and
    sums cover only this shard, and only what lies in complete nodes below them.
    """
    shard = shard.combine_chunks()
    flat = shard["keys"].combine_chunks().flatten()
    turns = flat.dictionary_encode()
    dense, bounds = turns.indices.to_pylist(), [0]
    for n in shard["keys"].combine_chunks().value_lengths().to_pylist():
        bounds.append(bounds[-1] + n)
    rows = sorted((dense[a:b], i) for i, (a, b) in enumerate(zip(bounds, bounds[1:])))
    trie = DoubleArray([symbols for symbols, _ in rows])
    size = len(trie.check)
    convs, least, words, depths, shared, ends = [0] * size, [0] * size, [0] * size, [0] * size, [False] * size, [None] * size
    symbol_of = [0] * size
    columns = {c: shard[c].to_pylist() for c in ("words", "n_convs", "conv_id", "ends_sha256", "cut")}
    for symbols, i in rows:
        conv_id, n, cut, counts = columns["conv_id"][i], columns["n_convs"][i], columns["cut"][i], columns["words"][i]
        for depth, node in enumerate(trie.walk(symbols)):
            least[node] = min(least[node], conv_id) if convs[node] else conv_id
            convs[node] += n
            depths[node] = depth
            shared[node] |= depth < cut
            if depth:
                words[node], symbol_of[node] = counts[depth - 1], symbols[depth - 1]
        ends[node] = columns["ends_sha256"][i]

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in reversed(trie.order):
        if shared[node]:
            continue
        leaves[node] += not children[node]
        saved[node] += (convs[node] - 1) * words[node]
        if node:
            up = trie.check[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    names, above = {0: ROOT_KEY}, {0: []}
    values = turns.dictionary.to_pylist()
    found = []
    for node in trie.order:
        up = trie.check[node]
        if shared[node] and node:
            names[node] = _part_key(names[up], values[symbol_of[node]])
            # Ancestors 1, 2, 4, ... turns up: each is twice as far up as the one before.
            higher, steps = up, []
            while higher is not None:
                steps.append(higher)
                far = above[higher]
                higher = far[len(steps) - 1] if len(far) >= len(steps) else None
            above[node] = steps
        inner = node and not shared[up]
        counted = (least[node], depths[node], least[up] if inner else None, convs[node], children[node], leaves[node], saved[node], ends[node])
        linked = (shared[node], names[node] if shared[node] else None, names[up] if node and not inner else None, words[node])
        found.append((*counted, *linked, [names[a] for a in above[node]] if shared[node] else None))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _NODE, strict=True)], schema=_NODE)


def turn_keys(turns: DataFrame) -> DataFrame:
    """``role`` and ``text`` replaced by ``key``, 16 bytes that stand for both, and ``words``, those of the text.

    NULL counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.withColumns(
        {
            "key": F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))),
            "words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        }
    ).drop("role", "text")


def _ends(members: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: digest of the members' ids, ascending, with commas between them.

    Ids travel in blocks. A task reads the blocks of one sequence in order and keeps no more than
    the state of the digest, however many members there are.
    """
    blocks = members.groupBy("sequence", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequence, state = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if sequence == open_sequence:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((open_sequence, state.hexdigest()))
                open_sequence, state = sequence, hashlib.sha256(ids.encode())
            yield _pairs(done)
        if state:
            yield _pairs([(open_sequence, state.hexdigest())])

    ordered = blocks.repartition("sequence").sortWithinPartitions("sequence", "block")
    return ordered.select("sequence", "ids").mapInArrow(digest, "sequence binary, ends_sha256 string")


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["sequence", "ends_sha256"]
    )


def sequences(turns: DataFrame) -> DataFrame:
    """One row per distinct conversation: its ``keys`` and ``words``, ``n_convs``, the smallest ``conv_id``, ``ends_sha256``."""
    whole = stored(
        turn_keys(turns).where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "key", "words")))).alias("turns"))
        .select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.words").alias("words"))
        .withColumn("sequence", F.unhex(F.md5(F.array_join(F.transform("keys", F.hex), "").cast("binary")))),
        "conversations",
    )
    members = whole.select("sequence", "conv_id")
    known = members.groupBy("sequence").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    return whole.join(known.drop("sequence"), "conv_id").join(_ends(members), "sequence").drop("sequence")


def dealt(distinct: DataFrame, most: int) -> DataFrame:
    """Add ``shard`` and ``cut``: sequences of one shard and the depth from which its nodes are its own.

    Sequences with equal first ``cut`` turns always share a shard.
    """
    turns = F.size("keys") + 1
    total = distinct.agg(F.sum(turns)).first()[0] or 0
    if total <= most:
        return distinct.withColumns({"shard": F.lit(0).cast("long"), "cut": F.lit(0)})
    shard = F.pmod(F.xxhash64("opening", "cut"), F.lit(1 + 2 * total // most))
    crowded, cut, done = distinct, 1, None
    while not crowded.isEmpty():
        opened = crowded.withColumn("opening", F.xxhash64(F.slice("keys", 1, cut)))
        sizes = opened.groupBy("opening").agg(F.sum(turns).alias("turns"), F.count(F.lit(1)).alias("n"))
        split = sizes.select("opening", ((F.col("turns") > most) & (F.col("n") > 1)).alias("split"))
        opened = stored(opened.join(split, "opening").withColumn("cut", F.lit(cut)), "openings")
        settled = opened.where("not split").withColumn("shard", shard).drop("opening", "split")
        done = settled if done is None else done.unionByName(settled)
        crowded, cut = opened.where("split").drop("opening", "split", "cut"), 2 * cut
    return done


def merged(nodes: DataFrame) -> DataFrame:
    """Nodes that several shards may hold, with the sums of everything below them; keyed by ``key``."""
    whole = nodes.where("shared").groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_key", "words", "ends_sha256", "above")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    whole = stored(whole, "shared-nodes")
    below = whole.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    found = whole.join(below, "key", "left").withColumns(
        {
            "n_children": children,
            "n_leaves": F.col("n_leaves") + F.when(children == 0, 1).otherwise(0),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
        }
    ).drop("more")
    deepest = whole.agg(F.max("depth")).first()[0] or 0
    for step in range(deepest.bit_length()):
        # So far each node knows the sums of the 2**step levels from itself down.
        found = stored(found, "shared-sums")
        up = found.where(F.size("above") > step).groupBy(F.get("above", F.lit(step)).alias("key"))
        sums = up.agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        found = found.join(sums, "key", "left").withColumns(
            {
                "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
            }
        ).drop("leaves", "saved")
    return found


def prefix_nodes(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every node of the prefix trie of conversations.

    ``turns`` needs ``conv_id`` (long), ``place`` (long), ``role`` and ``text``; other columns are
    ignored. A conversation is its turns by ascending ``place``; a row without ``place`` only says
    that the conversation exists. NULL roles and texts are empty, turns with equal places follow
    the order of their keys, repeated rows are turns of their own, and rows without ``conv_id`` are
    left out. Without any conversation there is no node, otherwise at least the root.

    A node stands for the first ``depth`` turns of its members. Returns, per node: ``conv_id``, its
    smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes at or below it; ``saved_tokens``, summed at and below it: the words
    of a node's last turn for each member but one; ``ends_sha256``, the digest of the comma-joined ids
    of the members that end there.

    A task holds the keys of one conversation, about 40 bytes a turn, and one shard.
    """
    distinct = stored(sequences(turns), "sequences")
    nodes = stored(dealt(distinct, shard_turns).groupBy("shard").applyInArrow(shard_nodes, _NODE_SQL), "trie-nodes")
    upper = stored(merged(nodes), "merged-nodes")
    rest = nodes.where("not shared").unionByName(upper.withColumns({"shared": F.lit(True), "parent_conv_id": F.lit(None).cast("long")}))
    # Grouping by a struct hides the result's partitioning, so that Spark may split a parent with many children.
    parents = (
        upper.groupBy(F.struct("key").alias("node")).agg(F.min("conv_id").alias("above_conv_id"))
        .select(F.col("node.key").alias("parent_key"), "above_conv_id")
    )
    known = rest.where("parent_key is null").withColumn("above_conv_id", F.lit(None).cast("long"))
    all_nodes = known.unionByName(rest.where("parent_key is not null").join(parents, "parent_key"))
    nothing = F.sha2(F.lit(""), 256)
    return all_nodes.withColumns(
        {"parent_conv_id": F.coalesce("parent_conv_id", "above_conv_id"), "ends_sha256": F.coalesce("ends_sha256", nothing)}
    ).select(*RESULT)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of each conversation, numbered from 1 by ``turn``, NULL first.

    Where ``turn`` is equal, the role decides and then the text.
    """
    order = [F.asc_nulls_first("turn"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return conversations.select("conv_id", place.cast("long").alias("place"), "role", "text")
