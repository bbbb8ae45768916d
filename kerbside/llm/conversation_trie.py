"""Prefix trie of conversations, built as a burst trie.

A conversation is a path of turns from the root. All different paths start in one container below the
root. A container that holds too many is burst: the turns that all of its paths share become nodes, and
the paths move on to containers by their next turn. The remaining containers are dealt to tasks, sorted,
and swept into nodes in one pass each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import prepare, word_count, written
from kerbside.operators.joins import bounded_broadcast

# A turn in a path: 16 bytes of its digest and 4 bytes with the number of its words.
TURN_BYTES, DIGEST_BYTES = 20, 16
CONTAINER_PATHS = 4096
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path")


def _turn_code(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(word_count(text)), 8, "0"))


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order as one binary path.

    Turns go by ``turn``, null first, then by a digest. Null roles and texts count as empty; rows without
    ``conv_id`` form one conversation. ``members`` may name conversations that have no turns.
    """
    rows = turns.select("conv_id", F.struct("turn", _turn_code(F.col("role"), F.col("text")).alias("code")).alias("t"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.code", "")).alias("turns"))


def path_id(turns: str = "turns") -> Column:
    """Identity of a whole path."""
    return F.substring(F.sha2(turns, 256), 1, 32)


def _words(path: str, depth: str) -> str:
    """SQL for the number of words in the last turn of a path's first ``depth`` turns."""
    number = f"substring({path}, {TURN_BYTES} * {depth} - {TURN_BYTES - DIGEST_BYTES - 1}, {TURN_BYTES - DIGEST_BYTES})"
    return f"if({depth} = 0, 0L, cast(conv(hex({number}), 16, 10) as bigint))"


def _burst(paths: DataFrame, size: int) -> tuple[DataFrame, DataFrame | None]:
    """Containers of at most ``size`` paths, and the burst ones.

    Each round bursts every container that is too full. It passes over all turns that the container's
    paths share, so there are no more rounds than places at which crowded paths part.
    """
    head = F.sha2(F.substring("turns", F.lit(1), F.col("depth") * TURN_BYTES), 256)
    rows = paths.select("*", F.lit(0).alias("depth"), F.lit(None).cast(paths.schema["first"].dataType).alias("parent"),
                        F.array().cast("array<string>").alias("above"))
    small, burst = [], []
    while True:
        rows = written(rows.withColumn("head", head), "trie-containers")
        shared = (f"array_position(transform(sequence(1, cast(length(low) / {TURN_BYTES} as int) + 1), i -> "
                  f"i <= length(low) / {TURN_BYTES} and substring(low, 1, i * {TURN_BYTES}) = "
                  f"substring(high, 1, i * {TURN_BYTES})), false) - 1")
        full = written(
            rows.groupBy("head", "depth", "parent", "above")
            .agg(F.count("*").alias("paths"), F.sum("n").alias("n"), F.min("first").alias("first"),
                 F.min("turns").alias("low"), F.max("turns").alias("high"))
            .where(F.col("paths") > size).withColumn("last", F.expr(shared).cast("int")).drop("high", "paths"), "trie-burst")
        if full.isEmpty():
            small.append(rows)
            break
        burst.append(full)
        opened = bounded_broadcast(full.select("head", "last", F.col("first").alias("node")))
        small.append(rows.join(opened, "head", "left_anti"))
        # A path that ends at the burst node goes no further; the node keeps its identity.
        rows = rows.join(opened, "head").where(F.length("turns") > F.col("last") * TURN_BYTES).select(
            *paths.columns, (F.col("last") + 1).alias("depth"), F.col("node").alias("parent"),
            F.array_append("above", F.col("head")).alias("above"))

    def union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    return union(small), union(burst) if burst else None


class _Node:
    __slots__ = ("above", "children", "depth", "first", "leaves", "n", "path", "saved", "words")

    def __init__(self, depth: int, turns: bytes, above: _Node | None):
        self.depth, self.above = depth, above
        self.words = int.from_bytes(turns[depth * TURN_BYTES - 4:depth * TURN_BYTES]) if depth else 0
        self.n = self.children = self.leaves = self.saved = 0
        self.first = self.path = None

    def take(self, n: int, first) -> None:
        self.n += n
        if self.first is None or first is not None and first < self.first:
            self.first = first

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.words
        if self.above:
            self.above.take(self.n, self.first)
            self.above.children += 1
            self.above.leaves += self.leaves
            self.above.saved += self.saved


def sweep(rows: Iterator[tuple], depth: int) -> list[_Node]:
    """Nodes from ``depth`` down, the head first, of sorted (turns, n, first, path) that share their head."""
    nodes, open_nodes, before = [], [], b""
    for turns, n, first, path in rows:
        if not nodes:
            nodes.append(_Node(depth, turns, None))
            open_nodes.append(nodes[0])
        at, end = depth * TURN_BYTES, min(len(before), len(turns))
        while at < end and before[at:at + TURN_BYTES] == turns[at:at + TURN_BYTES]:
            at += TURN_BYTES
        while open_nodes[-1].depth > at // TURN_BYTES:
            open_nodes.pop().close()
        for d in range(open_nodes[-1].depth + 1, len(turns) // TURN_BYTES + 1):
            nodes.append(_Node(d, turns, open_nodes[-1]))
            open_nodes.append(nodes[-1])
        open_nodes[-1].take(n, first)
        open_nodes[-1].path = path
        before = turns
    while open_nodes:
        open_nodes.pop().close()
    return nodes


def _swept(containers: DataFrame) -> DataFrame:
    """Nodes of all containers; ``above`` names the burst containers over a container's head, else null."""
    kind = containers.schema["first"].dataType.simpleString()
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path", "above"]
    schema = (f"conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, path string, above array<string>")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        out, types = [], None
        for (_, depth, parent, above), group in groupby(rows, key=lambda r: (r[0], r[1], r[2], tuple(r[3]))):
            for i, v in enumerate(sweep((r[4:] for r in group), depth)):
                out.append((v.first, v.depth, v.above.first if v.above else parent, v.n, v.children, v.leaves,
                            v.saved, v.path, None if i else list(above)))
            if len(out) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow)], names)

    ids = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    arrow = [ids, pa.int64(), ids, *[pa.int64()] * 4, pa.string(), pa.list_(pa.string())]
    return (containers.select("head", "depth", "parent", "above", "turns", "n", "first", "path").repartition("head")
            .sortWithinPartitions("head", "turns").mapInArrow(nodes, schema))


def _burst_nodes(burst: DataFrame, heads: DataFrame) -> DataFrame:
    """Nodes of burst containers: the turns that their paths share, with the sums of all that lies below."""
    words = F.expr(f"transform(sequence(depth, last), d -> {_words('low', 'd')})")
    burst = burst.withColumn("words", words)
    shared = F.expr("aggregate(words, 0L, (a, w) -> a + w) * (n - 1)")
    parts = heads.select("above", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")).unionByName(
        burst.select("above", F.lit(0).cast("long").alias("leaves"), shared.alias("saved")))
    below = (parts.select(F.explode("above").alias("head"), F.element_at("above", -1).alias("parent"), "leaves", "saved")
             .groupBy("head").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
                                  F.count_if(F.col("head") == F.col("parent")).alias("children")))
    whole = F.length("low") == F.col("last") * TURN_BYTES
    node = burst.join(below, "head").select("*", F.posexplode("words").alias("i", "w"))
    bottom = F.col("depth") + F.col("i") == F.col("last")
    return node.select(
        F.col("first").alias("conv_id"), (F.col("depth") + F.col("i")).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("parent")).otherwise(F.col("first")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.when(bottom, F.col("children")).otherwise(F.lit(1)).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") + F.expr("aggregate(slice(words, i + 1, size(words)), 0L, (a, w) -> a + w) * (n - 1)")).alias("saved_tokens"),
        F.when(bottom & whole, path_id("low")).alias("path"))


def conversation_trie(paths: DataFrame, container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """One row per node of the trie of ``conversation_paths``; an empty table has none.

    A node is a sequence of first turns. ``conv_id`` is the smallest conversation that starts with it and,
    with ``depth``, its key; ``parent_conv_id`` is its parent's (null for the root). ``n_convs`` counts the
    conversations that start with it, ``n_children`` its children, ``n_leaves`` the childless nodes below it
    or itself. ``saved_tokens`` sums, over it and all below, the words that need no second reading when
    shared turns are read once. ``path`` is the ``path_id`` of the conversations that end there, or null.
    Conversations with the same turns count once each and take one place in a container.
    """
    prepare(paths.sparkSession)
    unlike = paths.groupBy("turns").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")).withColumn("path", path_id())
    containers, burst = _burst(unlike, container_paths)
    nodes = _swept(containers)
    if burst is None:
        return nodes.select(*NODE_COLUMNS)
    nodes = written(nodes, "trie-nodes")
    return nodes.select(*NODE_COLUMNS).unionByName(_burst_nodes(burst, nodes.where("above is not null")))
