"""Near-duplicates by SimHash: fingerprints of word shingles, joined through a binary trie.

Fingerprints that differ in few bits are found by walking a binary trie against itself: a pair
of nodes carries the number of bits in which their paths differ and is dropped as soon as that
exceeds its budget. A sorted array is the trie: a node is a range of it.

The first bits of the walk decide which pairs of subtrees meet, so Spark deals those pairs out and
each task walks on below them. To keep early pairs few, the walk is repeated from each third of
the fingerprint: of ``k`` differing bits at most ``k // 3`` lie in one of the thirds, and the walk
that starts there allows no more than these until it has left that third.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import DOCUMENT_KEY, document_key, written
from kerbside.llm.components import component_of
from kerbside.operators.joins import bounded_broadcast

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

STARTS = (0, 21, 42, 64)       # the thirds of a fingerprint
SUBTREE_NODES = 1 << 15        # fingerprints below a node where a task takes over
DEEPER_BITS = 3                # bits by which crowded subtrees are dealt out again
FRONTIER = 1 << 20             # node pairs held at once
HASHED_AT_ONCE = 1 << 16       # shingles of a long text


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer words than a shingle is
    one shingle. A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - span], ends[span:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHED_AT_ONCE):
        part = slice(i, i + HASHED_AT_ONCE)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist())],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Document key, ``doc_id`` and ``fingerprint`` (BIGINT, the 64 bits as they are) of every row."""
    rows = docs.select("doc_id", *document_key(docs["doc_id"], docs["text"]), "text")
    kept = rows.drop("text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(prints.view(np.int64))], [*batch.schema.names[:-1], "fingerprint"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", fingerprint bigint"
    return rows.mapInArrow(compute, schema)


def _lowest_reachable(size: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest node that each of ``size`` nodes reaches over the links ``a``-``b``."""
    label = np.arange(size) if label is None else label.copy()
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def linked(a: np.ndarray, b: np.ndarray | None, depth: int, third: int, max_bits: int) -> np.ndarray:
    """Components among sorted fingerprints below one pair of trie nodes.

    ``a`` and ``b`` (None: the node meets itself) hold distinct values that agree within each array
    in the first ``depth`` bits; ``third`` bits allow ``max_bits // 3`` differences only. Returns the
    index, in ``a`` then ``b``, of the smallest member that each fingerprint reaches.
    """
    n, alone = len(a), b is None
    values = a if alone else np.concatenate((a, b))
    early = max_bits // (len(STARTS) - 1)
    apart = 0 if alone else int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(64 - depth))) if depth else 0
    # Neighbours in the sorted order join first: in a dense group that leaves few pairs to walk.
    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    label = _lowest_reachable(len(values), near, near + 1)
    ones: dict[int, np.ndarray] = {}
    todo = [(depth, *(np.array([x]) for x in ((0, n, 0, n, 0) if alone else (0, n, n, len(values), apart))))]
    while todo:
        depth, la, ha, lb, hb, bits = todo.pop()
        if len(la) > FRONTIER:
            half = len(la) // 2
            todo += [(depth, *(x[part] for x in (la, ha, lb, hb, bits))) for part in (slice(half), slice(half, None))]
            continue
        changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        joined = (label[la] == label[lb]) & (changes[ha - 1] == changes[la]) & (changes[hb - 1] == changes[lb])
        single = (ha - la == 1) & (hb - lb == 1) & ~joined
        x, y = la[single], lb[single]
        close = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        if close.any():
            label = _lowest_reachable(len(values), x[close], y[close], label)
        open_ = ~joined & ~single
        la, ha, lb, hb, bits = (x[open_] for x in (la, ha, lb, hb, bits))
        if not len(la):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        count = ones[depth]
        ma, mb = ha - (count[ha] - count[la]), hb - (count[hb] - count[lb])
        itself = (la == lb) & (ha == hb)
        other = ~itself  # a node that meets itself meets its halves in one order only
        children = [(la, ma, lb, mb, bits), (ma, ha, mb, hb, bits), (la, ma, mb, hb, bits + 1),
                    tuple(x[other] for x in (ma, ha, lb, mb, bits + 1))]
        la, ha, lb, hb, bits = (np.concatenate(x) for x in zip(*children))
        depth += 1
        fits = (ha > la) & (hb > lb) & (bits <= (early if depth <= third else max_bits))
        todo.append((depth, *(x[fits] for x in (la, ha, lb, hb, bits))))
    return label


def _meeting_below(pairs: DataFrame, depth: int, deeper: int, max_bits: int) -> DataFrame:
    """Go down from pairs of trie nodes at ``depth`` to the pairs below them at ``deeper``.

    A row is a fingerprint (``turned``) in one of the two nodes ``low`` and ``high``, given by their paths
    from ``start``. Pairs whose paths differ in too many bits are dropped.
    """
    step, allowed = deeper - depth, max_bits // (len(STARTS) - 1) if deeper <= STARTS[1] else max_bits
    masks = [sum(1 << i for i in bits) for n in range(min(step, allowed) + 1) for bits in combinations(range(step), n)]
    node = F.shiftrightunsigned("turned", 64 - deeper) if deeper else F.lit(0).cast("long")
    apart = F.shiftleft(F.col("low").bitwiseXOR(F.col("high")), step).bitwiseXOR(F.col("mask"))
    return (pairs.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
            .select("start", "turned", node.alias("node"), apart.alias("apart")).where(F.bit_count("apart") <= allowed)
            .withColumn("other", F.col("node").bitwiseXOR(F.col("apart")))
            .select("start", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"), "turned"))


def subtree_pairs(prints: DataFrame, count: int, max_bits: int = MAX_BITS) -> list[tuple[int, DataFrame]]:
    """Pairs of subtrees for tasks to walk, as (depth, rows of ``start``, ``low``, ``high``, ``turned``).

    The depth follows from the ``count`` of fingerprints. Where they crowd below a few nodes, as those of
    pages from one template do, the crowded pairs are dealt out again by their next bits, until none has more
    than two full subtrees.
    """
    turned = F.array(*[F.struct(F.lit(s).alias("start"), (F.shiftleft("fingerprint", s).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - s)) if s else F.col("fingerprint")).alias("turned")) for s in STARTS[:-1]])
    root = F.lit(0).cast("long")
    depth = min(STARTS[1], max(0, (max(count, 1) // SUBTREE_NODES).bit_length()))
    pairs = _meeting_below(prints.select(F.explode(turned).alias("t")).select("t.*", root.alias("low"), root.alias("high")),
                           0, depth, max_bits)
    key, found = ["start", "low", "high"], []
    while True:
        in_low = F.shiftrightunsigned("turned", 64 - depth) == F.col("low") if depth else F.lit(True)
        crowded = written(
            pairs.groupBy(*key).agg(F.count("*").alias("n"), F.count_if(in_low).alias("n_low"))
            .where(F.col("n") > 2 * SUBTREE_NODES), "crowded-subtrees")
        if crowded.isEmpty():
            return [*found, (depth, pairs)]
        crowded = bounded_broadcast(crowded)
        found.append((depth, pairs.join(crowded, key, "left_anti")))
        # A node without a partner has nothing to meet.
        meeting = crowded.where("low = high or n_low between 1 and n - 1")
        deeper = min(depth + DEEPER_BITS, STARTS[1] if depth < STARTS[1] else 63)
        pairs = written(_meeting_below(pairs.join(meeting.select(*key), key, "left_semi"), depth, deeper, max_bits), "subtree-pairs")
        depth = deeper


def _walked(pairs: DataFrame, depth: int, max_bits: int) -> DataFrame:
    def walk(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        start, low, high = (k.as_py() for k in key)
        values = np.sort(table.column("turned").to_numpy().view(np.uint64))
        third = next(e - s for s, e in zip(STARTS, STARTS[1:]) if s == start)
        cut = len(values) if low == high else int(np.searchsorted(values, np.uint64(high << (64 - depth))))
        if low != high and cut in (0, len(values)):
            label = np.arange(len(values))
        else:
            label = linked(values[:cut], None if low == high else values[cut:], depth, third, max_bits)
        child = np.flatnonzero(label != np.arange(len(values)))
        back = lambda x: (x if not start else (x >> np.uint64(start)) | (x << np.uint64(64 - start))).view(np.int64)
        return pa.table({"a": back(values[child]), "b": back(values[label[child]])})

    return pairs.groupBy("start", "low", "high").applyInArrow(walk, "a bigint, b bigint")


def fingerprint_links(prints: DataFrame, count: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct ``fingerprint`` values as far as differences of up
    to ``max_bits`` bits do. Each task returns a tree per group it finds, not all pairs."""
    return reduce(DataFrame.unionByName, (_walked(pairs, depth, max_bits) for depth, pairs in subtree_pairs(prints, count, max_bits)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of up to ``max_bits`` bits.

    One row per row of ``docs``: document key, ``doc_id``, ``fingerprint``, ``root`` (one fingerprint
    of the component) and ``component_id``, the smallest ``doc_id`` reachable (null only where a whole
    component has none). Texts without words
    share fingerprint 0 and link like any other. Equal fingerprints are joined once, however many
    documents have them.
    """
    rows = written(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = written(fingerprint_links(prints, prints.count(), max_bits), "near-links")
    roots = component_of(links)
    labelled = written(prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "components")
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = written(labelled.join(smallest, "root").select("fingerprint", "root", "component_id"), "component-ids")
    return rows.join(components, "fingerprint")


def one_per_component(found: DataFrame) -> DataFrame:
    """Choose a row of each component of ``near_duplicates``: document key and ``kept``.

    The row with the component's smallest ``doc_id`` stays; where several have it, or none has an
    id, the one whose text hashes lowest.
    """
    a, b = DOCUMENT_KEY
    first = written(found.groupBy("root").agg(
        F.min(F.struct(F.col(a).isNull(), F.col(a), F.col(b))).alias("first")), "first-of-components")
    return found.select(a, b, "root").join(first, "root").select(
        a, b, (F.col(a).eqNullSafe(F.col(f"first.{a}")) & (F.col(b) == F.col(f"first.{b}"))).alias("kept"))
