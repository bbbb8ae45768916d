import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from kerbside.llm import exact_dedup, line_dedup, simhash
from kerbside.llm.common import keep_survivors
from kerbside.llm.components import component_of
from tests.llm.rows import documents, empty


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def groups_by_text(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r.text)].append(r.doc_id)
    return groups


def check_exact(spark, **settings):
    rows = documents(spark).collect()
    found = exact_dedup.exact_duplicates(documents(spark), **settings).collect()
    groups = groups_by_text(rows)
    want = sorted(((r.doc_id, max((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for r in rows for t in [lower(r.text)] for ids in [groups[t]]), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == want
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_match_plain_grouping(spark):
    check_exact(spark)


def test_exact_duplicates_of_many_small_blocks_with_tying_digests(spark):
    check_exact(spark, block_chars=50, digest=lambda block: F.pmod(F.xxhash64(block), F.lit(7)))


def test_survivors_are_one_row_per_text_with_all_columns(spark):
    docs = documents(spark)
    left = keep_survivors(docs, exact_dedup.exact_duplicates(docs))
    assert left.columns == docs.columns
    texts = [lower(r.text) for r in left.collect()]
    assert sorted(texts) == sorted(groups_by_text(docs.collect()))


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_NODES", 8)  # several levels of subtrees
    rows = documents(spark).collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    label = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    smallest = {c: min((r.doc_id for r, x in zip(rows, label) if x == c and r.doc_id is not None), default=None) for c in set(label)}
    want = sorted(((r.doc_id, p, smallest[c]) for r, p, c in zip(rows, prints, label)), key=str)
    found = simhash.near_duplicates(documents(spark))
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found.collect()), key=str) == want
    assert len(smallest) < len(set(prints))  # some differ and are linked
    left = keep_survivors(documents(spark), simhash.one_per_component(found))
    assert left.count() == len(smallest)


def check_links(spark, values):
    values = sorted(values)
    label = plain_components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint").repartition(3)
    root = {r.node: r.component for r in component_of(simhash.fingerprint_links(prints, len(values))).collect()}
    found = defaultdict(set), defaultdict(set)
    for v, c in zip(signed, label):
        found[0][c].add(v)
        found[1][root.get(v, v)].add(v)
    assert sorted(map(sorted, found[0].values())) == sorted(map(sorted, found[1].values()))
    return prints


def near(rng, centres, bits):
    return {c ^ sum(1 << int(b) for b in rng.choice(bits, rng.integers(1, 9), replace=False)) for c in centres for _ in range(12)}


def test_trie_join_of_dense_and_random_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_NODES", 64)
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 300).tolist()
    check_links(spark, {*values, *near(rng, values[:40], 64)})


def test_crowded_subtrees_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_NODES", 40)
    rng = np.random.default_rng(2)
    crowd = [(0x2F0F3C5A << 34) + v for v in rng.integers(0, 1 << 34, 250).tolist()]  # the first 30 bits are the same
    apart = rng.integers(0, 1 << 63, 60).tolist()
    values = {*crowd, *apart, *near(rng, crowd[:25], 34), *near(rng, apart[:5] + crowd[:5], 64)}
    prints = check_links(spark, values)
    subtrees = simhash.subtree_pairs(prints, len(values))
    assert len(subtrees) > 3
    for _, pairs in subtrees:
        assert pairs.groupBy("start", "low", "high").count().where(f"count > {2 * simhash.SUBTREE_NODES}").isEmpty()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(200, 300)] + [(7, 7), (300, 299)]
    found = {r.node: r.component for r in component_of(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(101, 181)}, **{i: 5 for i in range(200, 301)}}


def test_shared_lines_match_plain_counting(spark):
    menu = "\tHome | About \r"
    extra = [(500 + i, f"{menu}\nown {i}\n{menu.upper()}\n\n" + ("rare\n" if i < 9 else "") + "É") for i in range(10)]
    extra += [(600, menu + "\n" + menu), (601, "\n"), (3, "x\n" * 3000 + "É")]
    docs = documents(spark, extra)
    rows = docs.collect()
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    counts = defaultdict(int)
    for r in rows:
        for k in {key(line) for line in (r.text or "").split("\n")}:
            counts[k] += 1
    want = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        want.append((r.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.without_shared_lines(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert sum(w[2] for w in want) > 20


def test_empty_tables(spark):
    docs = empty(spark)
    for found in (exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs), line_dedup.without_shared_lines(docs)):
        assert found.count() == 0
