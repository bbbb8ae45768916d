"""Conversation repair and the prefix trie against brute force, on conversations made up for the tests."""

import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from kerbside.llm.conversation_repair import INSERT, NEXT, BlockTables, edits, repaired_conversations
from kerbside.llm.conversation_trie import conversation_paths, conversation_trie, path_id

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, cost int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cheapest(symbols):
    """Least (cost, audit) by trying every edit."""
    @lru_cache(None)
    def rest(at, last, inserted):
        options = [(0, "")] if at == len(symbols) and last in (0, 3) else []
        if at < len(symbols):
            options += [(c + rest(at + 1, to, 0)[0], letter + rest(at + 1, to, 0)[1]) for letter, c, to in edits(int(symbols[at]), last)]
        if inserted < 3:
            cost, letters = rest(at, NEXT[last], inserted + 1)
            options.append((cost + INSERT, "I" + letters))
        return min(options, default=(10**6, ""))

    return rest(0, 0, 0)


@pytest.fixture(scope="module")
def conversations(spark):
    """Made-up turns: shared openings, copies, nulls, repeated rows, shared turn numbers, blank and very long texts."""
    rng = random.Random(3)
    said = ["Yes.", "No", "", " \n", None, "What is it?", "It is so. ", "word " * 30_000 + "."]
    rows = []
    for c in [*range(40), None]:
        roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randrange(1, 5)
        rows += [(c, t if t != 5 else None, rng.choice([r, r, r, "user", "tool", None]), rng.choice(said[:7 + (c == 3)]))
                 for t, r in enumerate(roles)]
    rows += [(c, t, r, "The same.") for c in (50, 51, 52) for t, r in ((0, "user"), (1, "assistant"))]
    rows += rows[:9] + [(7, 1, "user", "another turn one")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)


def in_order(conversations):
    found = defaultdict(list)
    for r in conversations.collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: sorted(turns) for c, turns in found.items()}


@pytest.mark.parametrize("block", [1, 3, 4])
def test_block_tables_find_the_cheapest_edits(block):
    rng, tables = random.Random(block), BlockTables(block)
    for _ in range(1500):
        symbols = "".join(rng.choice(("012345678", "1212126708")[rng.randrange(2)]) for _ in range(rng.randrange(13)))
        assert tables.repair(symbols) == cheapest(symbols)


def test_repair_equals_brute_force(conversations):
    audits, turns = repaired_conversations(conversations)
    repaired = defaultdict(list)
    for r in turns.orderBy("conv_id", "position").collect():
        repaired[r.conv_id].append((r.role, r.text))
    audits = {r.conv_id: r for r in audits.collect()}
    expected = in_order(conversations)
    assert audits.keys() == expected.keys()
    for conv, rows in expected.items():
        seen, symbols, faults = set(), "", [0, 0, 0]
        for _, _, role, text in rows:
            words = "".join(WORD.findall(text))
            fault = 0 if not words else 1 if (role, text) in seen else 2 if words[-1] not in ".!?" else None
            seen.add((role, text))
            symbols += "8" if fault in (0, 1) else str({"s": 0, "u": 1, "a": 2}.get(role[:1], 3) + 4 * (fault == 2))
            if fault is not None:
                faults[fault] += 1
        cost, audit = cheapest(symbols)
        result, left = [], list(rows)
        for letter in audit:
            role = "assistant" if result and result[-1][0][0] == "u" else "user"
            turn = None if letter == "I" else left.pop(0)[2:]
            if letter != "D":
                result.append(turn if letter == "K" else (role, turn[1] if turn else ""))
        numbers = {t for known, t, _, _ in rows if known}
        got = audits[conv]
        assert [got.blank, got.duplicate, got.truncated] == faults and (got.cost, got.audit) == (cost, audit)
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert repaired[conv] == result
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in result))


@pytest.mark.parametrize("container_paths", [1, 3, 1000])
def test_trie_equals_brute_force(spark, conversations, container_paths):
    rows = conversations.where("conv_id is not null").dropDuplicates(["conv_id", "turn"]).persist()
    members = spark.createDataFrame([(c,) for c in [*in_order(rows), 900]], "conv_id bigint")  # 900 has no turns
    paths = conversation_paths(rows, members)
    names = {r.conv_id: r.path for r in paths.select("conv_id", path_id().alias("path")).collect()}
    turns = {c: tuple(t[2:] for t in found) for c, found in in_order(rows).items()} | {900: ()}
    nodes, children = defaultdict(list), defaultdict(set)
    for c, path in turns.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(c)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, found in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children.get(path)
            saved[path[:depth]] += (len(found) - 1) * len(WORD.findall(path[-1][1])) if path else 0
    expected = {(min(found), len(path), min(nodes[path[:-1]]) if path else None, len(found), len(children.get(path, ())), leaves[path],
                 saved[path], next((names[c] for c in found if turns[c] == path), None)) for path, found in nodes.items()}
    got = [tuple(r) for r in conversation_trie(paths, container_paths).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_empty_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(conversation_paths(none)).count() == 0
    assert [t.count() for t in repaired_conversations(none)] == [0, 0]
