"""Repair of conversation structure by the cheapest edits, found with block tables (the Four Russians' method).

A repaired conversation is empty, or a system turn that may be missing and then user and assistant in turn.
Keeping a turn is free, giving it another role costs 1, deleting it 2, inserting an empty one 5; a truncated
turn that stays costs 5 more. Turns that are blank or repeat an earlier one have to go.

What the rest of a conversation costs depends only on which role came last. Such cost vectors, less their
minimum, are few. So the step over every block of turns from every vector is worked out once; conversations
are read from their end in whole blocks by lookup, and then traced from their start, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import WORD, prepare, written

INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
BLOCK = 4
# What came last: nothing, a system turn, a user turn, an assistant turn. The first and the last may end a conversation.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)      # the role to give or insert
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A turn's symbol: place of its role's initial in "sua" (3: another one), 4 more if truncated; 8: has to go.
SYMBOLS, MUST_GO = 9, 8


def edits(symbol: int, last: int) -> Iterator[tuple[str, int, int]]:
    """The edits that use up one turn: letter, cost, and what comes last afterwards."""
    yield "D", DELETE, last
    if symbol != MUST_GO:
        more = TRUNCATED * (symbol >= 4)
        kept = FOLLOWS["sua"[symbol % 4]][last] if symbol % 4 < 3 else None
        if kept is not None:
            yield "K", more, kept
        yield "R", more + REROLE, NEXT[last]


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[last]]) for last, c in enumerate(costs)]
    return tuple(costs)


END = _with_insertions([0, 1000, 1000, 0])


class BlockTables:
    """Steps between normalised cost vectors, by turn and by block of turns, and the edits they stand for."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        self.vectors, number = [END], {END: 0}
        step, cost = [], []
        for vector in self.vectors:  # grows while it is read
            step.append([])
            cost.append([])
            for symbol in range(SYMBOLS):
                before = _with_insertions([min(c + vector[to] for _, c, to in edits(symbol, last)) for last in range(4)])
                least = min(before)
                normal = tuple(c - least for c in before)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                step[-1].append(number[normal])
                cost[-1].append(least)
        self.step, self.cost = step, cost
        steps, costs = np.array(step), np.array(cost)
        to, total = np.arange(len(step))[:, None], np.zeros((len(step), 1), int)
        for _ in range(block):  # one more turn in front of the block
            total = (total[:, None, :] + costs[to].transpose(0, 2, 1)).reshape(len(step), -1)
            to = steps[to].transpose(0, 2, 1).reshape(len(step), -1)
        self.block_step, self.block_cost = to.tolist(), total.tolist()
        self.choices = [[[self._choice(v, s, last) for last in range(4)] for s in range(SYMBOLS)] for v in range(len(step))]

    def _choice(self, after: int, symbol: int, last: int) -> tuple[str, int]:
        """The edits up to and with those of one turn whose letters come first among the cheapest, and the new last role."""
        vector, letters = self.vectors[after], ""
        while True:
            before = self.vectors[self.step[after][symbol]][last] + self.cost[after][symbol]
            best = {letter: to for letter, c, to in edits(symbol, last) if c + vector[to] == before}
            inserted = self.vectors[self.step[after][symbol]][NEXT[last]] + self.cost[after][symbol]
            if inserted + INSERT == before:
                best["I"] = NEXT[last]
            letter = min(best)
            letters, last = letters + letter, best[letter]
            if letter != "I":
                return letters, last

    def repair(self, symbols: str) -> tuple[int, str]:
        """Least cost for a conversation, given as digits, and the letters of its edits; of ties the first in ASCII order."""
        at, vector, cost, ends = len(symbols), 0, 0, []
        while at:
            size = self.block if at >= self.block else 1
            ends.append((at, size, vector))
            if size == 1:
                s = int(symbols[at - 1])
                cost, vector = cost + self.cost[vector][s], self.step[vector][s]
            else:
                block = int(symbols[at - size:at], SYMBOLS)
                cost, vector = cost + self.block_cost[vector][block], self.block_step[vector][block]
            at -= size
        cost += self.vectors[vector][NOTHING]
        letters, last = [], NOTHING
        for at, size, vector in reversed(ends):
            after = [vector]  # the vectors inside the block, from its end
            turns = [int(s) for s in symbols[at - size:at]]
            for s in turns[:0:-1]:
                after.append(self.step[after[-1]][s])
            for s in turns:
                chosen, last = self.choices[after.pop()][s][last]
                letters.append(chosen)
        letters.append({NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[last])
        return cost, "".join(letters)


def repaired_roles(symbols: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Per turn of the result its place in the original (None: inserted) and its new role (None: as it was)."""
    out, at, last = [], 0, NOTHING
    for letter in audit:
        if letter == "K":
            out.append((at, None))
            last = int(symbols[at]) % 4 + 1
        elif letter != "D":
            last = NEXT[last]
            out.append((None if letter == "I" else at, ROLES[last]))
        at += letter != "I"
    return out


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def _initial(role: Column) -> Column:
    return F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)


def _symbol(role: Column, text: Column) -> Column:
    whole = F.rlike(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    return F.when(~F.rlike(text, F.lit(WORD)), MUST_GO).otherwise(_initial(role) + F.when(whole, 0).otherwise(4))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "picks"]
    types = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))]
    for batch in batches:
        rows = []
        for symbols, initials, said in zip(*(batch.column(c).to_pylist() for c in ("symbols", "initials", "said"))):
            seen, marked, blank, duplicate = set(), [], 0, 0
            for symbol, turn in zip(symbols, said):
                if symbol == str(MUST_GO):
                    blank += 1
                elif turn in seen:
                    duplicate += 1
                    symbol = str(MUST_GO)
                seen.add(turn)
                marked.append(symbol)
            marked = "".join(marked)
            truncated = sum(s in "4567" for s in marked)
            illegal = sum(a + b not in ("01", "12", "21") for a, b in zip(initials, initials[1:]))
            cost, audit = tables().repair(marked)
            picks = [{"place": p, "role": r} for p, r in repaired_roles(marked, audit)]
            rows.append((blank, duplicate, truncated, illegal, cost, audit, picks))
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), batch.column("keys"), *[pa.array(c, t) for c, t in zip(columns, types)]],
            ["conv_id", "gaps", "keys", *names])


def repaired_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the turns of the repaired ones.

    The first table has one row per ``conv_id``: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns (each counts for its first fault), ``illegal`` neighbours by
    role, ``cost``, and ``audit``, the edits' initials (Keep, Rerole, Delete, Insert). The second has ``conv_id``,
    ``position``, ``role`` and ``text``.

    Turns go by ``turn``, null first, then by role and text. Null roles and texts count as empty, so such a text is
    blank. Rows without ``conv_id`` form one conversation. Texts stay spread over the cluster: only a short record
    of each turn is brought together by conversation.
    """
    prepare(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "said", F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 32))
    key = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.coalesce(F.col("turn").cast("string"), F.lit("-")), "said")
    turns = turns.withColumn("key", key)
    record = F.struct("turn", "role", F.left("text", F.lit(40)).alias("start"), "said", "key",
                      _symbol(F.col("role"), F.col("text")).cast("string").alias("symbol"), _initial(F.col("role")).cast("string").alias("initial"))
    numbered = F.array_distinct(F.filter("t.turn", lambda x: x.isNotNull()))
    records = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(record)).alias("t")).select(
        "conv_id", F.coalesce(F.array_max(numbered) - F.array_min(numbered) + 1 - F.size(numbered), F.lit(0)).cast("long").alias("gaps"),
        F.col("t.key").alias("keys"), F.array_join("t.symbol", "").alias("symbols"), F.array_join("t.initial", "").alias("initials"),
        F.col("t.said").alias("said"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    audits = written(records.mapInArrow(_audits, (
        f"conv_id {kind}, gaps long, keys array<string>, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, picks array<struct<place: int, role: string>>")), "conversation-audits")
    picks = audits.select("conv_id", "keys", F.posexplode("picks").alias("position", "pick")).select(
        "conv_id", "position", F.col("pick.role").alias("new_role"), F.expr("keys[pick.place]").alias("key"))
    # Turns that repeat a kept one have the same key: one of them stays.
    stay = picks.where("key is not null").join(turns.select("key", "role", "text"), "key").dropDuplicates(["key"])
    repaired = stay.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        picks.where("key is null").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text")))
    return audits.drop("keys", "picks"), repaired
