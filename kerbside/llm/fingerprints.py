"""Fingerprints of texts that add up: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph gives a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors
modulo a power of two. So the order of paragraphs does not matter, and a paragraph is put in or taken
out by adding or subtracting its vector, without reading the rest of the text again.

A paragraph's vector is itself the sum of random +1 and -1 lanes, drawn by hashes of the paragraph as a
whole and of its pairs of neighbouring words. Lanes of two sums therefore also tell how alike two texts are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import DOCUMENT_KEY, document_key

# Four lanes of 12 bits share a number, which is kept modulo 2 ** 48.
LANE_BITS, LANES = 12, 4
MODULUS = 1 << (LANE_BITS * LANES)
ONES = sum(1 << (LANE_BITS * i) for i in range(LANES))
HASHES = 2
WIDTH = HASHES * LANE_BITS


def _pairs(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per paragraph with its first word, and per word with the next one; ``_start`` marks a text's first row."""
    paragraphs = texts.select(*keys, F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("_p", "_paragraph"))
    words = paragraphs.select(*keys, "_p", F.concat(F.array("_paragraph"), F.split("_paragraph", r"[\x20\x09-\x0D]+", -1)).alias("_w"))
    both = F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", F.lit(2), F.size("_w")).alias("b"))
    return words.select(*keys, "_p", F.posexplode(both).alias("_i", "_pair")).select(
        *keys, ((F.col("_p") == 0) & (F.col("_i") == 0)).alias("_start"), F.col("_pair.a").alias("_a"), F.col("_pair.b").alias("_b"))


def multiset_hashes(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (array of numbers below ``MODULUS``) of every ``text``; null counts as empty.

    Rows with equal keys must have equal texts and give one row. Texts with other paragraphs differ but
    for a chance of about 2 ** -128. Paragraphs end at a line feed; every character counts.
    """
    hashes = [F.xxhash64("_a", "_b"), F.xxhash64(F.lit(1), "_a", "_b")]
    rows = _pairs(texts, keys).select(*keys, "_start", *[h.alias(f"_h{i}") for i, h in enumerate(hashes)])
    ones = [F.sum(F.shiftright(f"_h{i}", s).bitwiseAND(F.lit(ONES))).alias(f"_s{i * LANE_BITS + s}")
            for i in range(HASHES) for s in range(LANE_BITS)]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.count_if("_start").alias("_repeats"), *ones)
    # Each hash bit counts as +1 or -1. Rows that repeat a text add the same again, so they divide out.
    return sums.select(*keys, F.array(*[
        F.expr(f"pmod(2 * (_s{i} div _repeats) - (_n div _repeats) * {ONES}L, {MODULUS}L)") for i in range(WIDTH)]).alias("fingerprint"))


def plus(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of ``a`` and ``b`` together."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(MODULUS)))


def minus(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def nothing() -> Column:
    """Fingerprint of no paragraph at all (an empty text has one, which is empty)."""
    return F.array_repeat(F.lit(0).cast("long"), WIDTH)


def _lanes(number: Column) -> list[Column]:
    half = 1 << (LANE_BITS - 1)
    shifted = F.pmod(number + F.lit(half * ONES), F.lit(MODULUS))
    return [F.shiftright(shifted, LANE_BITS * i).bitwiseAND(F.lit(2 * half - 1)) - F.lit(half) for i in range(LANES)]


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are, from 0 to 1 (equal fingerprints): the shared part of their word pairs.

    An estimate whose standard error is about 0.1 for unlike texts and less for like ones. It holds for texts
    whose lanes stay below 2048, that is for hundreds of thousands of different word pairs.
    """
    def products(x: Column, y: Column) -> Column:
        x, y = _lanes(x), _lanes(y)
        return F.struct(reduce(Column.__add__, [p * q for p, q in zip(x, y)]).alias("xy"),
                        reduce(Column.__add__, [p * p + q * q for p, q in zip(x, y)]).alias("squares"))

    parts = F.zip_with(a, b, products)
    def total(name: str) -> Column:
        return F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s + p[name])

    share = F.coalesce(F.try_divide(2.0 * total("xy"), total("squares")), F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(share, F.lit(1.0))))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as Base64 text."""
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), LANE_BITS * LANES // 4, "0")), "")))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, the document key and ``fingerprint`` of every document.

    Rows that repeat an id and its text give one row; an id used for several texts gives one per text. A null
    text counts as empty. An empty table gives an empty table.
    """
    a, b = DOCUMENT_KEY
    texts = docs.select(*document_key(docs["doc_id"], docs["text"]), docs["text"].alias("text"))
    return multiset_hashes(texts, [a, b]).select(F.col(a).alias("doc_id"), a, b, "fingerprint")
