"""Additive fingerprints against plain multisets of paragraphs."""

import re
from collections import Counter

from pyspark.sql import functions as F

from kerbside.llm.fingerprints import document_fingerprints, likeness, minus, multiset_hashes, nothing, plus
from tests.llm.rows import documents, empty

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def features(text):
    found = Counter()
    for paragraph in text.split("\n"):
        words = [paragraph, *SPACE.split(paragraph)]
        found.update(zip(words, [*words[1:], None]))
    return found


def test_equal_exactly_for_equal_paragraphs(spark):
    docs = documents(spark, [(900, "first line\nsecond line\n\nthird"), (901, "third\n\nsecond line\nfirst line"),
                             (902, "first line\nsecond line\nthird"), (903, "first  line\nsecond line\n\nthird"), (904, "a b\na b"), (905, "a b")])
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    found = document_fingerprints(docs).join(
        docs.select(F.xxhash64("text").alias("_text_hash"), F.coalesce("text", F.lit("")).alias("text")).distinct(), "_text_hash").collect()
    assert len(found) == len({(r.doc_id, r.text) for r in docs.collect()}) and {(r.doc_id, r.text) for r in found} == texts
    groups = {}
    for r in found:
        groups.setdefault(tuple(r.fingerprint), set()).add(tuple(sorted(r.text.split("\n"))))
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len({tuple(sorted(text.split("\n"))) for _, text in texts})


def test_paragraphs_are_put_in_and_taken_out(spark):
    rows = [("all", "one two\nthree four five\none two\nsix"), ("rest", "one two\nsix"), ("cut", "one two\nthree four five")]
    found = {r.name: r.fingerprint for r in multiset_hashes(spark.createDataFrame(rows, "name string, text string"), ["name"]).collect()}
    one = spark.createDataFrame([(found["all"], found["rest"], found["cut"])], "a array<bigint>, r array<bigint>, c array<bigint>")
    a, r, c = F.col("a"), F.col("r"), F.col("c")
    assert one.select(plus(r, c) == a, minus(a, c) == r, minus(a, a) == nothing(), plus(a, nothing()) == a).first() == (True,) * 4


def test_likeness_estimates_shared_word_pairs(spark):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base[:keep] + [f"other{keep}x{i}" for i in range(400 - keep)]) for keep in range(0, 401, 20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    sums = multiset_hashes(rows, ["n"])
    whole = sums.where(f"n = {len(texts) - 1}").select(F.col("fingerprint").alias("whole"))
    got = {r.n: r.near for r in sums.join(F.broadcast(whole)).select("n", likeness(F.col("fingerprint"), F.col("whole")).alias("near")).collect()}
    target = features(texts[-1])
    for n, text in enumerate(texts):
        mine = features(text)
        exact = 2 * sum(v * target[k] for k, v in mine.items()) / (sum(v * v for v in mine.values()) + sum(v * v for v in target.values()))
        assert abs(got[n] - exact) < 0.3
    assert got[len(texts) - 1] == 1.0


def test_no_documents(spark):
    assert document_fingerprints(empty(spark)).count() == 0
