from collections import defaultdict

import numpy as np
import pytest

from kerbside.llm import mixing, quality, sharding, toxicity
from kerbside.llm.samples import labelled_sample
from tests.llm.rows import documents, empty, prose


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, target, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: 2.0 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in free) for s in order}
        above = {s for s in free if target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_comes_near_targets(spark):
    extra = [(1000 + i, "word " * (1 + i * 7 % 60)) for i in range(900)]
    docs = documents(spark, extra)
    found = mixing.mixed_copies(docs, mixing.word_count(docs["text"])).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == len((r.doc.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += r.size * r.copies
    want = plain_targets(sizes)
    assert len(found) == docs.count() and len(want) == 5
    for r in found:
        assert r.source_size == sizes[r.doc.source] and abs(r.target - want[r.doc.source]) < 1e-6 * sum(sizes.values())
    largest = max(r.size for r in found)
    assert all(abs(taken[s] - want[s]) <= largest for s in want)
    mixed = mixing.mix_sources(docs)
    again = mixing.mix_sources(documents(spark, extra).repartition(3))
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    assert mixed.count() == sum(r.copies for r in found)


def test_shards_are_near_equal_and_numbered_without_gaps(spark):
    extra = [(1000 + i, "copy of one heavy text " * 40) for i in range(400)] + [(2000 + i, "t" * (i % 90)) for i in range(3000)]
    docs = documents(spark, extra)
    found = sharding.sharded(docs.where("length(text) < 10000 or text is null"), shards=4).collect()
    load, places = defaultdict(int), defaultdict(list)
    for r in found:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert set(load) == {0, 1, 2, 3} and max(load.values()) < 1.05 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_new_shard_takes_slots_only_into_itself():
    sizes = {s: 10 + s % 7 for s in range(1000)}
    before = sharding.balanced_map(sizes, 4, 1000)
    after = sharding.rebalanced(before, sizes, 5)
    assert all(after[s] in (before[s], 4) for s in before)
    load = [sum(sizes[s] for s in after if after[s] == shard) for shard in range(5)]
    assert max(load) < 1.05 * min(load)


def test_copies_of_few_texts_fill_all_shards(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('text ', id % 3) text")
    load = [r["sum(size)"] for r in sharding.sharded(docs, 4).groupBy("shard").sum("size").collect()]
    assert len(load) == 4 and max(load) < 1.05 * min(load)


def test_small_groups_stay_whole_beside_a_heavy_text(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 2 = 0, 'the hot text', concat('group ', id div 8)) text")
    found = sharding.sharded(docs, 4, slots=64).join(docs, "doc_id").groupBy("text").agg({"shard": "collect_set", "size": "sum"}).collect()
    shards = {r.text: len(r["collect_set(shard)"]) for r in found}
    assert shards.pop("the hot text") == 4 and set(shards.values()) == {1} and len(shards) == 500


def test_grown_corpus_keeps_its_shards(spark, scratch):
    def run(rows, shards):
        docs = spark.range(rows).selectExpr("id doc_id", "repeat(cast(id as string), if(id < 6000, cast(1 + id % 50 as int), 700)) text")
        found = sharding.sharded(docs, shards, 512, f"{scratch}/map").collect()
        load = defaultdict(int)
        for r in found:
            load[r.shard] += r.size
        assert len(load) == shards and max(load.values()) < 1.05 * min(load.values())
        return {r.doc_id: r.shard for r in found}, {r.map_version for r in found}

    first, again, grown, wider = run(6000, 4), run(6000, 4), run(6040, 4), run(6040, 5)
    assert again == first and first[1] == {1} and grown[1] == {2} and wider[1] == {3}
    assert sum(grown[0][d] != shard for d, shard in first[0].items()) < 0.1 * len(first[0])
    assert sum(wider[0][d] != shard for d, shard in grown[0].items()) < 0.25 * len(grown[0])


def plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)})


def test_base_counts():
    text = "a b c a b c d\n\nÉ#é a%\n \nx y\nx y\nx y"
    words = text.split()
    assert quality.base_counts(text.encode()) == (len(words), sum(map(len, words)), 2, 2, plain_repeats(words))
    for words in (["o"] * 9, "a b a b a b c d e a b a".split(), ["a", "b"]):
        assert quality.base_counts(" ".join(words).encode())[4] == plain_repeats(words)


def labelled(spark, column, bad):
    """Made-up clean texts and texts that ``bad`` spoils, with labels; every fifth has none."""
    import random
    rng = random.Random(2)
    rows = [(i, prose(rng, 80), i % 3 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, bad(t) if b else t) for i, t, b in rows], "doc_id bigint, text string")
    good = int(column == "quality")
    labels = [(i, int(b != good)) for i, _, b in rows if i % 5]
    return docs, spark.createDataFrame(labels + [(9999, None), (None, 1)], f"doc_id bigint, {column} int"), {i: b for i, _, b in rows}


def test_quality_on_held_out_documents(spark):
    docs, labels, bad = labelled(spark, "quality", lambda t: " ".join(w + "$$" for w in t.split()))
    model = quality.train_quality(docs, labels)
    found = quality.quality_of(docs, model).where("doc_id % 5 = 0").collect()
    assert np.mean([r.kept != bad[r.doc_id] for r in found]) > 0.97
    rows = documents(spark)
    judged = quality.quality_of(rows, model)
    left = quality.good_documents(rows, model)
    assert left.columns == rows.columns and judged.count() == rows.count() and left.count() == judged.where("kept").count()
    assert judged.where("n_words < 50 and (kept or not base_failed)").count() == 0


def test_toxicity_on_held_out_documents_and_their_sentences(spark):
    spoil = lambda t: t[:200] + ". Such a Blockhead indeed. " + t[200:]
    docs, labels, toxic = labelled(spark, "toxic", spoil)
    model = toxicity.train_toxicity(docs, labels)
    found = toxicity.toxicity_of(docs, model).where("doc_id % 5 = 0").join(docs, "doc_id").collect()
    assert np.mean([(r.predicted == 1) == toxic[r.doc_id] for r in found]) > 0.97
    marked = [r.text[s.start:s.end] for r in found if toxic[r.doc_id] for s in r.sentences]
    assert marked and all("Blockhead" in m for m in marked)
    scores = toxicity.toxicity_of(documents(spark), model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores) and len(scores) == documents(spark).count()


def test_length_alone_makes_no_text_toxic():
    import random
    rng = random.Random(4)
    clean = [". ".join("the " + prose(rng, 7) for _ in range(9)) for _ in range(400)]
    model = toxicity.fit([t + ". You blockhead." if i % 2 else t for i, t in enumerate(clean)], [i % 2 for i in range(400)])
    weights = toxicity.WordWeights(model)
    book = ". ".join("the " + prose(rng, 3) for _ in range(100_000)) + "."
    for text in (book, "3.14 " * 100_000, "." * 100_000):
        assert toxicity.sentence_scores(text, weights) == (pytest.approx(0, abs=0.1), [])
    score, offending = toxicity.sentence_scores(book + " You blockhead.", weights)
    assert score >= 0.5 and len(offending) == 1


def test_missing_labels_and_empty_tables(spark):
    docs, none = documents(spark), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.train_quality(docs, none) is None
    assert quality.quality_of(docs, None).where("kept = base_failed").count() == 0
    assert toxicity.toxicity_of(docs, toxicity.train_toxicity(docs, none)).where("predicted = 1").count() == 0
    nothing = empty(spark)
    assert quality.quality_of(nothing, None).count() == toxicity.toxicity_of(nothing, {}).count() == 0
    assert mixing.mix_sources(nothing).count() == sharding.sharded(nothing).count() == 0


def test_samples_skip_long_texts_before_they_are_drawn_and_stay_bounded(spark):
    rows = [(i, "x" * (500 if i % 4 else 20) + str(i)) for i in range(200)] + [(4, "x" * 20 + "4")] * 50
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i // 4 % 2) for i in range(200)], "doc_id bigint, toxic int")
    texts, known, sizes = labelled_sample(docs, labels, "toxic", 20, 100)
    assert sizes == {0: 100, 1: 100} and known.count(0) == known.count(1) == 20
    assert len(set(texts)) == 40 and max(map(len, texts)) < 100
    assert labelled_sample(docs.repartition(7), labels, "toxic", 20, 100)[0] == texts
    few = labelled_sample(docs, labels, "toxic", 20, 100, sampled_chars=400)[0]
    assert 10 <= len(few) and sum(map(len, few)) <= 400
