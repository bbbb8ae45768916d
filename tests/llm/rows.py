"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int, size string, name string, digest string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pines quarry ridge stone".split()


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, extra=()):
    """60 random texts, exact and near copies, repeated rows, nulls, white space, ties and one long text.

    The last four columns clash with names that operators use.
    """
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 90)) for _ in range(60)]
    long = prose(rng, 6000)
    texts += [texts[3], texts[3].upper(), texts[5], long, long, long[:-1] + "x", None, "", "  \n\t ", "one", "ONE", "Éé one", "éÉ one"]
    near = texts[10].split() + prose(rng, 300).split()
    texts += [" ".join(near), " ".join([*near[:-1], "changed"]), " ".join(near[1:])]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[4]), (None, None), (7, "another text of a used id")]
    rows += list(extra)
    sources = ["b", None, "a", "ü", ""]
    return spark.createDataFrame(
        [(i, t, None, sources[n % 3 if n % 2 else n % 5], None, 1, "x", None, "d") for n, (i, t) in enumerate(rows)], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
