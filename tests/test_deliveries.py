"""Envelope files of any size: a stream of records, strict JSON, quarantine, and landing again."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from kerbside.sources.files import land_with_quarantine
from kerbside.sources.json_stream import EnvelopeReader

# Made up for the test: texts and whether they are exactly one JSON document.
DOCUMENTS = {
    '{"a": 1}': True, '{"a": 1}\n': True, "null": True, "[1, 2]": True, '{"a": [1, {"b": 2}], "a": 3}': True, "1e400": True,
    '{"a": 1} ]': False, '{"a": 1}] x': False, '{"a": 1}} x': False, '{"a": 1}, {"b": 2}': False, '{"a": 1}, "b": 2': False,
    "": False, " ": False, '{"a": NaN}': False, "{'a': 1}": False, '{"a": 1': False, '{"a": "x\ny"}': False, "01": False,
    '{"sensordata": [{"v": 1}, {"v": ': False, '{"sensordata": [{"v": 1}, {"v" 2}]}': False,
}


def read_in_pieces(text):
    reader, found = EnvelopeReader(), []
    *pieces, last = text.split("}")
    for piece in pieces:
        found += reader.read(piece + "}")
    found += reader.read(last, last=True)
    return [json.loads(t) for array, _, t in found if array == reader.array], reader.error


def random_value(rng, depth=0):
    kind = rng.randrange(8 if depth < 3 else 5)
    if kind < 5:
        return [None, True, rng.random() * 10 ** rng.randrange(-9, 20), rng.randrange(10**6), rng.choice(["a}b", '"q\\', "}{][,:", "é\n\t", ""])][kind]
    if kind < 7:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {rng.choice(["sensordata", "a", "}", "b"]): random_value(rng, depth + 1) for _ in range(rng.randrange(4))}


def test_stream_reader_agrees_with_a_whole_parser():
    rng = random.Random(2)
    for _ in range(4000):
        keys = rng.sample(["meta", "sensordata", "x"], rng.randrange(4))
        text = json.dumps({k: [random_value(rng, 1) for _ in range(rng.randrange(5))] for k in keys}, indent=rng.choice([None, 1]))
        at = rng.randrange(len(text) + 1)
        text = rng.choice([text, text, text[:at], text + rng.choice(["]", "}", " x", ",1", " "]), text[:at] + rng.choice('{}[]",:1') + text[at:]])
        records, error = read_in_pieces(text)
        try:
            expected = json.loads(text)
        except ValueError:
            assert error
            continue
        assert error is None
        expected = expected.get("sensordata") if isinstance(expected, dict) else None
        assert records == (expected if isinstance(expected, list) else [])


@pytest.fixture()
def delivery(scratch):
    """Made-up files: one of over 300 MB in a single line, a truncated one, one without records, one with a text behind it."""
    os.makedirs(f"{scratch}/raw/gw")

    def write(name, parts):
        with open(f"{scratch}/raw/gw/{name}.json", "w", encoding="utf-8") as file:
            file.writelines(parts)

    wide = "}," + "x" * 9998
    write("large", ('{"sensordata": [', *(f'{"," * (i > 0)}{{"counter": {i}, "locationName": "ö{wide}"}}' for i in range(31_000)), "]}"))
    write("cut", '{"sensordata": [{"counter": 1}, {"counter": 2}')
    write("brace-missing", '{"sensordata": [{"counter": 1}]')
    write("followed", '{"sensordata": [{"counter": 1}]} ]')
    write("without", '{"other": [{"counter": 1}]}\n')
    write("odd", '{"meta": {"a": [1}, "sensordata": []}'.replace("[1}", "[1]}") + "\n")
    write("mixed", '{"sensordata": [1, {"counter": 1.50, "zoneId": "", "type": null}, "x"], "n": {"m": 1}}')
    return f"{scratch}/raw"


def test_files_land_in_order_whatever_their_size(spark, delivery, scratch):
    assert os.path.getsize(f"{delivery}/gw/large.json") > 300_000_000
    records, quarantine = land_with_quarantine(spark, delivery, f"{scratch}/landed")
    assert {r.source_file for r in quarantine.collect()} == {"gw/cut.json", "gw/brace-missing.json", "gw/followed.json"}
    large = records.where("source_file = 'gw/large.json'")
    assert large.agg(F.count("*"), F.count_if(F.col("pos") == F.col("counter").cast("long")), F.min(F.length("locationName"))).first() == (
        31_000, 31_000, 10_001)
    others = records.where("source_file != 'gw/large.json'").orderBy("pos").collect()
    assert [(r.source_file, r.pos, r.counter, r.zoneId, r.type) for r in others] == [
        ("gw/mixed.json", 0, None, None, None), ("gw/mixed.json", 1, "1.50", "", None), ("gw/mixed.json", 2, None, None, None)]
    with open(f"{delivery}/gw/new.json", "w", encoding="utf-8") as file:
        file.write('{"sensordata": [{"counter": 9}]}')
    again, bad = land_with_quarantine(spark, delivery, f"{scratch}/landed")
    assert again.count() == 31_004 and bad.count() == 3
