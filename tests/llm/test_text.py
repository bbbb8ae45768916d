import gzip
import itertools
import os
import random
import time

import pytest

from kerbside.llm import licenses, tokens, warc
from tests.llm.rows import documents, empty

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_tokens_match_sentencepiece_and_decode_to_the_text(spark):
    odd = ["a  b", "   x ", "x\n\n  y\t z", "日本語 🎉 ñ", "</s> <unk> <0x41>", "a" + " " * 50 + "b", "\x00", "ﬁ é", " "]
    docs = documents(spark, [(100 + i, t) for i, t in enumerate(odd)])
    found = tokens.tokenized(docs, MODEL).collect()
    assert len(found) == docs.count() and all(r.round_trip and r.parity and r.n_tokens == len(r.token_ids) for r in found)
    original = tokens.SentencePieceProcessor(model_file=MODEL)
    assert all(r.token_ids == original.encode(r.decoded) for r in found)
    assert tokens.tokenized(empty(spark), MODEL).count() == 0


def test_batches_do_not_change_results(monkeypatch):
    """Texts are encoded alike singly and together, and decode as both libraries decode them; ``▁`` gives a space."""
    monkeypatch.setattr(tokens, "BATCH_CHARS", 30)
    with open(MODEL, "rb") as file:
        encoder = tokens.Encoder(file.read())
    texts = ["one two three", "two ▁ four", "one two", "five ▁ six", "", "two three one ▁", "é🎉 日本\n\u0301x" * 20, "<0x41> </s>"]
    for text, (ids, decoded, parity) in zip(texts, encoder.encode_batch(texts), strict=True):
        assert parity and list(ids) == encoder.original.encode(text) == list(next(encoder.encode_batch([text]))[0])
        assert decoded == encoder.original.decode(ids.tolist()) == encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_unigram_model():
    """A tiny model made up for the test: no bytes, no dummy space, pieces scored singly."""
    proto = tokens.sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in (("<unk>", 0, 2), ("▁", -3, 1), ("a", -2, 1), ("b", -2, 1), ("ab", -1, 1), ("▁a", -2.5, 1)):
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = tokens.UNIGRAM
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    encoder = tokens.Encoder(proto.SerializeToString())
    for text in ("ab", "ab ab", " a ba", "aab  b"):
        ids, decoded, parity = next(encoder.encode_batch([text]))
        assert parity and list(ids) == encoder.original.encode(text) and decoded == text


def test_licences_are_found_with_their_place(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    changed = "Permission is hereby granted, free of cost, to any person obtaining one copy of this software and " \
              "associated documentation files (the \"Software\"), to deal in the Software without any restriction, including " \
              "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell " \
              "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the " \
              "following conditions: The above copyright notice and this permission notice shall be included in all copies."
    texts = [(900, f"before it\n{notice}\nafter"), (901, f"x {notice} y {notice}"), (902, changed),
             (903, "licensed under the old oak"), (904, "RELEASED under the  MIT license")]
    found = {r.doc_id: r.licenses for r in licenses.licenses_in(documents(spark, texts)).where("doc_id > 100").collect()}
    assert [m.license for m in found[900]] == ["GPL-3.0"] and found[900][0].coverage == 1
    assert texts[0][1][found[900][0].start:found[900][0].end] == notice[:-1]
    assert len(found[901]) == 2 and not found[903]
    assert [m.license for m in found[902]] == ["MIT"] and 0.8 < found[902][0].coverage < 1
    assert [m.license for m in found[904]] == ["MIT"]
    assert licenses.licenses_in(empty(spark)).count() == 0


def test_notices_with_missing_or_changed_words_are_found():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    assert [m.license for m in licenses.find_licenses("Released under MIT License", index)] == ["MIT"]
    for template, words in enumerate(index.words):
        plain = [i for i, w in enumerate(words) if w not in index.telling[template]]
        missing = int(len(words) * (1 - licenses.MIN_COVERAGE) + 1e-9)
        if len(words) <= 16:
            for gone in itertools.combinations(plain, missing):
                for put in ("", "x"):
                    text = " ".join(put if i in gone else w for i, w in enumerate(words))
                    assert licenses.find_licenses(text, index), text


def test_every_match_of_full_alignment_is_found_through_the_index():
    """Long templates with spread changes: what aligns well enough is also a candidate."""
    index, rng = licenses.TemplateIndex(licenses.TEMPLATES), random.Random(6)
    kept = sum(len(index.words[template]) > 30 for places in index.places.values() for template, _ in places)
    assert 0 < kept < 0.9 * sum(len(words) - 2 for words in index.words if len(words) > 30)
    for template, words in enumerate(index.words):
        plain = [i for i, w in enumerate(words) if w not in index.telling[template]]
        missing = min(int(len(words) * (1 - licenses.MIN_COVERAGE) + 1e-9), len(plain))
        for start in range(6):
            # Every fifth word leaves the shortest runs; else words go at random.
            gone = set(plain[start::5][:missing] if start < 5 else rng.sample(plain, missing))
            text = ["x" if i in gone else w for i, w in enumerate(words)]
            if licenses.align(words, text, 0)[0] >= licenses.MIN_COVERAGE * len(words):
                assert licenses.find_licenses(" ".join(text), index), text


def test_related_licences_are_told_apart():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    gnu = "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License " \
          "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
    notices = {gnu.format("This program", "", "2"): ["GPL-2.0"], gnu.format("This library", "Lesser ", "2.1"): ["LGPL-2.1"],
               gnu.format("This program", "", "7"): [], "Released under the old License.": [],
               "under a Creative Commons Attribution-NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
               "Licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"], "Licensed under the Mozilla Public License, version 1.1": ["MPL-1.1"]}
    notices |= {text: [name] for name, text in licenses.TEMPLATES}
    for notice, names in notices.items():
        assert [m.license for m in licenses.find_licenses(f"Before it. {notice} After it.", index)] == names, notice


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p><a href='no'>";</script></head><body><!-- ad <p> -->
<nav><a href="/home?a=1&amp;b=2">Home</a></nav><p>Caf&eacute;  <b>one</b>
two<br>three 1 < 2<img src=pic.png></body>"""


@pytest.fixture()
def responses(spark):
    """Captures made up for the test."""
    rows = [(1, "<urn:uuid:1>", "http://a.example/x/", "2026-01-01T00:00:00Z", "text/html", "sha1:ABC", PAGE),
            (2, None, None, None, None, None, None), (1, "<urn:uuid:1>", "http://[bad", None, "a\r\nb", None, "<a href=y>")]
    return spark.createDataFrame(rows, "doc_id bigint, record_id string, target_uri string, date string, "
                                       "content_type string, payload_digest string, payload string")


def test_unclosed_tags_take_no_longer_than_others():
    for text in ("<a ", "<a href=x ", "<p ", "<script ", "<a title='", "<!-- "):
        page, start = text * (1_000_000 // len(text)), time.process_time()
        warc.plain_text(page), warc.outgoing_links(page, "http://a.example/"), warc.plain_text(page + ">"), warc.outgoing_links(page + ">", None)
        assert time.process_time() - start < 5, text


def test_derived_records_refer_to_their_response(spark, responses, scratch):
    records = warc.derive_records(responses)
    rows = [r for r in records.collect()]
    assert len(rows) == 6
    text = next(r for r in rows if r.warc_type == "conversion" and r.refers_to)
    assert text.content == "Home\nCafé one two\nthree 1 < 2"
    assert text.headers["WARC-Refers-To"] == "<urn:uuid:1>" and text.headers["WARC-Source-Payload-Digest"] == "sha1:ABC"
    links = next(r for r in rows if r.warc_type == "metadata" and "home" in r.content)
    assert links.content == "title: T\r\noutlink: a/href http://a.example/home?a=1&b=2\r\noutlink: img/src http://a.example/x/pic.png\r\n"
    warc.write_warc(records.coalesce(1), f"{scratch}/warc")
    part = next(f for f in os.listdir(f"{scratch}/warc") if f.endswith(".gz"))
    data, read = gzip.open(f"{scratch}/warc/{part}").read(), 0
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and warc.digest(data[:size]).encode() == fields[b"WARC-Block-Digest"]
        assert data[size:size + 4] == b"\r\n\r\n"
        data, read = data[size + 4:], read + 1
    assert read == 6
