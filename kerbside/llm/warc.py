"""Derived WARC records: link metadata and plain text made from captured responses.

A response record is a row with its header fields and its payload. For each, two records are
made that refer to it: ``metadata`` with the links of the page, and ``conversion`` with its text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a response, named after the header fields they hold.
RESPONSE_COLUMNS = ("doc_id", "record_id", "target_uri", "date", "content_type", "payload_digest", "payload")

INVISIBLE = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<title\b.*?(?:</title\s*>|\Z)")
BLOCK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|"
                   r"nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>")
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
LINK = re.compile(r"""(?is)<([a-z][a-z0-9]*+)\b[^>]*?\s(href|src|action|poster|data|data-src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
TITLE = re.compile(r"(?is)<title\b[^>]*+>(.*?)</title\s*>")
# Scripts and styles may hold text that looks like tags; their own tags count.
CODE = re.compile(r"(?is)<!--.*?(?:-->|\Z)|(<(script|style)\b[^>]*+>).*?(?:</\2\s*>|\Z)")
SPACES = re.compile(r"[ \t\r\f\v]+")


def closed_part(page: str) -> int:
    """Length of the page up to its last tag end. Behind it no tag is complete; before it every search for one soon ends."""
    return page.rfind(">") + 1


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = INVISIBLE.sub(" ", SPACES.sub(" ", page.replace("\n", " ")))
    end = closed_part(text)
    text = TAG.sub("", BLOCK.sub("\n", text[:end])) + text[end:]
    lines = (SPACES.sub(" ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def outgoing_links(page: str, base: str | None) -> list[str]:
    """Links of a page as ``tag/attribute address``, resolved against its own address, in order.

    Every tag counts for its first attribute with an address, those inside ``noscript`` included.
    """
    found = []
    page = CODE.sub(lambda m: m[1] or " ", page[:closed_part(page)])
    for link in filter(None, (LINK.match(tag) for tag in TAG.findall(page) if "=" in tag)):
        tag, attribute, *values = link.groups()
        address = html.unescape(next((v for v in values if v), "")).strip()
        try:
            address = urljoin(base or "", address)
        except ValueError:
            pass  # an address that cannot be resolved is reported as written
        found.append(f"{tag.lower()}/{attribute.lower()} {''.join(address.split())}")
    return found


def title(page: str) -> str:
    """The page's title on one line, empty if it has none."""
    found = TITLE.search(page[:closed_part(page)])
    return " ".join(html.unescape(found[1]).split()) if found else ""


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are usually written."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def derived_id(source_id: str, kind: str) -> str:
    """An identifier that reruns give again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>"


def derived_record(kind: str, row: dict, content_type: str, content: str) -> dict:
    """A record of ``kind`` that refers to the response ``row``; fields the response lacks are left out.

    The response's own content type and payload digest are kept under ``WARC-Source-`` names.
    """
    block = content.encode("utf-8", "replace")
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", derived_id(row["record_id"] or f"{row['doc_id']} {row['target_uri']} {row['date']}", kind)),
        ("WARC-Date", row["date"]), ("WARC-Target-URI", row["target_uri"]), ("WARC-Refers-To", row["record_id"]),
        ("WARC-Source-Content-Type", row["content_type"]), ("WARC-Source-Payload-Digest", row["payload_digest"]),
        ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    fields = [(name, " ".join(str(value).split())) for name, value in fields if value is not None]
    return {"doc_id": row["doc_id"], "warc_type": kind, "record_id": fields[1][1], "refers_to": row["record_id"],
            "headers": fields, "content": content}


RECORD_SCHEMA = pa.struct([("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                           ("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())])


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response: ``doc_id``, ``warc_type``, ``record_id``, ``refers_to``, ``headers``, ``content``.

    ``responses`` has the columns ``RESPONSE_COLUMNS``. A response without payload gives records
    with empty content; other missing fields are left out of the headers. Repeated responses give
    repeated records with the same identifiers.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                records = []
                for row in batch.slice(start, 256).to_pylist():
                    page = row["payload"] or ""
                    about = f"title: {title(page)}\r\n" if title(page) else ""
                    links = about + "".join(f"outlink: {link}\r\n" for link in outgoing_links(page, row["target_uri"]))
                    records += [derived_record("metadata", row, "application/warc-fields", links),
                                derived_record("conversion", row, "text/plain; charset=utf-8", plain_text(page))]
                ids = pa.array([r["doc_id"] for r in records], batch.schema.field("doc_id").type)
                columns = [pa.array([r[f.name] for r in records], f.type) for f in RECORD_SCHEMA]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *(f.name for f in RECORD_SCHEMA)])

    kind = responses.schema["doc_id"].dataType.simpleString()
    return responses.select(*RESPONSE_COLUMNS).mapInArrow(
        derive, f"doc_id {kind}, warc_type string, record_id string, refers_to string, headers map<string,string>, content string")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files, one per partition, into the new folder ``path``."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    record = F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n\r\n"), "content")
    # Each record ends with two empty lines, which the writer adds.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
